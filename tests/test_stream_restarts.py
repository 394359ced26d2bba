"""Test recovery by failing and restarting each stream after every write of its second batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tallyhouse.queries import streams
from tallyhouse.schema import MESSAGE_SCHEMA
from tallyhouse.sources import files
from tallyhouse.sources.archive import restore_uploads
from tallyhouse.sources.inputs import read_table, read_folder_stream
from tallyhouse.sources.uploads import read_uploads_stream
from tallyhouse.streaming.alerts import OverdraftAlerts, PayoutVelocity, RefundBursts
from tallyhouse.streaming.audit import DeliveryAudit
from tallyhouse.streaming.ingest import MessageIngestion, UploadIngestion
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.ledger import ChangeAdjustments, LiveBalances, LiveStaging
from tallyhouse.streaming.metrics import HourlyFlows, ProvisionalFlows, QualityMetrics
from tallyhouse.streaming.redeliveries import RedeliveryFilter
from tallyhouse.streaming.replay import ReplayBacklog
from tests.support import (
    CLUSTER_SETTINGS,
    assert_same_rows,
    at,
    create_df,
    new_session,
    run_sql,
    running_ahead,
    values,
)

RAW_SOURCE = ("raw_events", "loaded_at")
JOBS = {
    "stream_change_adjustments": (ChangeAdjustments, "event_changes", "changed_at"),
    "stream_daily_balance": (LiveBalances, *RAW_SOURCE),
    "stream_hourly_flows": (HourlyFlows, *RAW_SOURCE),
    "stream_overdraft_alerts": (OverdraftAlerts, *RAW_SOURCE),
    "stream_payout_velocity": (PayoutVelocity, *RAW_SOURCE),
    "stream_provisional_flows": (ProvisionalFlows, *RAW_SOURCE),
    "stream_quality_metrics": (QualityMetrics, *RAW_SOURCE),
    "stream_refund_bursts": (RefundBursts, *RAW_SOURCE),
    "stream_stage_events": (LiveStaging, *RAW_SOURCE),
    "stream_suppress_redeliveries": (RedeliveryFilter, *RAW_SOURCE),
}


@pytest.fixture(scope="module")
def was_stopped():
    """Inject failures and restarts, and yield a function that checks if a job was interrupted."""
    write_note = files.write_note
    run_available = StreamJob.run_available
    failure_paths = []

    def commit_then_fail(session, path, text):
        write_note(session, path, text)
        if "/commit=1/" in path:
            failure_paths.append(path)
            raise RuntimeError("stopped on purpose")

    def run_with_restarts(job, stream):
        try:
            run_available(job, stream)
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
            run_with_restarts(type(job)(job.spark, job.root), stream)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_note", commit_then_fail)
        patch.setattr(StreamJob, "run_available", run_with_restarts)
        yield lambda job: any(path.startswith(f"{job.root}/") for path in failure_paths)


@pytest.fixture(scope="module")
def replayed(request, session, awkward_dir, tmp_path_factory, was_stopped):
    """Yield a function that returns a job after replaying edge-case data in three deliveries."""
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        job_class, table, arrival_col = JOBS[name]
        job = job_class(new_session(session, CLUSTER_SETTINGS), str(root / name))
        backlog = ReplayBacklog(
            read_table(job.spark, awkward_dir, table), arrival_col, 3, job.root
        )
        for _ in backlog.deliver():
            job.run_available(backlog.stream)
        return job

    with running_ahead(request, run_job) as get_result:
        yield get_result


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_across_batches_and_restarts(
    replayed, was_stopped, awkward_dir, name
):
    job = replayed(name=name)
    assert was_stopped(job)
    expected = run_sql(awkward_dir, getattr(streams, f"{name.upper()}_SQL"))
    assert_same_rows(job.result().toArrow(), expected)


def test_delivery_audit_matches_sql_across_batches_and_restarts(
    spark, as_on_a_cluster, awkward_dir, tmp_path, was_stopped
):
    job = DeliveryAudit(spark, str(tmp_path))
    changes, messages = (
        ReplayBacklog(
            read_table(spark, awkward_dir, table), arrival_col, 2, str(tmp_path / table)
        )
        for table, arrival_col in (
            ("event_changes", "changed_at"),
            ("event_messages", "received_at"),
        )
    )
    for _ in zip(changes.deliver(), messages.deliver(), strict=True):
        job.run_available(job.merged(changes.stream, messages.stream))
    assert was_stopped(job)
    expected = run_sql(awkward_dir, streams.STREAM_DELIVERY_AUDIT_SQL)
    assert_same_rows(job.result().toArrow(), expected)


def test_uploads_are_ingested_exactly_once_across_batches_and_restarts(
    spark, as_on_a_cluster, awkward_dir, tmp_path, was_stopped
):
    input_dir = str(tmp_path / "inbox")
    job = UploadIngestion(spark, str(tmp_path))
    uploads_df = read_table(spark, awkward_dir, "upload_rows")
    file_names = values(uploads_df.select("file_name").distinct(), "file_name")
    for offset in range(3):
        restore_uploads(
            uploads_df.filter(col("file_name").isin(file_names[offset::3])), input_dir
        )
        job.run_available(read_uploads_stream(spark, input_dir, multiline=True))
    assert was_stopped(job)
    assert_same_rows(
        job.result().toArrow(), run_sql(awkward_dir, streams.STREAM_ADMIT_UPLOADS_SQL)
    )


def test_messages_are_ingested_exactly_once_with_only_ids_in_state(
    spark, tmp_path, was_stopped
):
    def make_message(message_id):
        # Synthetic payloads; message 3 is deliberately truncated to invalid JSON.
        payload = "{" if message_id == 3 else f'{{"event_id": "e{message_id}"}}'
        return {
            "message_id": message_id,
            "received_at": at("2026-06-01"),
            "payload": payload,
        }

    input_dir = str(tmp_path / "inbox")
    job = MessageIngestion(spark, str(tmp_path))
    for ids in ([1, 1], [1, 2, 3], [3, 2, 4]):
        create_df(spark, list(map(make_message, ids)), MESSAGE_SCHEMA).write.parquet(
            input_dir, "append"
        )
        job.run_available(read_folder_stream(spark, input_dir, MESSAGE_SCHEMA))
    assert was_stopped(job)
    assert values(job.events.read(), "event_id") == ["e1", "e2", "e4"]
    assert values(job.dead_letters.read(), "payload", "reason") == [("{", "bad_json")]
    state_df = spark.read.format("statestore").load(f"{job.root}/checkpoint")
    assert "string" not in state_df.schema.simpleString()
