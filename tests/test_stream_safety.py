"""Test streaming jobs with clock skew, out-of-order rows and long histories."""

import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.schema import CHANGE_SCHEMA, RAW_SCHEMA
from tallyhouse.sources import files
from tallyhouse.streaming import reach
from tallyhouse.streaming.alerts import OverdraftAlerts, PayoutVelocity, RefundBursts
from tallyhouse.streaming.ledger import ChangeAdjustments, LiveBalances
from tallyhouse.streaming.metrics import ProvisionalFlows
from tallyhouse.streaming.redeliveries import RedeliveryFilter
from tallyhouse.streaming.replay import ReplayBacklog
from tests.support import at, deliver, event, create_df, june, values


def test_restart_with_lagging_clock_does_not_double_count(spark, tmp_path, monkeypatch):
    job = LiveBalances(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "prepare", lambda df: 1 / 0)
        deliver(job, event("a"))
    offset_log = tmp_path / "checkpoint/offsets/0"
    batch_ts = json.loads(offset_log.read_text().splitlines()[1])["batchTimestampMs"]
    offset_log.write_text(
        offset_log.read_text().replace(str(batch_ts), str(batch_ts + 600_000))
    )
    offset_log.with_name(".0.crc").unlink()

    deliver(job)
    deliver(job, event("a"))
    assert values(job.result(), "running_balance") == [10]
    deliver(job, event("a", "2026-05-31", signed="3"))
    assert values(job.result(), "running_balance") == [3]


def test_non_monotonic_clock_fails_run_and_next_run_recovers(
    spark, tmp_path, monkeypatch
):
    def read_with_frozen_clock(session, path, original_read=files.read_note):
        text = original_read(session, path)
        return text and re.sub(r'(?<="batchTimestampMs":)\d+', "1", text)

    job = LiveBalances(spark, str(tmp_path))
    input_dir = str(tmp_path / "inbox")
    for event_id in "ab":
        create_df(spark, [event(event_id)]).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
    stream = (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    monkeypatch.setattr(files, "read_note", read_with_frozen_clock)
    with pytest.raises(StreamingQueryException, match="clock went back"):
        job.run_available(stream)
    assert values(job.result(), "running_balance") == [10]
    job.run_available(stream)
    assert values(job.result(), "running_balance") == [20]


def test_provisional_flows_defer_rows_behind_watermark(spark, tmp_path):
    job = ProvisionalFlows(spark, str(tmp_path))
    for day in (20, 21, 10):
        deliver(job, event(f"e{day}", f"2026-06-{day}"))
    assert values(job.result(), "dt", "events", "deferred_rows") == [
        (june(10), 0, 1),
        (june(20), 1, 0),
        (june(21), 1, 0),
    ]
    assert values(job.deferred.read(), "event_id") == ["e10"]


def test_redelivery_filter_quarantines_out_of_order_rows(spark, tmp_path):
    job = RedeliveryFilter(spark, str(tmp_path))
    deliver(job, event("a", "2026-06-01"), event("b", "2026-06-09"))
    deliver(
        job,
        event("a", "2026-06-01 01:00"),
        event("b", "2026-06-09"),
        event("c", "2026-06-09"),
    )
    assert values(job.result(), "event_id") == ["a", "b", "c"]
    assert values(job.out_of_order.read(), "event_id") == ["a"]


def test_out_of_order_amounts_are_recorded_and_applied_without_backdating(
    spark, tmp_path
):
    job = OverdraftAlerts(spark, str(tmp_path))
    deliver(job, event("a", "2026-06-09", signed="-5"))
    deliver(
        job, event("b", "2026-06-01", signed="9"), event("c", "2026-06-02", signed="-1")
    )
    assert values(job.result(), "loaded_at", "alert_kind", "balance_after") == [
        (at("2026-06-09"), "overdrawn", -5),
        (at("2026-06-09 00:00:00.000001"), "recovered", 3),
    ]
    assert values(job.out_of_order.read(), "net") == [-1, 9]


@pytest.mark.parametrize(
    "kind, table, measure, event_type, total",
    [
        (LiveBalances, "mart", "events", "order", 3),
        (ChangeAdjustments, "adjustments", "event_delta", "order", 3),
        (PayoutVelocity, "windows", "payouts", "payout", 12),
        (RefundBursts, "runs", "refunds", "refund", 3),
        (ProvisionalFlows, "days", "events", "order", 3),
    ],
)
def test_batch_for_recent_day_prunes_older_month_partitions(
    spark, tmp_path, kind, table, measure, event_type, total
):
    job = kind(spark, str(tmp_path))

    def deliver_events(**days_by_id):
        rows = [
            event(event_id, day, event_type=event_type)
            for event_id, day in days_by_id.items()
        ]
        if kind is ChangeAdjustments:
            changes = [
                {"change_id": ord(row["event_id"]), "new_row": row} for row in rows
            ]
            return deliver(job, *changes, schema=CHANGE_SCHEMA)
        return deliver(job, *rows)

    deliver_events(a="2026-04-15", b="2026-06-15")
    # Add a deliberately corrupt file so any job that reads the April partition fails.
    corrupt_file = Path(
        getattr(job, table).path, "commit=0/month=2026-04-01/unreadable.parquet"
    )
    corrupt_file.write_bytes(b"not a Parquet file")
    deliver_events(c="2026-06-15")
    corrupt_file.unlink()
    assert sum(values(getattr(job, table).read(), measure)) == total


def test_old_outlier_row_extends_lookback_only_for_its_seller(spark, monkeypatch):
    monkeypatch.setattr(reach, "NAMED_SELLERS", 2)
    rows = [
        event(ts="1970-01-01", seller="it's"),
        *(event(seller=name) for name in "abc"),
    ]
    predicates = reach.build_lookback_filters(
        create_df(spark, rows).selectExpr("seller_id", "event_ts AS since")
    )
    months = "array(DATE'2026-05-01', DATE'2026-06-01', NULL)"
    stored_df = create_df(spark, rows[:2]).selectExpr(
        "seller_id", f"explode({months}) AS month"
    )
    assert [
        values(stored_df.filter(predicate), "seller_id", "month")
        for predicate in predicates
    ] == [
        [("a", None), ("a", june(1)), ("it's", None), ("it's", june(1))],
        [("it's", date(2026, 5, 1))],
    ]


def test_backlog_avoids_small_files_per_task_and_delivery(spark, tmp_path):
    rows = [event(f"e{n}", f"2026-06-{10 + n % 10}") for n in range(400)]
    ReplayBacklog(
        create_df(spark, rows).repartition(20), "loaded_at", 10, str(tmp_path)
    )
    assert len(list(tmp_path.glob("backlog/*/*.parquet"))) == 10
