"""Streaming queries that each run until all available rows of the input table are processed.

Purely additive jobs stream the table's files in place. Jobs that update earlier output or depend
on arrival order replay the table in that order, in ``deliveries`` micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.balances import DAILY_BALANCE_MART_SQL
from tallyhouse.queries.common import (
    BAD_AMOUNT,
    BAD_DOMAIN,
    DEDUP_ORDER,
    CREDIT,
    DEBIT,
    EVENT_COLUMNS_SQL,
    IS_VALID,
    LOADED_MESSAGES,
    MISSING_REQUIRED,
    SIGNED_AMOUNT,
    create_uploads_folder,
)
from tallyhouse.queries.quality import FLAG_UPLOAD_ROWS_SQL
from tallyhouse.queries.staging import STAGE_EVENTS_SQL
from tallyhouse.sources.inputs import read_raw_events, read_table_stream
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.uploads import read_uploads_stream
from tallyhouse.streaming.alerts import OverdraftAlerts, PayoutVelocity, RefundBursts
from tallyhouse.streaming.audit import DeliveryAudit
from tallyhouse.streaming.ingest import MessageIngestion, UploadIngestion
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.ledger import ChangeAdjustments, LiveBalances, LiveStaging
from tallyhouse.streaming.metrics import HourlyFlows, ProvisionalFlows, QualityMetrics
from tallyhouse.streaming.redeliveries import RedeliveryFilter
from tallyhouse.streaming.replay import replay

_VERSIONS = f"""
SELECT {EVENT_COLUMNS_SQL}, min(loaded_at) AS loaded_at FROM raw_events WHERE {IS_VALID} GROUP BY ALL
"""


def _run_stream_job(kind: type[StreamJob], stream: DataFrame) -> DataFrame:
    job = kind(stream.sparkSession, scratch_path(stream.sparkSession, "stream"))
    job.run_available(stream)
    return job.result()


def _replay_stream_job(
    kind: type[StreamJob], raw: DataFrame, deliveries: int
) -> DataFrame:
    job = kind(raw.sparkSession, scratch_path(raw.sparkSession, "stream"))
    return replay(job, raw, "loaded_at", deliveries)


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message from the live topic once, as either an event or a dead letter.

    Redeliveries are deduplicated by message id. ``bad_json`` and ``bad_value`` payloads go to the
    dead-letter table, so that one bad producer cannot stop the stream.
    """
    return _run_stream_job(
        MessageIngestion, read_table_stream(spark, data_dir, "event_messages")
    )


def stream_admit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file on arrival and report its status and admitted row count.

    A file with any error is quarantined in full, so the sender can fix and resend it without
    creating duplicates.
    """
    uploads = read_uploads_stream(
        spark, create_uploads_folder(spark, data_dir), multiline=True
    )
    return _run_stream_job(UploadIngestion, uploads)


STREAM_ADMIT_UPLOADS_SQL = f"""
SELECT file_name, count(*) AS total_rows, count(*) FILTER (has_error) AS error_rows,
    error_rows = 0 AS admitted, if(admitted, total_rows, 0) AS stored_rows
FROM ({FLAG_UPLOAD_ROWS_SQL}) GROUP BY file_name
"""


def stream_stage_events(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Upsert streaming events into the staging table.

    There is no lateness cutoff: a higher-ranked duplicate replaces the stored row whenever it
    arrives, so the table always equals ``stage_events`` over all rows received so far.
    """
    return _replay_stream_job(LiveStaging, read_raw_events(spark, data_dir), deliveries)


STREAM_STAGE_EVENTS_SQL = STAGE_EVENTS_SQL


def stream_daily_balance(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Incrementally update the daily balance mart from a stream.

    A late event restates all of its seller's later balances, and superseded versions are retracted.
    After every batch the mart matches a full rebuild.
    """
    return _replay_stream_job(
        LiveBalances, read_raw_events(spark, data_dir), deliveries
    )


STREAM_DAILY_BALANCE_SQL = DAILY_BALANCE_MART_SQL


def stream_suppress_redeliveries(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Drop redeliveries of an event id for 24 hours after it is emitted.

    Intended for consumers that act on events and cannot handle corrections. Dropped redeliveries do
    not extend the 24-hour TTL, after which the id's state expires.
    """
    return _replay_stream_job(
        RedeliveryFilter, read_raw_events(spark, data_dir), deliveries
    )


STREAM_SUPPRESS_REDELIVERIES_SQL = f"""
WITH RECURSIVE deliveries AS (
    FROM raw_events WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY event_id, loaded_at ORDER BY {DEDUP_ORDER}) = 1
), emitted AS (
    SELECT event_id, min(loaded_at) AS loaded_at FROM deliveries GROUP BY event_id
    UNION ALL
    SELECT event_id, min(d.loaded_at) FROM emitted e JOIN deliveries d USING (event_id)
    WHERE d.loaded_at > e.loaded_at + INTERVAL 24 HOURS GROUP BY event_id
)
FROM deliveries SEMI JOIN emitted USING (event_id, loaded_at)
"""


def stream_hourly_flows(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Aggregate flows by hour and event type, counting events over a day late separately.

    Exact duplicates count once. Late events are excluded from the amounts and stored in a side
    table, which the batch jobs use to determine which days to reload.
    """
    return _replay_stream_job(HourlyFlows, read_raw_events(spark, data_dir), deliveries)


STREAM_HOURLY_FLOWS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, event_type,
    count(*) FILTER (NOT is_late) AS on_time_events, count(*) FILTER (is_late) AS late_events,
    sum(if(is_late, 0, {CREDIT})) AS inflow, sum(if(is_late, 0, {DEBIT})) AS outflow
FROM (SELECT *, loaded_at > event_ts + INTERVAL 24 HOURS AS is_late FROM ({_VERSIONS})) GROUP BY ALL
"""


def stream_provisional_flows(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Aggregate daily flows from rows loaded within a day of their event time.

    State expires, trading completeness for bounded memory. All other rows are counted as deferred
    and picked up when their day is reloaded.
    """
    return _replay_stream_job(
        ProvisionalFlows, read_raw_events(spark, data_dir), deliveries
    )


STREAM_PROVISIONAL_FLOWS_SQL = f"""
WITH timed AS (
    SELECT {EVENT_COLUMNS_SQL}, abs(epoch_us(loaded_at) - epoch_us(event_ts)) <= 86400000000 AS is_prompt
    FROM raw_events WHERE {IS_VALID}
)
SELECT seller_id, event_ts::DATE AS dt, count(*) FILTER (is_prompt) AS events,
    sum(if(is_prompt, {CREDIT}, 0)) AS inflow, sum(if(is_prompt, {DEBIT}, 0)) AS outflow,
    sum(if(is_prompt, {SIGNED_AMOUNT}, 0)) AS net_change, count(*) FILTER (NOT is_prompt) AS deferred_rows
FROM (SELECT DISTINCT * FROM timed WHERE is_prompt UNION ALL FROM timed WHERE NOT is_prompt)
GROUP BY ALL
"""


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per arrival hour, alerting above the error rate threshold.

    A broken source is detected within one batch instead of at the next daily quality gate.
    Duplicates are not checked here, since that would require keeping every id in state.
    """
    return _run_stream_job(
        QualityMetrics, read_table_stream(spark, data_dir, "raw_events")
    )


STREAM_QUALITY_METRICS_SQL = f"""
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS total_rows,
    count(*) FILTER ({MISSING_REQUIRED}) AS missing_required,
    count(*) FILTER ({BAD_AMOUNT}) AS bad_amount, count(*) FILTER ({BAD_DOMAIN}) AS bad_domain,
    (missing_required + bad_amount) / total_rows AS error_rate,
    (missing_required + bad_amount) * 50 > total_rows AS alert
FROM raw_events GROUP BY hour_start
"""


def stream_change_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flow adjustments from a stream of CDC records.

    Each change subtracts its old values from the old seller and date and adds its new values to the
    new seller and date, which may be the same. The deltas are summed, so order does not matter.
    """
    return _run_stream_job(
        ChangeAdjustments, read_table_stream(spark, data_dir, "event_changes")
    )


STREAM_CHANGE_ADJUSTMENTS_SQL = f"""
WITH changes AS (SELECT DISTINCT * FROM event_changes), sides AS (
    SELECT -1 AS sign, unnest(old_row) FROM changes UNION ALL SELECT 1, unnest(new_row) FROM changes
)
SELECT seller_id, event_ts::DATE AS dt, sum(sign)::BIGINT AS event_delta,
    sum(sign * {CREDIT}) AS inflow_delta, sum(sign * {DEBIT}) AS outflow_delta,
    sum(sign * {SIGNED_AMOUNT}) AS net_delta
FROM sides WHERE event_ts IS NOT NULL AND seller_id <> '' GROUP BY ALL
"""


def stream_overdraft_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Emit an alert whenever a seller's live balance drops below zero or recovers.

    The balance is computed in arrival order from the first delivery of each id. Alerts are
    therefore never retracted, although they may disagree with the mart later.
    """
    return _replay_stream_job(
        OverdraftAlerts, read_raw_events(spark, data_dir), deliveries
    )


STREAM_OVERDRAFT_ALERTS_SQL = f"""
WITH firsts AS (
    FROM raw_events WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at, {DEDUP_ORDER}) = 1
), moves AS (
    SELECT seller_id, loaded_at, sum({SIGNED_AMOUNT}) AS net,
        sum(net) OVER (PARTITION BY seller_id ORDER BY loaded_at) AS balance_after
    FROM firsts GROUP BY seller_id, loaded_at
)
SELECT seller_id, loaded_at, if(balance_after < 0, 'overdrawn', 'recovered') AS alert_kind,
    balance_after - net AS balance_before, balance_after
FROM moves WHERE (balance_before < 0) <> (balance_after < 0)
"""


def stream_payout_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour sliding windows in which a seller had at least three payouts.

    Rapid payouts suggest that an account is being drained. Windows slide every 15 minutes, exact
    duplicates count once, and late payouts still update their windows.
    """
    return _run_stream_job(
        PayoutVelocity, read_table_stream(spark, data_dir, "raw_events")
    )


STREAM_PAYOUT_VELOCITY_SQL = f"""
SELECT seller_id, time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(back) AS window_start,
    count(*) AS payouts, sum(-{SIGNED_AMOUNT}) AS paid
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({_VERSIONS}) WHERE event_type = 'payout')
GROUP BY ALL HAVING payouts >= 3
"""


def stream_refund_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of at least three refunds per seller, with gaps of at most 30 minutes.

    A burst suggests fraud or a faulty product. It is emitted as soon as it reaches the threshold,
    and replaced when it grows or a late refund merges it with another session.
    """
    return _run_stream_job(
        RefundBursts, read_table_stream(spark, data_dir, "raw_events")
    )


STREAM_REFUND_BURSTS_SQL = f"""
WITH refunds AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY seller_id ORDER BY event_ts)
        + INTERVAL 30 MINUTES AS opens
    FROM ({_VERSIONS}) WHERE event_type = 'refund'
)
SELECT seller_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS refunds,
    sum(-{SIGNED_AMOUNT}) AS refunded
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY seller_id ORDER BY event_ts) AS run
    FROM refunds
) GROUP BY seller_id, run HAVING count(*) >= 3
"""


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each event created at the source reached the live topic within an hour.

    The status is ``missing``, ``delivered`` or ``repeated``, based on the number of distinct
    parseable messages with its id at most an hour before or after the change. This detects data
    loss that validating the received rows alone cannot.
    """
    streams = (
        read_table_stream(spark, data_dir, name)
        for name in ("event_changes", "event_messages")
    )
    return _run_stream_job(DeliveryAudit, DeliveryAudit.merged(*streams))


STREAM_DELIVERY_AUDIT_SQL = f"""
SELECT change_id, c.event_id, changed_at, count(DISTINCT message_id) AS messages,
    min(received_at) AS first_received_at,
    CASE messages WHEN 0 THEN 'missing' WHEN 1 THEN 'delivered' ELSE 'repeated' END AS status
FROM event_changes c LEFT JOIN ({LOADED_MESSAGES}) m ON m.event_id = c.event_id
    AND received_at BETWEEN changed_at - INTERVAL 1 HOUR AND changed_at + INTERVAL 1 HOUR
WHERE op = 'c' GROUP BY change_id, c.event_id, changed_at
"""
