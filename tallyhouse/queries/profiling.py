"""Data profiling and approximate statistics for the raw layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import profiling, sketches
from tallyhouse.plans.reports import SellerActivitySketches
from tallyhouse.queries.common import KNOWN_TYPES, SIGNED_AMOUNT, create_empty_warehouse
from tallyhouse.schema import EVENT_SCHEMA
from tallyhouse.sources.inputs import read_raw_events


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected event types and directions by source, with row counts and first-seen times.

    The quality gate only warns that such values exist. This lists them with the affected seller
    count and net amount, for follow-up with the source system's owners.
    """
    return profiling.category_drift(read_raw_events(spark, data_dir))


CATEGORY_DRIFT_SQL = f"""
SELECT column_name, found_value, source_system, count(*) AS row_count,
    count(DISTINCT nullif(seller_id, '')) AS sellers,
    min(loaded_at) AS first_seen, max(loaded_at) AS last_seen, sum({SIGNED_AMOUNT}) AS net_amount
FROM raw_events, LATERAL (VALUES
    ('event_type', event_type, event_type IN {KNOWN_TYPES}),
    ('direction', direction, direction IN ('in', 'out'))
) cells(column_name, found_value, is_known)
WHERE is_known IS NOT true GROUP BY ALL
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality, skew and string length for each raw event column.

    All statistics are exact. ``top_value_rows`` helps detect hot keys that would overload a task,
    and ``max_length`` helps detect malformed source data.
    """
    return profiling.column_profile(read_raw_events(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
        count(DISTINCT {name}) AS distinct_values,
        (SELECT coalesce(max(n), 0)
            FROM (SELECT count({name}) AS n FROM raw_events GROUP BY {name})) AS top_value_rows,
        if({is_string}, count(*) FILTER ({name}::VARCHAR = ''), NULL) AS empty_rows,
        if({is_string}, coalesce(max(length({name}::VARCHAR)), 0), NULL) AS max_length
    FROM raw_events"""
    for name, is_string in [
        (f.name, f.dataType.typeName() == "string") for f in EVENT_SCHEMA
    ]
)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion latency per source to help choose reload windows and allowed lateness.

    Latency is the number of seconds from event time to load time. Percentiles are exact. Rows
    loaded before their event time and rows more than a day late are counted separately.
    """
    return profiling.arrival_lateness(read_raw_events(spark, data_dir))


ARRIVAL_LATENESS_SQL = """
SELECT source_system, count(*) AS deliveries, count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay > 86400) AS late_rows,
    list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS p95_seconds,
    list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_seconds, max(delay) AS max_seconds
FROM (
    SELECT source_system,
        floor((epoch_us(loaded_at) - epoch_us(event_ts)) / 1000000)::BIGINT AS delay
    FROM raw_events WHERE event_ts IS NOT NULL
) GROUP BY source_system
"""


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in which a source produced no events.

    Row-level checks cannot detect missing rows. Each outage is bounded by the source's events
    immediately before and after the gap.
    """
    return profiling.find_source_outages(read_raw_events(spark, data_dir))


SOURCE_OUTAGES_SQL = """
SELECT source_system,
    lag(event_ts) OVER (PARTITION BY source_system ORDER BY event_ts) AS silent_from,
    event_ts AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM raw_events WHERE event_ts IS NOT NULL AND source_system <> ''
QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 3600000000
"""


def source_volume_checks(
    spark: SparkSession, data_dir: str, end_date: date = date(2026, 2, 28)
) -> DataFrame:
    """Compare each source's daily row count with its baseline for that weekday.

    A partially loaded or empty day passes the quality gate because it has no invalid rows. This
    check flags it as ``low``, and flags a day delivered twice as ``high``.
    """
    return profiling.check_source_volumes(read_raw_events(spark, data_dir), end_date)


SOURCE_VOLUME_CHECKS_SQL = """
WITH counts AS (
    SELECT source_system, event_ts::DATE AS ds, count(*) AS n FROM raw_events GROUP BY ALL
), days AS (
    SELECT DISTINCT source_system, ds + unnest([7, 14, 21, 28]) AS ds FROM counts
), compared AS (
    SELECT d.source_system, d.ds, coalesce(max(n) FILTER (c.ds = d.ds), 0) AS row_count,
        (list(n ORDER BY n DESC) FILTER (c.ds < d.ds))[3] AS usual_rows
    FROM days d JOIN counts c ON c.source_system IS NOT DISTINCT FROM d.source_system
        AND d.ds - c.ds IN (0, 7, 14, 21, 28)
    GROUP BY d.source_system, d.ds
)
SELECT *, CASE
    WHEN abs(row_count - usual_rows) * 4 <= usual_rows THEN 'usual'
    WHEN (row_count - usual_rows) ** 2 <= 9 * usual_rows THEN 'usual'
    WHEN row_count < usual_rows THEN 'low' ELSE 'high' END AS verdict
FROM compared WHERE usual_rows IS NOT NULL AND ds <= '2026-02-28'
"""


def approx_active_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active sellers from one stored sketch per day.

    Distinct counts are not additive, but sketches can be merged, so longer periods need no extra
    scan. The estimates have a standard error of 0.8%.
    """
    activity_sketches = SellerActivitySketches(create_empty_warehouse(spark))
    activity_sketches.record(read_raw_events(spark, data_dir))
    return activity_sketches.active_sellers()


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly amount quantiles per event type for reviewing the outlier limit.

    Each estimate is an observed amount whose rank is within about 0.02% of the requested
    quantile.
    """
    return sketches.estimate_amount_quantiles(read_raw_events(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter seller and event IDs in the raw table, with estimated row counts.

    Every value that appears in at least 0.2% of rows is reported. These keys indicate placeholder
    IDs or retry storms and cause join skew.
    """
    return sketches.find_heavy_hitters(
        read_raw_events(spark, data_dir), ["seller_id", "event_id"]
    )
