"""Bulk load, mart upsert and data quality checks for the legacy warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import profiling, reconciliation
from tallyhouse.operators.balances import daily_balances
from tallyhouse.plans.legacy import ConstrainedEventTable, upsert_balances
from tallyhouse.queries.common import (
    EVENT_COLUMNS_SQL,
    WITH_RECORDS,
    create_empty_warehouse,
    create_all_exports_folder,
    mart_sql,
)
from tallyhouse.schema import EVENT_COLUMNS
from tallyhouse.sources.inputs import read_raw_events, read_table
from tallyhouse.sources.scratch import scratch_path


def legacy_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export against the legacy event table's primary key and NOT NULL constraints.

    The table has no staging layer, so loads are all-or-nothing. Each export gets an independent
    dry run that counts all malformed records, null violations and key violations to report to the
    producer.
    """
    legacy_events_df = read_table(spark, data_dir, "legacy_events")
    table = ConstrainedEventTable(
        spark, scratch_path(spark, "legacy-events"), legacy_events_df
    )
    return table.rehearse(create_all_exports_folder(spark, data_dir))


_HAS_NULL = " OR ".join(f"{name} IS NULL" for name in EVENT_COLUMNS)
LEGACY_BULK_LOAD_SQL = f"""{WITH_RECORDS}, judged AS (
    SELECT line_id, export_name, fault IS NULL AS is_sound, {_HAS_NULL} AS has_null,
        event_id IS NOT NULL AND (event_id IN (SELECT event_id FROM legacy_events)
            OR count(*) OVER (PARTITION BY export_name, event_id, is_sound) > 1) AS clashes
    FROM lines
)
SELECT export_name, count(line_id) AS records, count(*) FILTER (NOT is_sound) AS malformed_records,
    count(*) FILTER (is_sound AND has_null) AS null_violations,
    count(*) FILTER (is_sound AND clashes) AS key_violations,
    malformed_records + null_violations + key_violations = 0 AS accepted,
    (SELECT count(*) FROM legacy_events) + if(accepted, count(line_id), 0) AS rows_after
FROM (SELECT DISTINCT export_name FROM export_lines) LEFT JOIN judged USING (export_name)
GROUP BY export_name
"""


def legacy_balance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert balances computed from legacy events into the legacy mart and return the mart.

    The legacy logic does not filter or deduplicate events. Computed rows are updated or inserted by
    seller and day. Existing rows with no matching events are left unchanged, even if incorrect.
    """
    mart = create_empty_warehouse(spark).mart
    mart.replace(read_table(spark, data_dir, "legacy_balances"))
    upsert_balances(mart, read_table(spark, data_dir, "legacy_events"))
    return mart.read()


LEGACY_BALANCE_UPSERT_SQL = f"""
WITH fresh AS ({mart_sql("legacy_events")})
FROM fresh UNION ALL FROM legacy_balances ANTI JOIN fresh USING (seller_id, dt)
"""


def legacy_mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy mart against balances recomputed from legacy events.

    Each mismatched seller-day is classified as ``missing``, ``stale`` or ``orphaned``, with the
    differences in net change and running balance. An upsert does not remove orphaned rows.
    """
    recomputed_df = daily_balances(read_table(spark, data_dir, "legacy_events"))
    return reconciliation.detect_mart_drift(
        read_table(spark, data_dir, "legacy_balances"), recomputed_df
    )


LEGACY_MART_DRIFT_SQL = f"""
SELECT seller_id, dt, CASE
        WHEN held.dt IS NULL THEN 'missing' WHEN due.dt IS NULL THEN 'orphaned'
        WHEN [held.inflow, held.outflow, held.net_change, held.running_balance]
            IS DISTINCT FROM [due.inflow, due.outflow, due.net_change, due.running_balance]
        THEN 'stale' END AS drift,
    coalesce(held.net_change, 0) - coalesce(due.net_change, 0) AS net_gap,
    coalesce(held.running_balance, 0) - coalesce(due.running_balance, 0) AS balance_gap
FROM legacy_balances held FULL JOIN ({mart_sql("legacy_events")}) due USING (seller_id, dt)
WHERE drift IS NOT NULL
"""


def legacy_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs in the raw table.

    These would violate the legacy warehouse's primary key. Null IDs are counted as one group.
    """
    return profiling.repeated_ids(read_raw_events(spark, data_dir))


LEGACY_DUPLICATE_KEYS_SQL = """
SELECT event_id, count(*) AS copies FROM raw_events GROUP BY event_id HAVING copies > 1
"""


def legacy_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each of the raw table's three key columns.

    Unlike the quality gate, the legacy check does not treat empty strings as missing.
    """
    return profiling.count_nulls(read_raw_events(spark, data_dir))


LEGACY_NULL_COUNTS_SQL = """
SELECT count(*) - count(event_id) AS null_event_id, count(*) - count(event_ts) AS null_event_ts,
    count(*) - count(seller_id) AS null_seller_id
FROM raw_events
"""


def legacy_amount_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows with an amount above 1,000,000.

    This legacy threshold is 100 times the quality gate's. Negative and null amounts are not
    flagged.
    """
    return profiling.find_amounts_over_limit(read_raw_events(spark, data_dir))


LEGACY_AMOUNT_SANITY_SQL = (
    f"SELECT {EVENT_COLUMNS_SQL} FROM raw_events WHERE amount > 1000000"
)
