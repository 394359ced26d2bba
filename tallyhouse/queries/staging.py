"""Queries that build, merge into and reconcile the staging layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_midnight
from tallyhouse.operators import double_postings, reconciliation, staging
from tallyhouse.plans.reports import AuditTrail
from tallyhouse.plans.stored_staging import StoredStaging
from tallyhouse.queries.common import (
    BODY_COLUMNS_SQL,
    DEDUP_ORDER,
    IS_VALID,
    SIGNED_AMOUNT,
    WITH_STAGED,
    create_empty_warehouse,
    staged_sql,
)
from tallyhouse.schema import EVENT_BODY_COLUMNS
from tallyhouse.sources.inputs import read_raw_events, read_table
from tallyhouse.sources.scratch import scratch_path


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated events and register them as the temp view ``stg_events``.

    Sources deliver at least once, so all balances are built on this step. Rows with no ID,
    timestamp or seller are dropped first. The earliest remaining row per event is kept, with ties
    broken by the other columns, so the result is independent of arrival order.
    """
    staging.stage_events(read_raw_events(spark, data_dir)).createOrReplaceTempView(
        "stg_events"
    )
    return spark.table("stg_events")


STAGE_EVENTS_SQL = staged_sql("raw_events")


def derive_signed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive direction and signed amount from each event's type and compare with the source.

    Orders are inflows; payouts, refunds and fees are outflows. Balances use the source's sign and
    the quality gate does not validate it, so sign errors are detected here. Unknown types get null
    results.
    """
    return staging.derive_signed_amounts(
        staging.stage_events(read_raw_events(spark, data_dir))
    )


DERIVE_SIGNED_AMOUNTS_SQL = f"""{WITH_STAGED}
SELECT event_id, way AS expected_direction,
    (amount * sign)::DECIMAL(18, 2) AS expected_signed_amount,
    if(way IS NULL, NULL, coalesce(direction = way, false)) AS direction_agrees,
    if(amount * sign IS NULL, NULL, coalesce(signed_amount = amount * sign, false)) AS amount_agrees
FROM staged LEFT JOIN (
    VALUES ('order', 'in', 1), ('payout', 'out', -1), ('refund', 'out', -1), ('fee', 'out', -1)
) profile(event_type, way, sign) USING (event_type)
"""


def merge_new_arrivals(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 2, 1)
) -> DataFrame:
    """Stage rows loaded before ``cutoff``, upsert the rest, and return events with merge actions.

    Each event is ``inserted``, ``replaced`` by a higher-priority late duplicate, or ``kept``. The
    result matches staging all rows at once, without rereading the raw rows that were already
    merged.
    """
    raw_df = read_raw_events(spark, data_dir)
    staging_table = StoredStaging(spark, scratch_path(spark, "staging"))
    staging_table.merge_arrivals(raw_df, until=utc_midnight(cutoff))
    staging_table.merge_arrivals(raw_df)
    return staging_table.read_with_actions()


MERGE_NEW_ARRIVALS_SQL = f"""{WITH_STAGED},
early AS (FROM raw_events WHERE loaded_at < '2026-02-01'), stored AS ({staged_sql("early")})
SELECT staged.*, CASE WHEN stored.event_id IS NULL THEN 'inserted'
    WHEN staged IS DISTINCT FROM stored THEN 'replaced' ELSE 'kept' END AS merge_action
FROM staged LEFT JOIN stored ON staged.event_id = stored.event_id
"""


def apply_event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the staging table and return its events.

    Only each event's last change in log order applies, so duplicate and out-of-order deliveries are
    safe. An update with no timestamp or seller deletes the event, matching the staging rules.
    """
    staging_table = StoredStaging(spark, scratch_path(spark, "staging"))
    staging_table.merge_arrivals(read_raw_events(spark, data_dir))
    staging_table.apply_changes(read_table(spark, data_dir, "event_changes"))
    return staging_table.read()


APPLY_EVENT_CHANGES_SQL = f"""{WITH_STAGED}, deciding AS (
    FROM event_changes WHERE op IN ('c', 'u', 'd')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY change_id DESC) = 1
)
FROM staged ANTI JOIN deciding USING (event_id)
UNION ALL
FROM (SELECT event_id, unnest(new_row) FROM deciding WHERE op <> 'd') WHERE {IS_VALID}
"""


def event_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the audit trail of event versions, flagging gaps in the change log.

    Each change creates a version that is valid until the event's next change. ``chain_broken``
    flags a version whose before image differs from the previous version's after image.
    """
    audit_trail = AuditTrail(create_empty_warehouse(spark))
    audit_trail.rebuild(read_table(spark, data_dir, "event_changes"))
    return audit_trail.table.read()


EVENT_CHANGE_HISTORY_SQL = """
SELECT change_id, event_id, row_number() OVER log AS version_no,
    changed_at AS valid_from, lead(changed_at) OVER log AS valid_to, op = 'd' AS is_deleted,
    new_row.seller_id, new_row.event_ts, new_row.signed_amount,
    row_number() OVER log > 1 AND lag(new_row) OVER log IS DISTINCT FROM old_row AS chain_broken
FROM (SELECT DISTINCT * FROM event_changes)
WINDOW log AS (PARTITION BY event_id ORDER BY change_id)
"""


def layer_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily row counts and net amounts for invalid, duplicate and staged rows.

    The three categories sum to the raw totals, and the staged amount equals the mart's net change
    for that day, so auditors can verify that no data is lost between layers. Rows with no timestamp
    are reported under a null date.
    """
    return reconciliation.compute_control_totals(read_raw_events(spark, data_dir))


LAYER_CONTROL_TOTALS_SQL = f"""
WITH classed AS (
    SELECT event_ts::DATE AS ds, {SIGNED_AMOUNT} AS net, coalesce({IS_VALID}, false) AS valid,
        row_number() OVER (PARTITION BY event_id, valid ORDER BY {DEDUP_ORDER}) AS copy_no
    FROM raw_events
)
SELECT ds, count(*) AS raw_rows, count(*) FILTER (NOT valid) AS invalid_rows,
    count(*) FILTER (valid AND copy_no > 1) AS duplicate_rows,
    count(*) FILTER (valid AND copy_no = 1) AS staged_rows,
    sum(net) AS raw_net, sum(if(NOT valid, net, 0)) AS invalid_net,
    sum(if(valid AND copy_no > 1, net, 0)) AS duplicate_net,
    sum(if(valid AND copy_no = 1, net, 0)) AS staged_net
FROM classed GROUP BY ds
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs with conflicting duplicates and list the columns that differ.

    Staging resolves these conflicts silently. The version, seller and day counts and the amount
    spread show the potential impact of deduplication.
    """
    return reconciliation.duplicate_conflicts(read_raw_events(spark, data_dir))


_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in EVENT_BODY_COLUMNS
)
DUPLICATE_CONFLICTS_SQL = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT ({BODY_COLUMNS_SQL})) AS versions,
    count(DISTINCT seller_id) AS sellers, count(DISTINCT event_ts::DATE) AS event_days,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    max({SIGNED_AMOUNT})::DECIMAL(38, 2) - min({SIGNED_AMOUNT}) AS amount_spread,
    concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
FROM raw_events WHERE {IS_VALID} GROUP BY event_id HAVING versions > 1
"""


def migration_event_diff(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 11, 1),
    end_date: date = date(2025, 11, 30),
) -> DataFrame:
    """Return the events in a date range that differ between the legacy warehouse and staging.

    Each event either exists on one side only or is ``changed`` in the listed columns.
    ``net_difference`` is the migration's effect on the ledger. An empty result means the period
    reconciles and can be signed off.
    """
    legacy_df = read_table(spark, data_dir, "legacy_events")
    return reconciliation.compute_migration_diff(
        read_raw_events(spark, data_dir), legacy_df, start_date, end_date
    )


_MISMATCHED_COLUMNS = ", ".join(
    f"if(s.{c} IS DISTINCT FROM l.{c}, '{c}', NULL)" for c in EVENT_BODY_COLUMNS
)
MIGRATION_EVENT_DIFF_SQL = f"""{WITH_STAGED}
SELECT coalesce(s.event_id, l.event_id) AS event_id,
    CASE WHEN s.event_id IS NULL THEN 'only_legacy' WHEN l.event_id IS NULL THEN 'only_staged'
        ELSE 'changed' END AS status,
    if(status = 'changed', concat_ws(',', {_MISMATCHED_COLUMNS}), NULL) AS differing_columns,
    coalesce(s.signed_amount, 0)::DECIMAL(38, 2) - coalesce(l.signed_amount, 0) AS net_difference
FROM staged s FULL JOIN legacy_events l ON s.event_id = l.event_id
WHERE '2025-11' IN (strftime(s.event_ts, '%Y-%m'), strftime(l.event_ts, '%Y-%m'))
    AND differing_columns IS DISTINCT FROM ''
"""


def double_posting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group event IDs that are likely duplicate postings of the same transaction.

    Two IDs are linked if they post the same amount and type to the same seller within a minute.
    Each linked ID is returned with its connected component, identified by the smallest ID in it.
    """
    return double_postings.find_double_posting_groups(read_raw_events(spark, data_dir))


DOUBLE_POSTING_GROUPS_SQL = f"""
WITH RECURSIVE valid AS (
    SELECT DISTINCT event_id, seller_id, event_type, signed_amount, epoch_us(event_ts) AS micros
    FROM raw_events WHERE {IS_VALID}
), links AS (
    SELECT DISTINCT x.event_id AS a, y.event_id AS b
    FROM valid x JOIN valid y USING (seller_id, event_type, signed_amount)
    WHERE x.event_id <> y.event_id AND abs(x.micros - y.micros) <= 60000000
), reach AS (
    FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)
SELECT a AS event_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
"""
