"""Load CSV exports into a warehouse seeded from the input tables, and export events to CSV."""

from collections.abc import Sequence
from datetime import date
from logging import getLogger

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import in_date_range
from tallyhouse.operators import reconciliation
from tallyhouse.plans import loads
from tallyhouse.queries.common import (
    BAD_AMOUNT,
    EVENT_COLUMNS_SQL,
    SIGNED_AMOUNT,
    WITH_RECORDS,
    dates_sql,
    create_empty_warehouse,
    create_export_folder,
    create_loaded_warehouse,
)
from tallyhouse.schema import EVENT_COLUMNS
from tallyhouse.sources.exports import MalformedExportError, parse_export, write_export
from tallyhouse.sources.inputs import (
    EXPORT_CHANNEL,
    read_raw_days,
    read_raw_events,
    read_table,
)
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.uploads import read_uploads

log = getLogger(__name__)

IS_ERROR_ROW = f"""(event_id IS NULL OR seller_id IS NULL OR {BAD_AMOUNT}
    OR count(*) OVER (PARTITION BY export_name, event_ts::DATE, event_id) > 1)"""


def reloaded_sql(
    raw_table: str, export_name: str, days: str, refuse_damaged: bool = True
) -> str:
    """Build SQL for ``raw_table`` after reloading ``days`` (a SQL list of dates) from an export."""
    is_accepted = f"'{export_name}' NOT IN (FROM damaged)" if refuse_damaged else "true"
    is_reloaded = f"coalesce(event_ts::DATE IN ({days}) AND {is_accepted}, false)"
    return f"""
    SELECT {EVENT_COLUMNS_SQL} FROM {raw_table} WHERE NOT {is_reloaded}
    UNION ALL SELECT {EVENT_COLUMNS_SQL} FROM records WHERE export_name = '{export_name}' AND {is_reloaded}"""


def load_day(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2026, 2, 24), date(2026, 2, 22)),
    export_name: str = "nightly",
) -> DataFrame:
    """Reload the given days from an export in order and return the raw table.

    Each reload overwrites the whole day with the export's records, so it is idempotent, and a day
    missing from the export ends up empty. Rows are loaded unfiltered; filtering is left to the
    quality gate and staging.
    """
    warehouse = create_loaded_warehouse(spark, data_dir)
    export_dir = create_export_folder(spark, data_dir, export_name)
    try:
        for day, row_count in loads.load_days(warehouse, export_dir, days).items():
            log.info("loaded %d rows for %s", row_count, day)
    except MalformedExportError as exc:
        log.warning("refused to load from %s: %s", export_name, exc)
    return warehouse.raw.read().select(*EVENT_COLUMNS)


LOAD_DAY_SQL = WITH_RECORDS + reloaded_sql(
    "raw_events", "nightly", "'2026-02-24', '2026-02-22'"
)


def load_all(
    spark: SparkSession,
    data_dir: str,
    export_names: Sequence[str] = ("nightly", "salvage"),
) -> DataFrame:
    """Run a full load of each export in order, rejecting malformed ones, and return the raw table.

    A full load also deletes days missing from the export. The entire export is validated before
    writing, so a rejected export leaves the table unchanged.
    """
    warehouse = create_loaded_warehouse(spark, data_dir)
    for export_name in export_names:
        try:
            row_count = loads.load_all(
                warehouse, create_export_folder(spark, data_dir, export_name)
            )
            log.info("loaded %d rows from %s", row_count, export_name)
        except MalformedExportError as exc:
            log.warning("refused to load %s: %s", export_name, exc)
    return warehouse.raw.read().select(*EVENT_COLUMNS)


LOAD_ALL_SQL = f"""{WITH_RECORDS}, survivor AS (
    SELECT CASE WHEN 'salvage' NOT IN (FROM damaged) THEN 'salvage'
        WHEN 'nightly' NOT IN (FROM damaged) THEN 'nightly' END
)
SELECT {EVENT_COLUMNS_SQL} FROM records WHERE export_name = (FROM survivor)
UNION ALL SELECT {EVENT_COLUMNS_SQL} FROM raw_events WHERE (FROM survivor) IS NULL
"""


def backfill_audited_days(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 2, 15),
    end_date: date = date(2026, 3, 3),
    export_name: str = "nightly",
) -> DataFrame:
    """Backfill only the days that pass the quality gate and return the outcome for each day.

    Unlike the daily run, this validates before writing: a failing day keeps its existing rows and
    its incoming rows are quarantined. ``rows_after`` and ``net_after`` are read back from the table.
    """
    warehouse = create_loaded_warehouse(spark, data_dir)
    export_dir = create_export_folder(spark, data_dir, export_name)
    return loads.backfill(warehouse, export_dir, start_date, end_date)


BACKFILL_AUDITED_DAYS_SQL = f"""{WITH_RECORDS}, offered AS (
    SELECT event_ts::DATE AS day, count(*) AS n, count(*) FILTER (is_error) AS errors,
        sum({SIGNED_AMOUNT}) AS net
    FROM (SELECT *, {IS_ERROR_ROW} AS is_error FROM records WHERE export_name = 'nightly')
    GROUP BY ALL
), stored AS (
    SELECT event_ts::DATE AS day, count(*) AS n, sum({SIGNED_AMOUNT}) AS net FROM raw_events GROUP BY ALL
)
SELECT day AS ds, coalesce(offered.n, 0) AS export_rows, coalesce(errors, 0) AS error_rows,
    error_rows = 0 AND is_sound AS published,
    coalesce(if(published, offered.n, stored.n), 0) AS rows_after,
    coalesce(if(published, offered.net, stored.net), 0) AS net_after
FROM (
    SELECT day, 'nightly' NOT IN (FROM damaged) AS is_sound
    FROM ({dates_sql("2026-02-15", "2026-03-03")})
)
LEFT JOIN offered USING (day) LEFT JOIN stored USING (day)
"""


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid export lines, quarantine the rest, and return the status of each line.

    This recovers data from exports that a strict load would reject entirely. ``status`` reports the
    first failed check, in this order: CSV structure, timestamp, amounts, keys. Event columns are
    populated only for loaded lines.
    """
    loader = loads.SalvageLoader(create_empty_warehouse(spark), "archive")
    loader.load(read_table(spark, data_dir, "export_lines"))
    return loader.outcome()


LOAD_WITH_QUARANTINE_SQL = f"""{WITH_RECORDS}, judged AS (
    SELECT line_id, coalesce(fault,
        if(event_id IS NULL OR event_ts IS NULL OR seller_id IS NULL, 'missing_key', 'loaded')
    ) AS status, {EVENT_COLUMNS_SQL}
    FROM lines
)
FROM judged WHERE status = 'loaded'
UNION ALL BY NAME SELECT line_id, status FROM judged WHERE status <> 'loaded'
"""


def reload_preview(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 2, 15),
    end_date: date = date(2026, 3, 3),
    export_name: str = "nightly",
) -> DataFrame:
    """Count the raw rows that reloading from an export would add and remove per day.

    Rows are compared on all nine columns, including duplicates. This is a dry run that shows which
    days need a reload and the effect on the net amount.
    """
    export_dir = create_export_folder(spark, data_dir, export_name)
    incoming_df = parse_export(
        spark, export_dir, keep=in_date_range("event_ts", start_date, end_date)
    ).records
    existing_df = read_raw_days(spark, data_dir, start_date, end_date, EXPORT_CHANNEL)
    return reconciliation.reload_preview(existing_df, incoming_df, start_date, end_date)


RELOAD_PREVIEW_SQL = f"""{WITH_RECORDS},
stored AS (SELECT {EVENT_COLUMNS_SQL} FROM raw_events),
offered AS (SELECT {EVENT_COLUMNS_SQL} FROM records WHERE export_name = 'nightly'), effects AS (
    SELECT *, 0 AS sign FROM (FROM stored INTERSECT ALL FROM offered)
    UNION ALL SELECT *, 1 FROM (FROM offered EXCEPT ALL FROM stored)
    UNION ALL SELECT *, -1 FROM (FROM stored EXCEPT ALL FROM offered)
)
SELECT day AS ds, count(*) FILTER (sign = 0) AS unchanged_rows,
    count(*) FILTER (sign = 1) AS added_rows, count(*) FILTER (sign = -1) AS removed_rows,
    coalesce(sum(sign * signed_amount), 0) AS net_effect,
    added_rows + removed_rows > 0 AS needs_reload
FROM ({dates_sql("2026-02-15", "2026-03-03")}) LEFT JOIN effects ON event_ts::DATE = day
GROUP BY day
"""


def export_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw events to CSV files sorted by event time and read them back as strings.

    The files are for external consumers. Values round-trip unchanged, except that empty strings are
    indistinguishable from nulls and timestamps are truncated to whole seconds.
    """
    export_dir = scratch_path(spark, "csv-export")
    write_export(read_raw_events(spark, data_dir), export_dir)
    return read_uploads(spark, export_dir, multiline=True).select(*EVENT_COLUMNS)


EXPORT_EVENTS_CSV_SQL = """
SELECT nullif(COLUMNS(* EXCLUDE loaded_at)::VARCHAR, '')
FROM (SELECT * REPLACE (strftime(event_ts, '%Y-%m-%d %H:%M:%S') AS event_ts) FROM raw_events)
"""
