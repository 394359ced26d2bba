"""End-to-end pipeline runs, from CSV export to tested mart."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import date_range, in_date_range
from tallyhouse.plans.catch_up import CatchUpRunner
from tallyhouse.plans.loads import SalvageLoader
from tallyhouse.plans.runs import rebuild, run_day
from tallyhouse.plans.task_log import TaskLog
from tallyhouse.plans.transforms import rebuild_mart, refresh_mart
from tallyhouse.queries.common import (
    BAD_AMOUNT,
    EVENT_COLUMNS_SQL,
    KNOWN_TYPES,
    LOADED_MESSAGES,
    WITH_RECORDS,
    dates_sql,
    create_empty_warehouse,
    create_export_folder,
    create_all_exports_folder,
    create_loaded_warehouse,
    mart_sql,
    staged_sql,
)
from tallyhouse.queries.loading import IS_ERROR_ROW, reloaded_sql
from tallyhouse.sources.exports import parse_export
from tallyhouse.sources.inputs import read_table, read_table_stream
from tallyhouse.streaming.ingest import MessageIngestion

_WITH_EXPORT_DAYS = f"""{WITH_RECORDS}, offers AS (
    SELECT export_name, event_ts::DATE AS ds, count(*) AS loaded, bool_or(is_error) AS blocks
    FROM (SELECT *, {IS_ERROR_ROW} AS is_error FROM records) GROUP BY ALL
)"""


def daily_run(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 2, 27),
    export_name: str = "nightly",
) -> DataFrame:
    """Run the daily pipeline and return the mart, which is empty if the run stopped early.

    Reloads ``day`` from the export's CSV files, runs the quality gate, then rebuilds and tests
    staging and the mart. A malformed export or a blocked day stops the run before the mart is
    built. Data test failures mark the run as failed but leave the mart in place.
    """
    warehouse = create_loaded_warehouse(spark, data_dir)
    run_day(warehouse, create_export_folder(spark, data_dir, export_name), day)
    return warehouse.mart.read()


DAILY_RUN_SQL = f"""{_WITH_EXPORT_DAYS},
raw AS ({reloaded_sql("raw_events", "nightly", "'2026-02-27'")}), staged AS ({staged_sql("raw")})
FROM ({mart_sql("staged")})
WHERE 'nightly' NOT IN (FROM damaged)
    AND NOT EXISTS (FROM offers WHERE export_name = 'nightly' AND ds = '2026-02-27' AND blocks)
"""


def daily_run_incremental(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2026, 2, 24), date(2026, 2, 27)),
    export_name: str = "nightly",
) -> DataFrame:
    """Return the mart after incremental daily runs that recompute from the earliest changed day.

    A day blocked by the quality gate stays in the raw table, so the next passing run includes it.
    """
    warehouse = create_loaded_warehouse(spark, data_dir)
    export_path = create_export_folder(spark, data_dir, export_name)
    rebuild_mart(warehouse, index_ids=True)
    for day in days:
        run_day(warehouse, export_path, day, incremental=True)
    return warehouse.mart.read()


DAILY_RUN_INCREMENTAL_SQL = f"""{_WITH_EXPORT_DAYS}, runs AS (
    SELECT ds, NOT coalesce(blocks, false) AS passes
    FROM (VALUES (DATE '2026-02-24'), (DATE '2026-02-27')) days(ds)
    LEFT JOIN (FROM offers WHERE export_name = 'nightly') USING (ds)
), built AS (SELECT ds FROM runs WHERE ds <= (SELECT max(ds) FROM runs WHERE passes)),
raw AS ({reloaded_sql("raw_events", "nightly", "FROM built")}), staged AS ({staged_sql("raw")})
{mart_sql("staged")}
"""


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 3, 2),
    export_names: Sequence[str] = ("nightly", "resend"),
) -> DataFrame:
    """Run one day from an export, rerun it from the corrected export, and return the task log.

    The log has one row per run and task, with its status (ok, failed or skipped) and ``measure``:
    rows loaded, quality gate errors, mart rows or failed tests. The rerun overwrites the rows from
    the first run, so a blocked day needs no manual cleanup.
    """
    warehouse = create_loaded_warehouse(spark, data_dir)
    for export_name in export_names:
        run_day(warehouse, create_export_folder(spark, data_dir, export_name), day)
    return TaskLog(warehouse).read().select("run_no", "task", "status", "measure")


def _task_log_sql(run_no: int, export_name: str) -> str:
    return f"""FROM (
    WITH raw AS ({reloaded_sql("raw_events", export_name, "'2026-03-02'")}),
    staged AS ({staged_sql("raw")}), figures AS (
        SELECT '{export_name}' IN (FROM damaged) AS refused, count(*) AS loaded,
            coalesce(sum(errors), 0)::BIGINT AS errors,
            (SELECT count(*) FROM ({mart_sql("staged")})) AS mart_rows,
            (EXISTS (FROM staged WHERE event_type NOT IN {KNOWN_TYPES}))::BIGINT
                + (EXISTS (FROM staged WHERE direction NOT IN ('in', 'out')))::BIGINT AS failing
        FROM (
            SELECT (event_id IS NULL OR seller_id IS NULL)::INT + {BAD_AMOUNT}::INT
                + (count(*) OVER (PARTITION BY event_id) > 1)::INT AS errors
            FROM raw WHERE event_ts::DATE = '2026-03-02'
        )
    )
    SELECT {run_no} AS run_no, task, if(skipped, 'skipped', if(failed, 'failed', 'ok')) AS status,
        if(skipped OR refused, NULL, figure) AS measure
    FROM figures, LATERAL (VALUES
        ('load', false, refused, loaded), ('gate', refused, errors > 0, errors),
        ('transform', refused OR errors > 0, false, mart_rows),
        ('test', refused OR errors > 0, failing > 0, failing)
    ) tasks(task, skipped, failed, figure))"""


DAILY_RUN_RESTART_SQL = f"{WITH_RECORDS} {_task_log_sql(1, 'nightly')} UNION ALL {_task_log_sql(2, 'resend')}"


def catch_up_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued requests to reload and validate single days, and return the run log.

    Requests run in order of request time. Each ends as ``passed``, ``blocked`` (its rows stay
    loaded) or ``refused`` (its export is missing or malformed). A failure does not stop later
    requests. The log records the day's row count before and after each request.
    """
    runner = CatchUpRunner(
        create_loaded_warehouse(spark, data_dir),
        create_all_exports_folder(spark, data_dir),
    )
    runner.serve(read_table(spark, data_dir, "run_requests"))
    return runner.log.read().select(
        "request_id", "ds", "status", "rows_before", "rows_after"
    )


CATCH_UP_RUNS_SQL = f"""{_WITH_EXPORT_DAYS}, served AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
        export_name IN (FROM damaged) OR export_name NOT IN (SELECT export_name FROM export_lines)
            AS refused
    FROM run_requests LEFT JOIN offers USING (export_name, ds)
)
SELECT request_id, ds, CASE WHEN refused THEN 'refused' WHEN blocks THEN 'blocked' ELSE 'passed' END
    AS status, rows_before, if(refused, rows_before, coalesce(loaded, 0)) AS rows_after
FROM (
    SELECT *, coalesce(
        (SELECT arg_max(coalesce(e.loaded, 0), e.turn) FROM served e
            WHERE e.ds = s.ds AND e.turn < s.turn AND NOT e.refused),
        (SELECT count(*) FROM raw_events WHERE event_ts::DATE = s.ds)) AS rows_before
    FROM served s
)
"""


def full_rebuild(
    spark: SparkSession, data_dir: str, export_name: str = "nightly"
) -> DataFrame:
    """Build a new warehouse from one export and return its mart (empty for a malformed export).

    Used to bootstrap or restore a warehouse. Skips the quality gate because staging handles
    duplicates and missing keys, and historical data is expected to have some bad days. Data tests
    still run and report their results.
    """
    warehouse = create_empty_warehouse(spark)
    rebuild(warehouse, create_export_folder(spark, data_dir, export_name))
    return warehouse.mart.read()


FULL_REBUILD_SQL = f"""{WITH_RECORDS},
raw AS (FROM records ANTI JOIN damaged USING (export_name) WHERE export_name = 'nightly'),
staged AS ({staged_sql("raw")}) {mart_sql("staged")}
"""


def incremental_balance_refresh(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 2, 20),
    export_name: str = "nightly",
) -> DataFrame:
    """Reload a past day without the quality gate and return the mart refreshed from that day on.

    The refresh starts from stored opening balances and matches a full rebuild, even when a later
    duplicate replaces a voided event or a seller has no events left on a day.
    """
    warehouse = create_loaded_warehouse(spark, data_dir)
    rebuild_mart(warehouse, index_ids=True)
    export_path = create_export_folder(spark, data_dir, export_name)
    parsed_export = parse_export(
        spark, export_path, keep=in_date_range("event_ts", day, day)
    )
    warehouse.replace_raw_days(parsed_export.records, [day])
    refresh_mart(warehouse)
    return warehouse.mart.read()


INCREMENTAL_BALANCE_REFRESH_SQL = f"""{WITH_RECORDS},
raw AS ({reloaded_sql("raw_events", "nightly", "'2026-02-20'", refuse_damaged=False)}),
staged AS ({staged_sql("raw")}) {mart_sql("staged")}
"""


def all_channels_run(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 2, 15),
    end_date: date = date(2026, 3, 3),
    export_name: str = "nightly",
    malformed_export_name: str = "salvage",
) -> DataFrame:
    """Build the mart from exported, streamed and salvaged raw rows, skipping the quality gate.

    The date range is reloaded from the export before and after the other two loads. A reload
    replaces only exported rows and preserves streamed and salvaged ones, so the loads are
    idempotent and order-independent. Staging deduplicates events across channels.
    """
    warehouse = create_loaded_warehouse(spark, data_dir)
    days = date_range(start_date, end_date)
    export_path = create_export_folder(spark, data_dir, export_name)
    export_df = parse_export(
        spark, export_path, keep=in_date_range("event_ts", start_date, end_date)
    ).records
    warehouse.replace_raw_days(export_df, days)

    ingestion = MessageIngestion(spark, warehouse.path("streams/main"))
    ingestion.run_available(read_table_stream(spark, data_dir, "event_messages"))
    warehouse.replace_channel(ingestion.events.read(), "stream-main")

    salvage_loader = SalvageLoader(warehouse, "main")
    salvage_loader.load_files(
        create_export_folder(spark, data_dir, malformed_export_name)
    )
    salvage_loader.publish()

    warehouse.replace_raw_days(export_df, days)
    return rebuild_mart(warehouse).mart


ALL_CHANNELS_RUN_SQL = f"""{WITH_RECORDS}, raw AS (
    {reloaded_sql("raw_events", "nightly", dates_sql("2026-02-15", "2026-03-03"), False)}
    UNION ALL SELECT {EVENT_COLUMNS_SQL} FROM ({LOADED_MESSAGES})
    UNION ALL SELECT {EVENT_COLUMNS_SQL} FROM records WHERE export_name = 'salvage'
), staged AS ({staged_sql("raw")}) {mart_sql("staged")}
"""
