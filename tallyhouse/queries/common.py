"""Shared query setup helpers and their equivalent SQL fragments.

All SQL in this package expects a DuckDB session in UTC with one view per input table.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.staging import stage_bookings
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.archive import restore_exports, restore_uploads
from tallyhouse.sources.inputs import read_raw_days, read_raw_events, read_table
from tallyhouse.sources.scratch import scratch_path


def read_bookings(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    if through:
        return stage_bookings(read_raw_days(spark, data_dir, None, through))
    return stage_bookings(read_raw_events(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with an isolated directory and namespaces."""
    return Warehouse(
        spark, scratch_path(spark, "warehouse"), prefix=f"w{uuid.uuid4().hex[:12]}_"
    )


def create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with its raw table seeded from ``raw_events``."""
    warehouse = create_empty_warehouse(spark)
    warehouse.replace_raw(read_raw_events(spark, data_dir))
    return warehouse


def create_all_exports_folder(spark: SparkSession, data_dir: str) -> str:
    """Write all exports in ``export_lines`` as CSV files to a new directory and return its path."""
    exports_dir = scratch_path(spark, "exports")
    restore_exports(read_table(spark, data_dir, "export_lines"), exports_dir)
    return exports_dir


def create_export_folder(spark: SparkSession, data_dir: str, export_name: str) -> str:
    """Write one export in ``export_lines`` as CSV files to a new directory and return its path."""
    export_dir = scratch_path(spark, "export")
    lines_df = read_table(spark, data_dir, "export_lines")
    restore_exports(lines_df.filter(col("export_name") == export_name), export_dir)
    return export_dir


def create_uploads_folder(spark: SparkSession, data_dir: str) -> str:
    """Write all uploads in ``upload_rows`` as CSV files to a new directory and return its path."""
    uploads_dir = scratch_path(spark, "uploads")
    restore_uploads(read_table(spark, data_dir, "upload_rows"), uploads_dir)
    return uploads_dir


BODY_COLUMNS_SQL = "event_ts, seller_id, event_type, currency, amount, signed_amount, direction, source_system"
EVENT_COLUMNS_SQL = f"event_id, {BODY_COLUMNS_SQL}"
DEDUP_ORDER = ", ".join(f"{name} NULLS FIRST" for name in BODY_COLUMNS_SQL.split(", "))
IS_VALID = "event_id IS NOT NULL AND event_ts IS NOT NULL AND seller_id <> ''"
KNOWN_TYPES = "('order', 'payout', 'refund', 'fee')"
BAD_DOMAIN = (
    f"NOT coalesce(event_type IN {KNOWN_TYPES} AND direction IN ('in', 'out'), false)"
)
BAD_AMOUNT = "coalesce(abs(amount) > 10000, true)"
MISSING_REQUIRED = (
    "(coalesce(event_id, '') = '' OR coalesce(seller_id, '') = '' OR event_ts IS NULL)"
)
CREDIT = "CASE WHEN signed_amount > 0 THEN signed_amount ELSE 0 END"
DEBIT = "CASE WHEN signed_amount < 0 THEN -signed_amount ELSE 0 END"
SIGNED_AMOUNT = "coalesce(signed_amount, 0)"


def staged_sql(raw_table: str) -> str:
    return f"""
    SELECT {EVENT_COLUMNS_SQL} FROM {raw_table} WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DEDUP_ORDER}) = 1"""


def mart_sql(events_table: str, account_columns: str = "seller_id") -> str:
    return f"""
    SELECT *, sum(net_change) OVER (PARTITION BY {account_columns} ORDER BY dt) AS running_balance
    FROM (
        SELECT event_ts::DATE AS dt, {account_columns},
            sum({CREDIT}) AS inflow, sum({DEBIT}) AS outflow, sum({SIGNED_AMOUNT}) AS net_change
        FROM {events_table} GROUP BY ALL
    )"""


def dates_sql(start_date: str, end_date: str, step: str = "1 DAY") -> str:
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL {step})"
    return f"SELECT unnest({series})::DATE AS day"


def _is_valid_timestamp_sql(field: str) -> str:
    return f"""({field} IS NULL OR coalesce(
        regexp_full_match({field}, '[0-9: -]{{19}}') AND {field} NOT LIKE '0000%'
        AND strftime(try_strptime({field}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = {field},
        false))"""


def _is_valid_amount_sql(field: str) -> str:
    return f"({field} IS NULL OR regexp_full_match({field}, '-?[0-9]{{1,16}}([.][0-9]{{1,2}})?'))"


_TYPED_FIELDS = """
    cells[1] AS event_id, try_cast(cells[2] AS TIMESTAMP)::TIMESTAMPTZ AS event_ts,
    cells[3] AS seller_id, cells[4] AS event_type, cells[5] AS currency,
    try_cast(cells[6] AS DECIMAL(18, 2)) AS amount,
    try_cast(cells[7] AS DECIMAL(18, 2)) AS signed_amount,
    cells[8] AS direction, cells[9] AS source_system"""

_PAYLOAD_FIELDS = ", ".join(
    f"nullif(payload ->> '{name}', '')" for name in EVENT_COLUMNS_SQL.split(", ")
)
# DuckDB's JSON parser accepts NaN and trailing commas, and normalizes unquoted numbers. Filter out
# messages with that invalid syntax and quote numeric amounts before parsing.
LOADED_MESSAGES = rf"""
    SELECT message_id, received_at, {_TYPED_FIELDS} FROM (
        SELECT *, if(json_valid(payload), [{_PAYLOAD_FIELDS}], NULL) AS cells FROM (
            SELECT DISTINCT * REPLACE (regexp_replace(payload,
                '(amount"\s*:\s*)(-?(0|[1-9][0-9]*)([.eE][0-9eE+-]+)?)', '\1"\2"', 'g') AS payload)
            FROM event_messages WHERE regexp_matches(payload, '^\s*[{{]')
                AND NOT regexp_matches(payload, ',\s*[}}]\s*$|":\s*(NaN|-?Infinity)')))
    WHERE cells IS NOT NULL AND {_is_valid_timestamp_sql("cells[2]")}
        AND {_is_valid_amount_sql("cells[6]")} AND {_is_valid_amount_sql("cells[7]")}"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

WITH_STAGED = f"WITH staged AS ({staged_sql('raw_events')})"
WITH_MART = f"{WITH_STAGED}, mart AS ({mart_sql('staged')})"
WITH_RECORDS = f"""
WITH split AS (
    SELECT line_id, export_name,
        regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{8}}') AS is_shaped,
        [nullif(if(c LIKE '"%', replace(c[2:-2], '""', '"'), c), '')
            FOR c IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS cells
    FROM export_lines WHERE line_no <> 1 AND line_text <> ''
), lines AS (
    SELECT line_id, export_name, {_TYPED_FIELDS}, CASE
        WHEN NOT is_shaped THEN 'bad_shape'
        WHEN NOT {_is_valid_timestamp_sql("cells[2]")} THEN 'bad_time'
        WHEN NOT ({_is_valid_amount_sql("cells[6]")} AND {_is_valid_amount_sql("cells[7]")})
            THEN 'bad_amount'
        END AS fault
    FROM split
), records AS (
    SELECT export_name, {EVENT_COLUMNS_SQL} FROM lines WHERE fault IS NULL
), damaged AS (
    SELECT DISTINCT export_name FROM lines WHERE fault IS NOT NULL
)"""
