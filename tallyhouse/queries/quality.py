"""Quality gate checks on raw and uploaded events, and data tests on built models."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.event_text import empty_as_null
from tallyhouse.operators import data_tests
from tallyhouse.operators.balances import daily_balances
from tallyhouse.operators.quality import Gate, find_incidents
from tallyhouse.operators.staging import stage_events
from tallyhouse.plans.monitoring import get_metrics_table, record_quality_metrics
from tallyhouse.plans.transforms import materialize_staged_events
from tallyhouse.queries.common import (
    BAD_AMOUNT,
    BAD_DOMAIN,
    KNOWN_TYPES,
    MISSING_REQUIRED,
    WITH_MART,
    create_empty_warehouse,
    create_uploads_folder,
)
from tallyhouse.schema import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    MART_SCHEMA,
    MAX_AMOUNT,
    MAX_ERROR_RATE,
    RAW_SCHEMA,
)
from tallyhouse.sources.inputs import read_raw_days, read_raw_events, read_table
from tallyhouse.sources.uploads import read_uploads

RAW_FLAGS_SQL = f"""
SELECT event_ts::DATE AS ds, {MISSING_REQUIRED} AS missing_required,
    count(*) OVER (PARTITION BY ds, event_id) > 1 AS repeated_id,
    {BAD_AMOUNT} AS bad_amount, {BAD_DOMAIN} AS bad_domain
FROM raw_events"""

_CHECK_COUNTS = """count(*) AS total_rows,
    count(*) FILTER (missing_required) AS missing_required,
    count(*) FILTER (repeated_id) AS repeated_id,
    count(*) FILTER (bad_amount) AS bad_amount, count(*) FILTER (bad_domain) AS bad_domain"""


def _report_sql(counts_sql: str, group_columns_sql: str = "") -> str:
    return f"""
    WITH counts AS (SELECT *, missing_required + repeated_id + bad_amount AS errors FROM ({counts_sql}))
    SELECT {group_columns_sql} check_name, severity, passed, failed_rows, total_rows, errors > 0 AS blocking,
        details
    FROM counts, LATERAL (VALUES
        ('required_fields_not_null', 'error', missing_required = 0, missing_required,
            missing_required || ' rows lack one of event_id, event_ts, seller_id'),
        ('unique_event_id', 'error', repeated_id = 0, repeated_id,
            repeated_id || ' rows share their event_id with another'),
        ('amount_within_range', 'error', bad_amount = 0, bad_amount,
            bad_amount || ' rows have an amount that is missing, no number or beyond 10000'),
        ('categorical_domains', 'warning', bad_domain = 0, bad_domain,
            bad_domain || ' rows have an unknown event_type or direction'),
        ('error_row_rate', 'error', errors * 50 <= total_rows, 0, 'errors amount to '
            || ((errors * 20000 // greatest(total_rows, 1) + 1) // 2 * 0.01)::DECIMAL(9, 2)
            || '% of the rows, against a limit of 2.00%')
    ) checks(check_name, severity, passed, failed_rows, details)"""


def flag_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each uploaded row with the checks it fails so the sender can fix it.

    Applies the quality gate's checks to string values. Duplicate IDs are detected per file.
    Unknown categories are flagged but do not count as errors.
    """
    uploads_df = read_table(spark, data_dir, "upload_rows")
    normalized_df = uploads_df.withColumns(
        {name: empty_as_null(col(name)) for name in EVENT_COLUMNS}
    )
    return Gate().flag_rows(normalized_df, by=["file_name"], row_id="row_id")


FLAG_UPLOAD_ROWS_SQL = f"""
WITH split AS (
    SELECT *, regexp_extract(amount, '^ *[+-]?([0-9]*)[.]?([0-9]*)(?:[eE]([+-]?[0-9]+))? *$',
        ['whole', 'fraction', 'exponent']) AS parts
    FROM upload_rows
), numbers AS (
    SELECT *, ltrim(parts.whole || parts.fraction, '0') AS digits,
        length(digits) - length(parts.fraction)
            + coalesce(try_cast(parts.exponent AS DOUBLE), 0) AS places
    FROM split
)
SELECT row_id, file_name, {MISSING_REQUIRED} OR event_ts = '' AS missing_required,
    count(*) OVER (PARTITION BY file_name, nullif(event_id, '')) > 1 AS repeated_id,
    coalesce(parts.whole || parts.fraction, '') = ''
        OR digits <> '' AND (places > 5 OR places = 5 AND rtrim(digits, '0') <> '1') AS bad_amount,
    {BAD_DOMAIN} AS bad_domain, missing_required OR repeated_id OR bad_amount AS has_error
FROM numbers
"""


def check_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five check results and the blocking status for each uploaded CSV file.

    Validates external files before they are loaded. All fields are read as strings, so a
    non-numeric amount is reported as a check failure instead of failing the job.
    """
    uploads_df = read_uploads(
        spark, create_uploads_folder(spark, data_dir), multiline=True
    )
    return Gate().report_rows(uploads_df, by=["file_name"])


CHECK_EVENT_FILES_SQL = _report_sql(
    f"SELECT file_name, {_CHECK_COUNTS} FROM ({FLAG_UPLOAD_ROWS_SQL}) GROUP BY file_name",
    "file_name,",
)


def gate_raw_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 2, 27),
    max_amount: Decimal = MAX_AMOUNT,
    max_error_rate: Decimal = MAX_ERROR_RATE,
) -> DataFrame:
    """Run the five quality gate checks on one day of the raw table.

    Missing keys, duplicate IDs and invalid amounts block the day, so expensive transformations do
    not run on bad input. Unknown categories only produce a warning. The fifth check compares the
    day's error rate with ``max_error_rate``. A day with no rows passes.
    """
    return Gate(max_amount, max_error_rate).report_rows(
        read_raw_days(spark, data_dir, day, day)
    )


GATE_RAW_DAY_SQL = _report_sql(
    f"SELECT {_CHECK_COUNTS} FROM ({RAW_FLAGS_SQL}) WHERE ds = '2026-02-27'"
)


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the quality gate metrics for each day of the raw table.

    These metrics feed trend dashboards. A row that fails two checks counts twice in ``error_rate``,
    which can therefore exceed 1.
    """
    warehouse = create_empty_warehouse(spark)
    record_quality_metrics(warehouse, read_raw_events(spark, data_dir))
    return get_metrics_table(warehouse).read()


QUALITY_HISTORY_SQL = f"""
SELECT *, (missing_required + repeated_id + bad_amount) / total_rows AS error_rate,
    error_rate > 0 AS blocking
FROM (SELECT ds, {_CHECK_COUNTS} FROM ({RAW_FLAGS_SQL}) GROUP BY ds)
"""


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive days that fail the same blocking check into incidents.

    A week-long failure should trigger one alert rather than seven. Each incident reports its worst
    day and whether it is still open on the latest day.
    """
    return find_incidents(Gate().daily_counts(read_raw_events(spark, data_dir)))


QUALITY_INCIDENTS_SQL = f"""
WITH history AS (FROM ({QUALITY_HISTORY_SQL}) WHERE ds IS NOT NULL), failing AS (
    SELECT ds, check_name, failed,
        ds - 1 IS DISTINCT FROM lag(ds) OVER (PARTITION BY check_name ORDER BY ds) AS opens
    FROM history, LATERAL (VALUES ('required_fields_not_null', missing_required),
        ('unique_event_id', repeated_id), ('amount_within_range', bad_amount)) t(check_name, failed)
    WHERE failed > 0
)
SELECT check_name, min(ds) AS first_day, max(ds) AS last_day, sum(failed)::BIGINT AS failed_rows,
    first(ds ORDER BY failed DESC, ds) AS worst_day,
    max(ds) = (SELECT max(ds) FROM history) AS still_open
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY check_name ORDER BY ds) AS run FROM failing)
GROUP BY check_name, run
"""


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven standard data tests on the staging view and the stored mart.

    Pass the results to ``data_tests.require_passed`` to raise an exception on failure.
    """
    staged_df = materialize_staged_events(read_raw_events(spark, data_dir))
    mart_table = create_empty_warehouse(spark).mart
    mart_table.replace(daily_balances(staged_df))
    return data_tests.run_model_tests(staged_df, mart_table.read())


MODEL_DATA_TESTS_SQL = f"""{WITH_MART}
SELECT *, failures = 0 AS passed FROM (VALUES
    ('staging', 'not_null_event_id', (SELECT count(*) FROM staged WHERE event_id IS NULL)),
    ('staging', 'not_null_seller_id', (SELECT count(*) FROM staged WHERE seller_id IS NULL)),
    ('staging', 'unique_event_id',
        (SELECT count(event_id) FROM (SELECT event_id FROM staged GROUP BY 1 HAVING count(*) > 1))),
    ('staging', 'accepted_event_type',
        (SELECT count(DISTINCT event_type) FROM staged WHERE event_type NOT IN {KNOWN_TYPES})),
    ('staging', 'accepted_direction',
        (SELECT count(DISTINCT direction) FROM staged WHERE direction NOT IN ('in', 'out'))),
    ('mart', 'not_null_dt', (SELECT count(*) FROM mart WHERE dt IS NULL)),
    ('mart', 'not_null_seller_id', (SELECT count(*) FROM mart WHERE seller_id IS NULL)),
    ('mart', 'not_null_inflow', (SELECT count(*) FROM mart WHERE inflow IS NULL)),
    ('mart', 'not_null_outflow', (SELECT count(*) FROM mart WHERE outflow IS NULL)),
    ('mart', 'balance_reconciles',
        (SELECT count(*) FROM mart WHERE abs(net_change - (inflow - outflow)) > 0.01)),
    ('mart', 'flows_non_negative', (SELECT count(*) FROM mart WHERE inflow < 0 OR outflow < 0))
) tests(model_name, test_name, failures)
"""


def stored_mart_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy mart rows that fail a null, sign, reconciliation or continuity test.

    The legacy mart allowed manual edits, so its totals may be inconsistent. Returns one row per
    mart row and failed test, with ``difference`` set when a total is off by more than a cent.
    """
    return data_tests.mart_violations(read_table(spark, data_dir, "legacy_balances"))


STORED_MART_VIOLATIONS_SQL = """
WITH checked AS (
    SELECT *, net_change::DECIMAL(38, 2) - inflow + outflow AS gap,
        running_balance::DECIMAL(38, 2) - net_change
            - lag(running_balance, 1, 0) OVER (PARTITION BY seller_id ORDER BY dt) AS jump
    FROM legacy_balances
)
SELECT seller_id, dt, test_name, difference FROM checked, LATERAL (VALUES
    ('not_null_inflow', inflow IS NULL, NULL), ('not_null_outflow', outflow IS NULL, NULL),
    ('flows_non_negative', inflow < 0 OR outflow < 0, NULL),
    ('balance_reconciles', abs(gap) > 0.01, gap), ('balance_continues', abs(jump) > 0.01, jump)
) tests(test_name, fails, difference) WHERE fails
"""


def declared_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-defined column tests on the raw, staging and mart layers.

    Analysts add a ``not_null``, ``unique`` or ``accepted_values`` test as a row in ``test_rules``.
    A rule that does not match its model's schema is reported as ``invalid``; the others still run.
    """
    raw_df = read_raw_events(spark, data_dir)
    staged_df = stage_events(raw_df)
    models = {"raw": raw_df, "staging": staged_df, "mart": daily_balances(staged_df)}
    return data_tests.run_declared_tests(
        read_table(spark, data_dir, "test_rules"), models
    )


_MODEL_COLUMNS = [
    (model, table, field.name, field.dataType.typeName() == "string")
    for model, table, schema in [
        ("raw", "raw_events", RAW_SCHEMA),
        ("staging", "staged", EVENT_SCHEMA),
        ("mart", "mart", MART_SCHEMA),
    ]
    for field in schema
]
_KNOWN_COLUMNS = ", ".join(
    f"('{m}', '{c}', {is_text})" for m, _, c, is_text in _MODEL_COLUMNS
)
_ALL_VALUES = " UNION ALL ".join(
    f"SELECT '{m}', '{c}', {c}::VARCHAR, count(*) FROM {table} GROUP BY {c}"
    for m, table, c, _ in _MODEL_COLUMNS
)
DECLARED_COLUMN_TESTS_SQL = f"""{WITH_MART},
known(model_name, column_name, is_text) AS (VALUES {_KNOWN_COLUMNS}),
found(model_name, column_name, value, copies) AS ({_ALL_VALUES}), results AS (
    SELECT rule_id, count(*) FILTER (CASE test_kind
        WHEN 'not_null' THEN false WHEN 'unique' THEN value IS NOT NULL AND copies > 1
        ELSE value IS NOT NULL AND NOT coalesce(list_contains(accepted, value), false) END)
        + coalesce(sum(copies) FILTER (test_kind = 'not_null' AND value IS NULL), 0)::BIGINT
        AS failures
    FROM test_rules JOIN known USING (model_name, column_name)
        LEFT JOIN found USING (model_name, column_name)
    WHERE test_kind IN ('not_null', 'unique') OR test_kind = 'accepted_values' AND is_text
    GROUP BY rule_id
)
SELECT rule_id, CASE WHEN failures IS NULL THEN 'invalid' WHEN failures = 0 THEN 'pass'
    ELSE 'fail' END AS status, failures
FROM test_rules LEFT JOIN results USING (rule_id)
"""
