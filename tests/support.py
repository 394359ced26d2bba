"""Helpers for building small synthetic test inputs and comparing results."""

import csv
import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schema import EVENT_COLUMNS, RAW_SCHEMA

# Disable partition coalescing and auto broadcast joins so small inputs shuffle like large ones.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def june(day):
    return date(2026, 6, day)


def event(
    event_id="e1", ts="2026-06-01 10:00:00", seller="S1", signed="10.00", **changes
):
    """Build a raw row loaded at its event time: a payout if ``signed`` < 0, otherwise an order."""
    signed = None if signed is None else Decimal(signed)
    is_outflow = signed is not None and signed < 0
    ts = at(ts) if isinstance(ts, str) else ts
    return {
        "event_id": event_id,
        "event_ts": ts,
        "seller_id": seller,
        "event_type": "payout" if is_outflow else "order",
        "currency": "USD",
        "amount": None if signed is None else abs(signed),
        "signed_amount": signed,
        "direction": "out" if is_outflow else "in",
        "source_system": "shop",
        "loaded_at": ts or at("2026-06-01"),
    } | changes


def create_df(spark, rows, schema=RAW_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def deliver(job, *rows, schema=RAW_SCHEMA):
    """Append rows to a streaming job's input directory and process all available data."""
    input_dir = f"{job.root}/inbox"
    create_df(job.spark, list(rows), schema).write.parquet(input_dir, mode="append")
    job.run_available(job.spark.readStream.schema(schema).parquet(input_dir))


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps as UTC datetimes."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def format_event_fields(row):
    """Format an event's nine fields as strings, preserving nulls."""

    def format_value(value):
        if isinstance(value, datetime):
            return value.strftime("%Y-%m-%d %H:%M:%S")
        return None if value is None else str(value)

    return {name: format_value(row[name]) for name in EVENT_COLUMNS}


def csv_line(row, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(format_event_fields(row).values())
    return buffer.getvalue().removesuffix("\r\n")


def write_csv(path, rows, line_end="\n"):
    """Write events to a CSV export file and return its path. String rows are written verbatim."""
    lines = [
        ",".join(EVENT_COLUMNS),
        *(r if isinstance(r, str) else csv_line(r) for r in rows),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes((line_end.join(lines) + line_end).encode())
    return str(path)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows.

    Row order is ignored and doubles are compared to ten significant digits.
    """

    def to_row_multiset(table):
        return Counter(
            tuple(
                float(f"{v:.10g}") if isinstance(v, float) else v for v in row.values()
            )
            for row in table.to_pylist()
        )

    def get_column_types(table):
        return [
            (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected), (
        actual.schema,
        expected.schema,
    )
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, lacking {list(missing)[:3]}"


@contextmanager
def running_ahead(request, run):
    """Precompute a module-scoped fixture's results in a thread pool.

    Calls ``run`` with the parameters of each selected test that uses the fixture. Query planning
    dominates runtime on small tables, so several jobs run concurrently. Yields a function that
    takes the same parameters and blocks until the corresponding result is ready.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {frozenset(case.items()): pool.submit(run, **case) for case in cases}
    try:
        yield lambda **case: futures.pop(frozenset(case.items())).result()
    finally:
        pool.shutdown(cancel_futures=True)


def new_session(session, settings):
    spark = session.newSession()
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark
