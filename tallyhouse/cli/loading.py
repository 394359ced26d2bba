"""Commands that load events into the raw layer and export them from it."""

from pyspark.sql import SparkSession

from tallyhouse.cli.common import (
    CSV_OPTIONS,
    DAY_OPTION,
    THRESHOLD_OPTIONS,
    MULTILINE_OPTION,
    OUTPUT_OPTION,
    PERIOD_OPTIONS,
    WAREHOUSE_OPTION,
    Arguments,
    CommandGroup,
    quality_gate_from_args,
    option,
    print_rows,
    required_option,
    warehouse_from_args,
)
from tallyhouse.functions.dates import date_range
from tallyhouse.plans import legacy, loads
from tallyhouse.plans.catch_up import PASSED, CatchUpRunner
from tallyhouse.sources.exports import write_export
from tallyhouse.streaming.ingest import MessageIngestion

commands = CommandGroup()

QUEUE = required_option("--requests", "Parquet table of run requests")
QUEUE |= required_option("--exports", "folder with one entry per export")
DAMAGED = required_option("--csv", "a damaged CSV file or a folder of them")
DAMAGED |= required_option(
    "--name", "name of this salvage; using it again replaces its rows"
)
NAME = option(
    "--name", "name of this source; a load replaces only its own rows", default="main"
)


@commands.add(WAREHOUSE_OPTION | CSV_OPTIONS | DAY_OPTION)
def load_day(spark: SparkSession, args: Arguments) -> bool:
    """Overwrite one day of the raw table."""
    row_count = loads.load_day(
        warehouse_from_args(spark, args), args.csv, args.day, args.multiline
    )
    print(f"loaded {row_count} rows for {args.day}")
    return True


@commands.add(WAREHOUSE_OPTION | CSV_OPTIONS)
def load_all(spark: SparkSession, args: Arguments) -> bool:
    """Overwrite the entire raw table."""
    print(
        f"loaded {loads.load_all(warehouse_from_args(spark, args), args.csv, args.multiline)} rows"
    )
    return True


@commands.add(WAREHOUSE_OPTION | CSV_OPTIONS | NAME)
def load_files(spark: SparkSession, args: Arguments) -> bool:
    """Load CSV files of any layout, mapping columns by header, and list the rejected files."""
    result = loads.load_by_header(
        warehouse_from_args(spark, args), args.csv, args.name, args.multiline
    )
    print(f"loaded {result.loaded_rows} rows")
    print_rows(result.refused_files.orderBy("file_path"))
    return result.refused_files.isEmpty()


@commands.add(
    WAREHOUSE_OPTION
    | required_option("--state", "folder of the messages stream")
    | PERIOD_OPTIONS
    | NAME
)
def load_streamed(spark: SparkSession, args: Arguments) -> bool:
    """Load a period's events ingested by the messages stream, alongside the rows from exports."""
    events_table = MessageIngestion(spark, args.state).events
    if events_table.latest() is None:
        raise SystemExit(f"no messages have been ingested under {args.state}")
    days = date_range(args.first, args.last)
    channel = f"stream-{args.name}"
    row_count = warehouse_from_args(spark, args).replace_raw_days(
        events_table.read(), days, channel
    )
    print(f"loaded {row_count} rows")
    return True


@commands.add(WAREHOUSE_OPTION | CSV_OPTIONS | PERIOD_OPTIONS | THRESHOLD_OPTIONS)
def backfill(spark: SparkSession, args: Arguments) -> bool:
    """Backfill a period, reloading only the days that pass the quality gate."""
    day_status_df = loads.backfill(
        warehouse_from_args(spark, args),
        args.csv,
        args.first,
        args.last,
        quality_gate_from_args(args),
        args.multiline,
    )
    print_rows(day_status_df.orderBy("ds"))
    return day_status_df.filter("NOT published").isEmpty()


@commands.add(WAREHOUSE_OPTION | QUEUE | MULTILINE_OPTION | THRESHOLD_OPTIONS)
def catch_up(spark: SparkSession, args: Arguments) -> bool:
    """Process a table of requests to reload and validate individual days."""
    runner = CatchUpRunner(
        warehouse_from_args(spark, args),
        args.exports,
        quality_gate_from_args(args),
        args.multiline,
    )
    requests_df = spark.read.parquet(args.requests)
    runner.serve(requests_df)
    processed_df = runner.log.read().join(requests_df, "request_id", "left_semi")
    print_rows(processed_df.orderBy("requested_at", "request_id"))
    return processed_df.filter(processed_df.status != PASSED).isEmpty()


@commands.add(WAREHOUSE_OPTION | DAMAGED)
def salvage(spark: SparkSession, args: Arguments) -> bool:
    """Load the parseable lines of a corrupt export and quarantine the rest."""
    loader = loads.SalvageLoader(warehouse_from_args(spark, args), args.name)
    loader.load_files(args.csv)
    loader.publish()
    print_rows(loader.outcome().groupBy("status").count().orderBy("status"))
    return True


@commands.add(WAREHOUSE_OPTION | CSV_OPTIONS)
def legacy_load(spark: SparkSession, args: Arguments) -> bool:
    """Atomically append an export to the legacy events table, enforcing its constraints."""
    row_count = legacy.get_legacy_events_table(
        warehouse_from_args(spark, args)
    ).bulk_load(args.csv, args.multiline)
    print(f"loaded {row_count} rows")
    return True


@commands.add(WAREHOUSE_OPTION | OUTPUT_OPTION)
def export(spark: SparkSession, args: Arguments) -> bool:
    """Write the raw table as time-ordered CSV files."""
    write_export(warehouse_from_args(spark, args).raw.read(), args.out)
    return True
