"""Commands that validate data without modifying it."""

import json
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tallyhouse.cli.common import (
    CSV_OPTIONS,
    DAY_OPTION,
    THRESHOLD_OPTIONS,
    PERIOD_OPTIONS,
    WAREHOUSE_OPTION,
    Arguments,
    CommandGroup,
    quality_gate_from_args,
    print_rows,
    flag_option,
    warehouse_from_args,
)
from tallyhouse.functions.dates import date_range
from tallyhouse.operators.balances import daily_balances
from tallyhouse.operators.quality import QualityReport, find_incidents
from tallyhouse.operators.reconciliation import detect_mart_drift
from tallyhouse.operators.staging import stage_bookings
from tallyhouse.plans.monitoring import (
    validate_day,
    get_metrics_table,
    record_quality_metrics,
)
from tallyhouse.sources.uploads import read_uploads

commands = CommandGroup()

JSON = flag_option("--json", "print reports as JSON lines")


@commands.add(WAREHOUSE_OPTION | DAY_OPTION | THRESHOLD_OPTIONS | JSON)
def gate(spark: SparkSession, args: Arguments) -> bool:
    """Run the quality gate on one loaded day of the raw table."""
    return _print_reports(
        [
            validate_day(
                warehouse_from_args(spark, args), args.day, quality_gate_from_args(args)
            )
        ],
        args.json,
    )


@commands.add(CSV_OPTIONS | THRESHOLD_OPTIONS | JSON)
def check(spark: SparkSession, args: Arguments) -> bool:
    """Validate an untrusted CSV file, or each entry in a directory."""
    uploads_df = read_uploads(spark, args.csv, args.multiline)
    reports = quality_gate_from_args(args).reports(uploads_df, by=["file_name"])
    return _print_reports(
        (
            [quality_gate_from_args(args).report(uploads_df)]
            if uploads_df.isEmpty()
            else reports
        ),
        args.json,
    )


@commands.add(WAREHOUSE_OPTION | PERIOD_OPTIONS | THRESHOLD_OPTIONS)
def monitor(spark: SparkSession, args: Arguments) -> bool:
    """Record quality metrics for a period and list all incidents. Fails if any is still open."""
    warehouse = warehouse_from_args(spark, args)
    days = date_range(args.first, args.last)
    record_quality_metrics(
        warehouse, warehouse.exported(days), quality_gate_from_args(args), days
    )
    incidents_df = find_incidents(get_metrics_table(warehouse).read())
    print_rows(incidents_df.orderBy("first_day", "check_name"))
    return incidents_df.filter("still_open").isEmpty()


@commands.add(WAREHOUSE_OPTION)
def verify(spark: SparkSession, args: Arguments) -> bool:
    """Count the rows that differ between the stored mart and a full rebuild."""
    warehouse = warehouse_from_args(spark, args)
    drift_df = detect_mart_drift(
        warehouse.mart.read(), daily_balances(stage_bookings(warehouse.raw.read()))
    )
    drift_counts = dict(drift_df.groupBy("drift").count().collect())
    print(json.dumps(drift_counts, sort_keys=True))
    return not drift_counts


def _print_reports(reports: Iterable[QualityReport], as_json: bool) -> bool:
    all_passed = True
    for report in reports:
        print(json.dumps(report.document()) if as_json else report.summary())
        all_passed &= not report.blocking
    return all_passed
