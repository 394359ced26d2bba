"""Commands that build the staging layer and the marts."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallyhouse.cli.common import (
    MAX_AMOUNT_OPTION,
    CHANGES_OPTION,
    CSV_OPTIONS,
    DAY_OPTION,
    THRESHOLD_OPTIONS,
    MULTILINE_OPTION,
    PERIOD_OPTIONS,
    WAREHOUSE_OPTION,
    Arguments,
    CommandGroup,
    read_change_log,
    quality_gate_from_args,
    option,
    flag_option,
    warehouse_from_args,
)
from tallyhouse.plans import legacy, runs, transforms
from tallyhouse.plans.stored_staging import StoredStaging
from tallyhouse.plans.task_log import OK, TaskOutcome

commands = CommandGroup()

INCREMENTAL = flag_option("--incremental", "recompute and test only what has changed")
ONLY = option(
    "--only",
    "tasks to run",
    nargs="+",
    choices=runs.REBUILD_TASKS,
    default=runs.REBUILD_TASKS,
)


@commands.add(
    WAREHOUSE_OPTION | CSV_OPTIONS | DAY_OPTION | THRESHOLD_OPTIONS | INCREMENTAL
)
def run_day(spark: SparkSession, args: Arguments) -> bool:
    """Reload one day from CSV, run the quality gate, then rebuild and test the mart."""
    outcomes = runs.run_day(
        warehouse_from_args(spark, args),
        args.csv,
        args.day,
        quality_gate_from_args(args),
        multiline=args.multiline,
        incremental=args.incremental,
    )
    return _print_outcomes(outcomes)


@commands.add(
    WAREHOUSE_OPTION
    | option("--csv", "the export, for the load task")
    | MULTILINE_OPTION
    | ONLY
)
def rebuild(spark: SparkSession, args: Arguments) -> bool:
    """Load a full export, build the mart and test it, or run a subset of those tasks."""
    warehouse = warehouse_from_args(spark, args)
    return _print_outcomes(
        runs.rebuild(warehouse, args.csv, args.only, multiline=args.multiline)
    )


@commands.add(WAREHOUSE_OPTION)
def refresh(spark: SparkSession, args: Arguments) -> bool:
    """Recompute the mart from the earliest day reloaded since the last build."""
    print(
        f"recomputed {transforms.refresh_mart(warehouse_from_args(spark, args)).mart.count()} rows"
    )
    return True


@commands.add(WAREHOUSE_OPTION | MAX_AMOUNT_OPTION)
def guard(spark: SparkSession, args: Arguments) -> bool:
    """Rebuild the validated mart, quarantining events with implausible amounts."""
    warehouse = warehouse_from_args(spark, args)
    validated_mart = transforms.ValidatedMart(warehouse)
    validated_mart.rebuild(warehouse.raw.read(), args.max_amount)
    print(f"held {validated_mart.held.read().count()} events")
    return True


@commands.add(WAREHOUSE_OPTION | PERIOD_OPTIONS)
def close_months(spark: SparkSession, args: Arguments) -> bool:
    """Close each month in a period by storing the next month's opening balances."""
    warehouse = warehouse_from_args(spark, args)
    transforms.close_months(warehouse, warehouse.raw.read(), args.first, args.last)
    return True


@commands.add(WAREHOUSE_OPTION)
def merge_arrivals(spark: SparkSession, args: Arguments) -> bool:
    """Merge the raw rows loaded since the last merge into the stored staging table."""
    warehouse = warehouse_from_args(spark, args)
    staging = StoredStaging.of(warehouse)
    staging.merge_arrivals(warehouse.raw.read())
    print(f"merged up to {staging.cutoff()}")
    return True


@commands.add(WAREHOUSE_OPTION | CHANGES_OPTION)
def apply_changes(spark: SparkSession, args: Arguments) -> bool:
    """Apply CDC inserts, updates and deletes to the stored staging table."""
    StoredStaging.of(warehouse_from_args(spark, args)).apply_changes(
        read_change_log(spark, args)
    )
    return True


@commands.add(WAREHOUSE_OPTION)
def legacy_upsert(spark: SparkSession, args: Arguments) -> bool:
    """Upsert balances from the legacy events table into the legacy mart."""
    warehouse = warehouse_from_args(spark, args)
    legacy.upsert_balances(
        legacy.get_legacy_mart(warehouse),
        legacy.get_legacy_events_table(warehouse).read(),
    )
    return True


def _print_outcomes(outcomes: Mapping[str, TaskOutcome]) -> bool:
    for task, outcome in outcomes.items():
        metric_suffix = "" if outcome.measure is None else f" ({outcome.measure})"
        print(f"{task}: {outcome.status}{metric_suffix}")
        if outcome.message:
            print(outcome.message)
    return all(outcome.status == OK for outcome in outcomes.values())
