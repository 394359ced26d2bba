"""Commands that populate the report tables or run a named query."""

import inspect
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse import queries
from tallyhouse.cli.common import (
    CHANGES_OPTION,
    OUTPUT_OPTION,
    PERIOD_OPTIONS,
    WAREHOUSE_OPTION,
    Arguments,
    CommandGroup,
    read_change_log,
    option,
    print_rows,
    required_option,
    warehouse_from_args,
)
from tallyhouse.functions.dates import date_range
from tallyhouse.plans.reports import (
    AuditTrail,
    FeatureMart,
    SellerActivitySketches,
    StatementMart,
)

commands = CommandGroup()

WINDOWS = option("--windows", "lengths in days", nargs="+", type=int, default=(7, 30))
QUERY = option(
    "query",
    "one of %(choices)s",
    choices=sorted(queries.get_queries_by_name()),
    metavar="QUERY",
)
QUERY |= required_option(
    "--tables", "a folder that holds <table>.parquet, or a warehouse"
)
QUERY |= option(
    "--set", "the query's parameters", nargs="+", default=[], metavar="NAME=VALUE"
)


@commands.add(WAREHOUSE_OPTION | PERIOD_OPTIONS)
def statements(spark: SparkSession, args: Arguments) -> bool:
    """Issue monthly seller statements for a period."""
    warehouse = warehouse_from_args(spark, args)
    StatementMart(warehouse).issue(warehouse.raw.read(), args.first, args.last)
    return True


@commands.add(WAREHOUSE_OPTION | WINDOWS)
def features(spark: SparkSession, args: Arguments) -> bool:
    """Rebuild the table of each seller's trailing-window features."""
    warehouse = warehouse_from_args(spark, args)
    FeatureMart(warehouse, args.windows).rebuild(warehouse.raw.read())
    return True


@commands.add(WAREHOUSE_OPTION | CHANGES_OPTION)
def audit_trail(spark: SparkSession, args: Arguments) -> bool:
    """Rebuild the event version history. Fails if the change log has gaps."""
    trail = AuditTrail(warehouse_from_args(spark, args))
    trail.rebuild(read_change_log(spark, args))
    gap_count = trail.table.read().filter("chain_broken").count()
    print(f"{gap_count} versions do not follow from the one before")
    return gap_count == 0


@commands.add(WAREHOUSE_OPTION | PERIOD_OPTIONS)
def active_sellers(spark: SparkSession, args: Arguments) -> bool:
    """Store sketches for a period and print daily, weekly and monthly active seller estimates."""
    warehouse = warehouse_from_args(spark, args)
    days = date_range(args.first, args.last)
    sketches = SellerActivitySketches(warehouse)
    sketches.record(warehouse.raw.read_partitions(days), days)
    estimates_df = sketches.active_sellers()
    print_rows(
        estimates_df.filter(estimates_df.dt.between(args.first, args.last)).orderBy(
            "dt"
        )
    )
    return True


@commands.add(QUERY | OUTPUT_OPTION)
def query(spark: SparkSession, args: Arguments) -> bool:
    """Run a query by name and write its result to a new Parquet directory."""
    query_fn = queries.get_queries_by_name()[args.query]
    params = inspect.signature(query_fn).parameters.values()
    defaults = {
        param.name: param.default
        for param in params
        if param.default is not param.empty
    }
    overrides = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise SystemExit(
                f"{args.query} has no parameter {name}, only {list(defaults)}"
            )
        overrides[name] = _parse_as_type_of(defaults[name], text)
    query_fn(spark, args.tables, **overrides).write.parquet(args.out)
    return True


def _parse_as_type_of(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return tuple(_parse_as_type_of(default[0], part) for part in text.split(","))
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )
