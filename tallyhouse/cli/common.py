"""Command registration, shared options and helpers for the CLI."""

import argparse
import json
from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import Gate
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import CHANGE_SCHEMA, MAX_AMOUNT, MAX_ERROR_RATE

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], bool]
Options = dict[str, dict[str, object]]


def option(flag: str, help_text: str, **kwargs: object) -> Options:
    """Define an option whose ``kwargs`` are passed to argparse. Combine options with ``|``."""
    return {flag: {"help": help_text, **kwargs}}


def required_option(flag: str, help_text: str) -> Options:
    return option(flag, help_text, required=True)


def flag_option(flag: str, help_text: str) -> Options:
    return option(flag, help_text, action="store_true")


def day(flag: str, help_text: str) -> Options:
    return option(
        flag, help_text, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )


WAREHOUSE_OPTION = required_option("--warehouse", "root folder of the warehouse")
WAREHOUSE_OPTION |= option(
    "--prefix", "prefix of the raw, staging and dwh namespaces", default=""
)
MULTILINE_OPTION = flag_option("--multiline", "allow line breaks inside quoted cells")
CSV_OPTIONS = (
    required_option("--csv", "a CSV file or a folder of them") | MULTILINE_OPTION
)
DAY_OPTION = day("--day", "the UTC day to work on")
PERIOD_OPTIONS = day("--first", "first UTC day of the period") | day(
    "--last", "its last day"
)
MAX_AMOUNT_OPTION = option(
    "--max-amount", "largest plausible amount", type=Decimal, default=MAX_AMOUNT
)
MAX_ERROR_RATE_OPTION = option(
    "--max-error-rate", "tolerated share", type=Decimal, default=MAX_ERROR_RATE
)
THRESHOLD_OPTIONS = MAX_AMOUNT_OPTION | MAX_ERROR_RATE_OPTION
CHANGES_OPTION = required_option(
    "--changes", "Parquet table of the source's change log"
)
OUTPUT_OPTION = required_option("--out", "folder to write")


class CommandGroup:
    """A group of related commands. Each handler's name and docstring become its CLI name and help.

    A handler returns True on success and False if the data failed validation.
    """

    def __init__(self) -> None:
        self._options: dict[Handler, Options] = {}

    def add(self, options: Options) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._options[handler] = options
            return handler

        return register

    def add_to(self, subparsers: argparse.Action) -> None:
        for handler, options in self._options.items():
            name = handler.__name__.replace("_", "-")
            help_text = handler.__doc__
            parser = subparsers.add_parser(name, help=help_text, description=help_text)
            for flag, kwargs in options.items():
                parser.add_argument(flag, **kwargs)
            parser.set_defaults(handler=handler)


def warehouse_from_args(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def quality_gate_from_args(args: Arguments) -> Gate:
    return Gate(args.max_amount, args.max_error_rate)


def read_change_log(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(args.changes)


def print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(), default=str))
