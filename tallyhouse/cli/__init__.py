"""Command-line interface for scheduled jobs. Exit code 1 means that the data was rejected."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.cli import building, checking, loading, reporting, scoring, streaming
from tallyhouse.plans.legacy import ConstraintViolation
from tallyhouse.session import build_session
from tallyhouse.sources.exports import MalformedExportError
from tallyhouse.sources.scratch import scratch_scope

COMMAND_MODULES = (building, loading, checking, reporting, scoring, streaming)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in COMMAND_MODULES:
        module.commands.add_to(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = spark or build_session(f"tallyhouse {args.command}")
    try:
        with scratch_scope(spark):
            return 0 if args.handler(spark, args) else 1
    except (MalformedExportError, ConstraintViolation) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
