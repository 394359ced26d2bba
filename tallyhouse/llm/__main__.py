"""Runs one training-data query on a folder of tables and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="a folder that holds <table>.parquet"
    )
    parser.add_argument("--out", required=True, help="new folder to write")
    args = parser.parse_args(argv)

    spark = spark or build_session(f"tallyhouse {args.query}")
    with scratch_scope(spark):
        queries_by_name[args.query](spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
