"""Generic DataFrame helpers with no ledger-specific logic."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, get, inline, lit, struct, when
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import date_array
from tallyhouse.functions.predicates import all_of


def literal_frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan to avoid starting a Python worker."""

    def to_struct(row: Sequence) -> Column:
        pairs = zip(row, schema.fields, strict=True)
        return struct(
            *[
                lit(value).cast(field.dataType).alias(field.name)
                for value, field in pairs
            ]
        )

    structs = [to_struct(row) for row in rows]
    if not structs:
        return empty_frame(spark, schema)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets Catalyst prune the joins and unions that use it."""
    nulls = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema.fields
    ]
    return spark.range(1).select(*nulls).filter(lit(False))


def calendar_frame(spark: SparkSession, days: Sequence[date], column: str) -> DataFrame:
    """Return a DataFrame with one row per day."""
    return spark.range(1, numPartitions=1).select(
        explode(date_array(days)).alias(column)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def explode_structs(
    df: DataFrame, structs: Iterable[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per non-null struct, with its fields as columns.

    This takes a single scan, whereas a union of filtered copies would take several.
    """
    exploded_df = df.select(*keep, explode(array(*structs)).alias("entry"))
    return exploded_df.filter(col("entry").isNotNull()).select(*keep, "entry.*")


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so Catalyst does not inline it into every downstream use."""
    return explode(array(value))


def with_range_index(
    df: DataFrame, output_col: str, value: Column, bounds: Column, max_bounds: int
) -> DataFrame:
    """Add ``output_col``, the number of elements in the sorted array ``bounds`` below ``value``.

    This is a binary search with one projection per step, which keeps it in generated code.
    """
    df = df.withColumns({output_col: lit(0), "_sought": value})
    for bit in reversed(range(max_bounds.bit_length())):
        next_index = col(output_col) + 2**bit
        exceeds_bound = col("_sought") > get(bounds, next_index - 1)
        df = df.withColumn(
            output_col, when(exceeds_bound, next_index).otherwise(col(output_col))
        )
    return df.withColumn(output_col, prevent_inlining(col(output_col))).drop("_sought")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *extra_conditions: Column,
) -> DataFrame:
    """Inner or left join on null-safe equality of ``keys``, plus any ``extra_conditions``."""
    key_aliases = {name: f"_right_{name}" for name in keys}
    join_condition = all_of(
        [
            *(col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()),
            *extra_conditions,
        ]
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts the size of ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size)) <= threshold


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the source tables of ``df``, skipping those of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in sizes if size < default_size)


def sql_string_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
