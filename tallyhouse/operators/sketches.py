"""Approximate aggregations using bounded-size sketches.

Sketches are merged in two stages. Otherwise, a single task per group would have to merge one
sketch from each of potentially a million input tasks.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.frames import explode_structs
from tallyhouse.functions.dates import month_start, utc_day
from tallyhouse.functions.predicates import is_bookable
from tallyhouse.schema import AMOUNT_TYPE, EVENT_TYPES

MERGE_GROUPS = 256
# 2^14 registers: 8 KB per day and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Ranks are within 0.02% of the group's size with 99% confidence, and exact up to this many rows.
QUANTILE_SKETCH_SIZE = 16_384


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_GROUPS))


def build_daily_seller_sketches(raw: DataFrame) -> DataFrame:
    """Return the ``row_count`` and a HyperLogLog ``sketch`` of seller IDs for each day ``dt``."""
    # Pre-aggregate by seller to use a hash aggregate. Sketching rows directly would fall back to
    # sort-based aggregation once a task sees more days than Spark keeps object buffers for.
    seller_counts = (
        raw.filter(is_bookable())
        .groupBy(utc_day("event_ts").alias("dt"), "seller_id")
        .count()
    )
    return seller_counts.groupBy("dt").agg(
        F.sum("count").alias("row_count"),
        hll_sketch_agg("seller_id", DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def active_sellers(
    sketches: DataFrame, period_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct sellers over trailing windows ending on each day in ``sketches``."""
    age = col("age")
    daily_row_count = F.max(when(age == 0, col("row_count")))

    def estimate_sellers(days: int) -> Column:
        merged = hll_union_agg(when(age < days, col("sketch")))
        return hll_sketch_estimate(merged).alias(f"sellers_{days}d")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(period_days) - 1))))
        .groupBy(date_add("dt", age).alias("dt"))
        .agg(daily_row_count.alias("row_count"), *map(estimate_sellers, period_days))
        .filter(col("row_count").isNotNull())
    )


def estimate_amount_quantiles(
    raw: DataFrame, permilles: Sequence[int] = (10, 500, 900, 990, 999)
) -> DataFrame:
    """Estimate amount quantiles per month and known event type using KLL sketches.

    The sketches store integer cents, so every estimate is an amount present in the input.
    """
    group_keys = ["month_start", "event_type"]
    known_type_events = raw.filter(col("event_type").isin(*EVENT_TYPES))
    cents = known_type_events.dropna(subset=["event_ts", "amount"]).select(
        month_start(utc_day("event_ts")).alias("month_start"),
        "event_type",
        _merge_group().alias("merge_group"),
        (col("amount") * 100).cast("long").alias("cents"),
    )
    partial = cents.groupBy(*group_keys, "merge_group").agg(
        kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    merged = partial.groupBy(*group_keys).agg(
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    ranks = array(*[lit(permille / 1000) for permille in permilles])
    estimates = merged.select(
        *group_keys,
        kll_sketch_get_n_bigint("sketch").alias("row_count"),
        posexplode(kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
            "index", "cents"
        ),
    )
    return estimates.select(
        *group_keys,
        get(lit(list(permilles)), "index").alias("permille"),
        "row_count",
        (col("cents") * lit(Decimal("0.01")))
        .cast(AMOUNT_TYPE)
        .alias("amount_estimate"),
    )


def find_heavy_hitters(
    raw: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find values in at least ``min_share`` of each string column's non-null rows, in one pass.

    The frequent-items sketches are sized to keep the count error below a fifth of that share. All
    qualifying values are therefore reported, and none below half the share.
    """
    max_tracked = round(20 / min_share)
    max_reported = round(2 / min_share)

    def build_key_struct(name: str) -> Column:
        entry = struct(lit(name).alias("column_name"), col(name).alias("key_value"))
        return when(col(name).isNotNull(), entry)

    def call_approx_top_k(step: str, column: str, size: int) -> Column:
        return call_function(f"approx_top_k_{step}", col(column), lit(size))

    keys = explode_structs(raw, map(build_key_struct, columns)).withColumn(
        "merge_group", _merge_group()
    )
    partial = keys.groupBy("column_name", "merge_group").agg(
        count("*").alias("rows"),
        call_approx_top_k("accumulate", "key_value", max_tracked).alias("sketch"),
    )
    merged = partial.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        call_approx_top_k("combine", "sketch", max_tracked).alias("sketch"),
    )
    return (
        merged.select(
            "column_name",
            "total_rows",
            inline(call_approx_top_k("estimate", "sketch", max_reported)),
        )
        .filter(col("count") >= col("total_rows") * (0.75 * min_share))
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
