"""Detect operations posted more than once under different ids, which staging cannot deduplicate."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.frames import union_all
from tallyhouse.functions.dates import MINUTE, to_micros, micros_between, time_bucket
from tallyhouse.functions.predicates import is_stageable
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.scratch import materialize

DUPLICATE_KEYS = ("seller_id", "event_type", "signed_amount")


def find_double_posting_groups(
    raw: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """Group event ids into connected components of matching rows.

    Rows match if they have the same seller, type and amount and are at most ``tolerance`` apart.
    """
    members = connected_components(
        _build_edges(_find_candidates(raw, tolerance), tolerance)
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    groups = materialize(groups, "posting-groups")
    return salted_join(members, groups, ["component"], "group_size", ["node"]).select(
        col("node").alias("event_id"), "group_id", "group_size"
    )


def _find_candidates(raw: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return the rows that have a potential duplicate in the same or an adjacent time bucket.

    Counting key hashes avoids shuffling strings. A hash collision only adds an extra candidate.
    """
    events = (
        raw.filter(is_stageable())
        .dropna(subset=DUPLICATE_KEYS)
        .select(
            *DUPLICATE_KEYS,
            time_bucket("event_ts", tolerance).alias("slot"),
            "event_id",
            "event_ts"
        )
    )
    hashed = events.withColumn("likeness", xxhash64(*DUPLICATE_KEYS))
    bucket, bucket_pair = col("slot"), col("pair")
    candidate_buckets = (
        hashed.withColumn("pair", explode(array(bucket, bucket + 1)))
        .groupBy("likeness", "pair")
        .count()
        .filter(col("count") > 1)
        .withColumn("slot", explode(array(bucket_pair - 1, bucket_pair)))
        .groupBy("likeness", "slot")
        .agg(F.max("count").alias("rows"))
    )
    candidates = salted_join(
        hashed.withColumn("input_part", spark_partition_id()),
        materialize(candidate_buckets, "crowded-slots"),
        keys=["likeness", "slot"],
        size="rows",
        spread_by=["event_id", "input_part"],
    )
    return materialize(candidates.select(*events.columns).distinct(), "suspects")


def _build_edges(candidates: DataFrame, tolerance: timedelta) -> DataFrame:
    """Build at most one edge per row, with the same connectivity as all matching pairs.

    Rows with equal keys in a time bucket of length ``tolerance`` all match, so each is linked to
    the bucket's smallest id. Two buckets are linked if the last row of one is within ``tolerance``
    of the first row of the next.
    """
    bucket_keys = [*DUPLICATE_KEYS, "slot"]
    buckets = candidates.groupBy(*bucket_keys).agg(
        count("*").alias("rows"),
        F.min("event_id").alias("a"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    window = Window.partitionBy(*DUPLICATE_KEYS).orderBy("slot")
    matches_previous = micros_between(
        lag("last_ts").over(window), "first_ts"
    ) <= to_micros(tolerance)
    buckets = buckets.select(
        *bucket_keys,
        "rows",
        "a",
        when(matches_previous, lag("a").over(window)).alias("b")
    )
    has_multiple_rows = col("rows") > 1
    buckets = materialize(
        buckets.filter(has_multiple_rows | col("b").isNotNull()), "posting-cells"
    )

    multi_row_buckets = buckets.filter(has_multiple_rows).drop("b")
    bucket_members = salted_join(
        candidates, multi_row_buckets, bucket_keys, "rows", ["event_id", "event_ts"]
    )
    return union_all(
        [
            bucket_members.select("a", col("event_id").alias("b")),
            buckets.select("a", "b"),
        ]
    )
