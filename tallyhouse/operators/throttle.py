"""Throttles timestamps per key so that those kept are more than a cooldown period apart."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    sort_array,
    when,
)

from tallyhouse.frames import union_all
from tallyhouse.functions.dates import to_micros, micros_between
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.scratch import materialize

# Maximum number of timestamps collected into one key's array (8 MB).
FOLD_LIMIT = 1_000_000


def find_throttled_timestamps(
    df: DataFrame,
    key_col: str,
    time_col: str,
    cooldown: timedelta,
    fold_limit: int = FOLD_LIMIT,
) -> DataFrame:
    """Return the timestamps to drop: those within ``cooldown`` of the key's last kept timestamp.

    A key's first timestamp is always kept. Each decision depends on the previous one, so keys with
    multiple rows are processed by folding over their sorted timestamps. Keys with more than
    ``fold_limit`` rows are never collected into an array; iterative aggregation gives the same result.
    """
    df = df.select(key_col, time_col)
    repeated_keys = materialize(
        df.groupBy(key_col).count().filter("count > 1"), "repeated-keys"
    )
    candidates = salted_join(df, repeated_keys, [key_col], "count", [time_col])
    is_hot_key = col("count") > fold_limit
    dropped = _find_dropped_by_fold(
        candidates.filter(~is_hot_key), key_col, time_col, cooldown
    )
    if repeated_keys.filter(is_hot_key).isEmpty():
        return dropped
    hot_key_rows = materialize(candidates.filter(is_hot_key), "crowded-instants")
    hot_key_dropped = hot_key_rows.join(
        _find_kept_iteratively(hot_key_rows, key_col, time_col, cooldown),
        [key_col, time_col],
        "left_anti",
    )
    return dropped.unionByName(hot_key_dropped.select(key_col, time_col))


def _find_dropped_by_fold(
    df: DataFrame, key_col: str, time_col: str, cooldown: timedelta
) -> DataFrame:
    def append_if_past_cooldown(acc: Column, timestamp: Column) -> Column:
        is_past_cooldown = micros_between(element_at(acc, -1), timestamp) > to_micros(
            cooldown
        )
        return when(is_past_cooldown, concat(acc, array(timestamp))).otherwise(acc)

    collected = df.groupBy(key_col).agg(
        sort_array(collect_list(time_col)).alias("instants")
    )
    kept = aggregate("instants", F.slice("instants", 1, 1), append_if_past_cooldown)
    return collected.select(
        key_col, explode(array_except("instants", kept)).alias(time_col)
    )


def _find_kept_iteratively(
    df: DataFrame, key_col: str, time_col: str, cooldown: timedelta
) -> DataFrame:
    """Find the timestamps to keep, one per key per pass. A span of n cooldowns takes n + 1 passes."""
    results, candidates = [], df
    while True:
        kept = candidates.groupBy(key_col, "count").agg(
            F.min(time_col).alias("last_kept")
        )
        kept = materialize(kept, "kept-instants")
        if kept.isEmpty():
            return union_all(results)
        results.append(kept.select(key_col, col("last_kept").alias(time_col)))
        candidates = salted_join(df.drop("count"), kept, [key_col], "count", [time_col])
        candidates = candidates.filter(
            micros_between("last_kept", time_col) > to_micros(cooldown)
        )
