"""Salted join of rows to their per-key aggregate, spreading hot keys across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing downstream relies on its partitioning. Here the aggregate already has each key's row count,
so explicit salting can guarantee the split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.frames import fits_broadcast, join_null_safe

ROWS_PER_SALT = 5_000
MAX_SALTS = 4_096
# Any key that is not among the 1,000 largest holds at most 0.1% of the rows.
MAX_SALTED_KEYS = 1_000


def salted_join(
    df: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: Sequence[Column | str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a null-safe inner or left join of ``df`` with ``aggregates``, salting hot keys.

    ``aggregates`` has one row per key, and ``size`` names its column of approximate row counts in
    ``df``. If ``aggregates`` is small enough to broadcast, ``df`` is not shuffled. Otherwise
    ``aggregates`` is read twice, and hot keys are salted by the hash of ``spread_by``.
    """
    if fits_broadcast(aggregates):
        return join_null_safe(df, broadcast(aggregates), keys, how)

    hot_key_salt_count = least(ceil(col(size) / rows_per_salt), lit(MAX_SALTS)).alias(
        "_salts"
    )
    largest_keys = aggregates.filter(col(size) > rows_per_salt).orderBy(
        desc(size), *keys
    )
    hot_keys = broadcast(
        largest_keys.limit(MAX_SALTED_KEYS).select(*keys, hot_key_salt_count)
    )

    salt_count = coalesce("_salts", lit(1))
    salted = join_null_safe(df, hot_keys, keys, "left")
    salted = salted.withColumn("_salt", pmod(xxhash64(*spread_by), salt_count)).drop(
        "_salts"
    )
    replicated = join_null_safe(aggregates, hot_keys, keys, "left")
    replicated = replicated.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    ).drop("_salts")
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")
