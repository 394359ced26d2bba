"""Streaming deduplication in Spark's state store, implemented with aggregations.

``dropDuplicates`` would shuffle every duplicate of a key to one task and keep an arbitrary one. An
aggregation combines duplicates before the shuffle and chooses deterministically. To detect new
rows, it also aggregates ``batch_stamp``, which is constant within a batch and strictly increasing
across batches (see ``StreamJob.stamp``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyhouse.functions.predicates import is_stageable
from tallyhouse.schema import EVENT_COLUMNS


def deduplicate_by_key(
    stream: DataFrame, batch_stamp: Column, keys: Sequence[str], **min_cols: Column
) -> DataFrame:
    """Emit each key once, in its first batch, with that batch's minimum of each of ``min_cols``.

    Both the keys and the minimums are retained in the state store.
    """
    is_new = (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    min_exprs = [F.min(value).alias(name) for name, value in min_cols.items()]
    by_key = stream.withColumn("seen_at", batch_stamp).groupBy(*keys)
    return by_key.agg(is_new, *min_exprs).filter("is_new").drop("is_new")


def deduplicate_versions(
    raw: DataFrame, batch_stamp: Column, **min_cols: Column
) -> DataFrame:
    """Filter to valid rows and deduplicate them on all event columns."""
    return deduplicate_by_key(
        raw.filter(is_stageable()), batch_stamp, EVENT_COLUMNS, **min_cols
    )


def stage_event_updates(
    raw: DataFrame,
    batch_stamp: Column,
    columns: Sequence[str],
    with_first: bool = False,
) -> DataFrame:
    """Stage a stream, emitting a row when an event id is new or gets a higher-priority version.

    ``with_first`` adds the struct ``first``. For an update, it holds the version selected in the
    id's first batch, identified by its batch stamp. For a new id it is null.
    """
    aggregates = [F.min(struct(*columns, "seen_at")).alias("winner")]
    output = [col("winner")[name].alias(name) for name in columns]
    if with_first:
        aggregates.append(F.min(struct("seen_at", *columns)).alias("first"))
        output.append(
            when(col("first.seen_at") < batch_stamp, col("first")).alias("first")
        )
    by_id = (
        raw.filter(is_stageable())
        .withColumn("seen_at", batch_stamp)
        .groupBy("event_id")
    )
    return (
        by_id.agg(*aggregates)
        .filter(col("winner.seen_at") == batch_stamp)
        .select("event_id", *output)
    )
