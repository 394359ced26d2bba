"""Build training batches with a fixed token budget, using length buckets that minimize padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from tallyhouse.frames import union_all, with_range_index
from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.sources.scratch import materialize

# Number each bucket's rows within 4,096 equal hash ranges, so no task processes a whole bucket.
_RANGE_BITS = 12


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket boundaries that minimize total padding.

    Uses dynamic programming: ``cost[j]`` is the minimum padded token count for the ``j`` shortest
    lengths, and each pass allows one more bucket. The optimal start of the last bucket is
    non-decreasing in ``j``, so each pass uses divide and conquer. Ties go to the smaller boundary.
    """
    lengths = np.array([0, *sorted(histogram)])
    if len(histogram) <= n_buckets:
        return lengths[1:].tolist()
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths[1:].tolist())])
    cost, starts_by_pass = lengths * cum_counts, []
    for _ in range(n_buckets - 1):
        next_cost = cost.copy()
        starts = np.zeros(len(lengths), int)
        pending = [(1, len(histogram), 0, len(histogram))]
        while pending:
            low, high, min_start, max_start = pending.pop()
            if low > high:
                continue
            j = (low + high) // 2
            candidates = slice(min_start, min(max_start, j - 1) + 1)
            totals = cost[candidates] + lengths[j] * (
                cum_counts[j] - cum_counts[candidates]
            )
            starts[j], next_cost[j] = min_start + totals.argmin(), totals.min()
            pending += [
                (low, j - 1, min_start, starts[j]),
                (j + 1, high, starts[j], max_start),
            ]
        cost = next_cost
        starts_by_pass.append(starts)
    ends = [len(histogram)]
    for starts in reversed(starts_by_pass):
        ends.append(starts[ends[-1]])
    return sorted({int(lengths[end]) for end in ends if end})


def pack_sequences(
    docs: DataFrame,
    max_length: int = 2048,
    batch_tokens: int = 65_536,
    n_buckets: int = 16,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
) -> DataFrame:
    """Split documents into sequences and assign them to batches. Return one row per sequence.

    A document is split into sequences of ``max_length`` plus a remainder, described by ``doc_id``,
    ``part`` (0-based), ``token_start`` and ``n_tokens``. Each is padded to the ``padded_length`` of
    its ``bucket`` and assigned a ``slot`` in batch ``batch_id``. A batch holds at most
    ``batch_tokens`` including padding, and only a bucket's last batch may be partial. Within a
    bucket, sequences are shuffled by a hash of id and part, which also breaks ties between equal
    lengths and does not depend on the partitioning.

    A document whose length is null or not positive gets one row of 0 tokens and no batch. Duplicate
    rows and null ids are treated like any other row. Only the id and length columns are read.
    """
    if n_buckets < 1 or not 0 < max_length <= batch_tokens:
        raise ValueError(
            "packing needs a bucket, and room in a batch for the longest sequence"
        )
    sequences = materialize(
        _split_into_sequences(docs, id_col, length_col, max_length), "sequences"
    )
    non_empty = sequences.filter(col("n_tokens") > 0)
    # Safe to collect: the histogram has at most max_length rows.
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = np.array(optimal_boundaries(histogram, n_buckets), int)
    capacities = batch_tokens // boundaries
    sizes = np.bincount(
        boundaries.searchsorted(list(histogram)), list(histogram.values())
    )
    batch_offsets = lengths_to_offsets(np.ceil(sizes / capacities))

    bucketed = with_range_index(
        non_empty, "bucket", col("n_tokens"), _long_array_literal(boundaries), n_buckets
    )
    length_col, capacity, batch_offset = (
        get(_long_array_literal(values), col("bucket"))
        for values in (boundaries, capacities, batch_offsets)
    )
    batched = _with_bucket_position(bucketed).select(
        *bucketed.columns,
        length_col.alias("padded_length"),
        (batch_offset + call_function("div", col("place"), capacity)).alias("batch_id"),
        (col("place") % capacity).cast("int").alias("slot"),
    )
    return union_all([batched, sequences.filter(col("n_tokens") == 0)])


def _long_array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<long>")


def _split_into_sequences(
    docs: DataFrame, id_col: str, length_col: str, max_length: int
) -> DataFrame:
    total = greatest(col(length_col).cast("long"), lit(0))
    totals = docs.select(col(id_col).alias("doc_id"), total.alias("total"))
    starts = sequence(lit(0), greatest(col("total") - 1, lit(0)), lit(max_length))
    return totals.select("*", posexplode(starts).alias("part", "token_start")).select(
        "doc_id",
        "part",
        "token_start",
        least(col("total") - col("token_start"), lit(max_length)).alias("n_tokens"),
    )


def _with_bucket_position(sequences: DataFrame) -> DataFrame:
    """Add ``place``, each sequence's 0-based position within its bucket."""
    sort_key = xxhash64("doc_id", "part")
    with_range = sequences.withColumn("range", shiftright(sort_key, 64 - _RANGE_BITS))
    # Safe to broadcast: one row per bucket and hash range, regardless of the input size.
    sizes = with_range.groupBy("bucket", "range").count()
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("range")) - col(
        "count"
    )
    offsets = sizes.select("bucket", "range", offset.alias("rows_before"))

    window = Window.partitionBy("bucket", "range").orderBy(
        sort_key, "doc_id", "part", "n_tokens"
    )
    position = col("rows_before") + row_number().over(window) - 1
    return with_range.join(broadcast(offsets), ["bucket", "range"]).withColumn(
        "place", position
    )
