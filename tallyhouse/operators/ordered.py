"""Window computations over skewed keys that are too large for one task.

A plain window sends all rows of a key to one task, which does not scale when one seller holds a
third of the ledger. ``apply_window_scans`` range-partitions the rows by (key, order) into evenly
sized blocks, processes each block separately, and then carries state across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.frames import estimate_input_bytes, join_null_safe
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.session import get_fixed_partition_count
from tallyhouse.sources.buckets import Buckets

_BLOCK = "_block"
# On-disk input size per block. Decompressed and sorted, it takes about ten times as much memory.
_BLOCK_BYTES = 16 * 2**20
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowScan:
    """A window computation, split into the phases that ``apply_window_scans`` runs."""

    inside: Callable[[WindowSpec], Column]
    """Computes the partial result within a row's own block."""
    summary: Callable[[Column], Column]
    """Aggregates a key's rows in one block, given their sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a block's carry value from a window over the key's block summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the partial result from ``inside`` with the block's carry value."""


def running_sum(value: Column | str) -> WindowScan:
    """Build a scan that sums ``value`` through the current row, treating nulls as zero."""
    return WindowScan(
        inside=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        summary=lambda _: F.sum(value),
        across=lambda sums, window: F.sum(sums).over(window.rowsBetween(_START, -1)),
        combine=lambda partial, carry: coalesce_zero(partial) + coalesce_zero(carry),
    )


def row_number() -> WindowScan:
    return running_sum(lit(1))


def key_total(value: Column | str) -> WindowScan:
    """Build a scan that sums ``value`` over all rows of the key."""
    return WindowScan(
        inside=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summary=lambda _: F.sum(value),
        across=lambda sums, window: F.sum(sums).over(window.rowsBetween(_START, _END)),
        combine=lambda partial, carry: coalesce(carry, partial),
    )


def last_non_null(value: Column) -> WindowScan:
    """Build a scan that returns the last non-null ``value`` through the current row."""
    return WindowScan(
        inside=lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(_START, 0)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda last_values, window: last(last_values, True).over(
            window.rowsBetween(_START, -1)
        ),
        combine=coalesce,
    )


def lag_value(value: Column) -> WindowScan:
    """Build a scan that returns ``value`` from the key's previous row."""
    return _offset_scan(value, lag, max_by)


def lead_value(value: Column) -> WindowScan:
    """Build a scan that returns ``value`` from the key's next row."""
    return _offset_scan(value, lead, min_by)


def _offset_scan(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowScan:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this block.
    wrapped = struct(value.alias("value"))
    return WindowScan(
        inside=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        combine=lambda partial, carry: coalesce(partial, carry)["value"],
    )


def _partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order``. A larger input produces more blocks, not larger ones."""
    spark = df.sparkSession
    buckets = Buckets.lasting(
        spark, _BLOCK, at_least=ceil(estimate_input_bytes(df) / _BLOCK_BYTES)
    )
    if buckets.count > get_fixed_partition_count(spark):
        partitioned = df.repartitionByRange(buckets.count, *order)
    else:
        # Without an explicit partition count, adaptive execution coalesces small partitions.
        partitioned = df.repartitionByRange(*order)
    # Range bounds come from a sample, so materialize the blocks before they are reused.
    # Each block is one file of a bucketed table, so the window needs no second shuffle.
    partitioned = partitioned.withColumn(_BLOCK, buckets.key_of_partition(spark))
    return buckets.materialize(partitioned, "blocks", gather=False)


def apply_window_scans(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Add one column per scan, computed per key with the rows in ascending ``order``.

    ``order`` must be unique within a key. Null is treated as a regular key. Spark runs the last
    stage of ``df`` twice, first to sample the range bounds, so materialize it if it is expensive.
    """
    blocks = _partition_by_range(df, [*keys, *order])

    # Each block boundary splits at most one key, the last of the preceding block. Both broadcasts
    # therefore hold at most two rows per block.
    last_keys = (
        blocks.groupBy(_BLOCK).agg(F.max(struct(*keys)).alias("key")).select("key.*")
    )
    boundary_key_rows = join_null_safe(blocks, broadcast(last_keys), keys, "left_semi")
    summaries = boundary_key_rows.groupBy(_BLOCK, *keys).agg(
        *[scan.summary(struct(*order)).alias(name) for name, scan in scans.items()]
    )
    key_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carry_values = summaries.select(
        _BLOCK,
        *keys,
        *[
            scan.across(col(name), key_window).alias(f"_{name}")
            for name, scan in scans.items()
        ],
    )

    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    partials = blocks.withColumns(
        {name: scan.inside(block_window) for name, scan in scans.items()}
    )
    joined = join_null_safe(partials, broadcast(carry_values), [_BLOCK, *keys], "left")
    return joined.select(
        *df.columns,
        *[
            scan.combine(col(name), col(f"_{name}")).alias(name)
            for name, scan in scans.items()
        ],
    )
