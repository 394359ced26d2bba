"""Packs many tokens per row to reduce per-row overhead in Spark I/O, shuffles and Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    from_utf8,
    positions_in_segment,
    run_length_encode,
    sort_with_indices,
    to_utf8_buffers,
)

_TOKENS_PER_BUNDLE = 2**7


def pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows between ``offsets`` as binary values to avoid Spark's per-element overhead."""
    data = values.ravel().view(np.uint8)
    row_bytes = len(data) // max(1, len(values))
    return (
        from_utf8(data, offsets * row_bytes).view(pa.large_binary()).cast(pa.binary())
    )


def unpack_numbers(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``pack_numbers`` output into a flat array and the offsets of each packed value."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data, offsets = to_utf8_buffers(column.view(pa.large_string()))
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def pack_tokens(tokens: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the tokens between ``offsets`` with spaces.

    An empty segment becomes null, to distinguish it from a single empty token.
    """
    is_empty = pa.array(np.diff(offsets) == 0)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens, mask=is_empty), " ")


def unpack_tokens(column: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Unpack ``pack_tokens`` output into a flat array of tokens."""
    return pc.list_flatten(pc.split_pattern(column, " "))


def bundle_by_group(
    key_col: str, groups: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack each group's tokens into rows of bounded size, with the group id in ``key_col``.

    NumPy columns use ``pack_numbers`` and Arrow columns use ``pack_tokens``.
    """
    groups, order = sort_with_indices(groups)
    starts = np.flatnonzero(
        positions_in_segment(run_length_encode(groups)[1]) % _TOKENS_PER_BUNDLE == 0
    )
    bundles = {key_col: groups[starts]}
    offsets = np.append(starts, len(groups))
    for name, column in columns.items():
        if isinstance(column, np.ndarray):
            bundles[name] = pack_numbers(column.take(order, axis=0), offsets)
        else:
            bundles[name] = pack_tokens(column.take(order), offsets)
    return pa.record_batch(bundles)


def pooled(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches until each reaches ``target_bytes``. The last one may be smaller."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= target_bytes:
            batch = pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)
