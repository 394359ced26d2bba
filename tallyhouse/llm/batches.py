"""Vectorized helpers for Arrow string arrays within a task. Arrays must not contain nulls."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(texts) + 1`` string offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, for segments delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, as delimited by ``offsets``."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return sorted_values[offsets[:-1]], offsets


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative integers in ascending order, along with their original indices.

    Packing each value and its index into a single integer makes the sort much faster.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.sort(values), np.argsort(values, kind="stable")
    packed = values.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & 2**index_bits - 1


def slice_by_bytes(texts: pa.Array, budget: int) -> Iterator[pa.Array]:
    """Yield consecutive slices, each under ``budget`` bytes excluding its last string."""
    _, offsets = to_utf8_buffers(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // budget, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end]


def iter_with_memory_release[T](batches: Iterable[T]) -> Iterator[T]:
    """Yield a task's batches, releasing unused memory to the OS after each one.

    Allocators would otherwise retain it for as long as Spark keeps the idle worker alive.
    """
    for batch in batches:
        yield batch
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    keys = keys.astype(np.uint64)
    keys ^= keys >> 30
    keys *= 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


class MemoizedArrayFunction:
    """Applies an array function to distinct strings only and caches results across calls.

    When the cached keys exceed ``budget`` bytes, the newer half is evicted, since frequent strings
    tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], budget: int = 16 * 2**20
    ):
        self._compute = compute
        self._budget = budget
        self._keys = pa.array([], pa.large_string())
        self._values = compute(self._keys)

    def __call__(self, strings: pa.Array) -> pa.Array:
        n_cached = len(self._keys)
        encoded = pa.concat_arrays(
            [self._keys, strings.cast(pa.large_string())]
        ).dictionary_encode()
        new_values = map(
            self._compute, slice_by_bytes(encoded.dictionary[n_cached:], 2**17)
        )
        values = pa.concat_arrays([self._values, *new_values])
        n_retained = len(values)
        while n_retained and encoded.dictionary[:n_retained].nbytes > self._budget:
            n_retained //= 2
        self._keys, self._values = encoded.dictionary[:n_retained], values[:n_retained]
        return values.take(encoded.indices[n_cached:])
