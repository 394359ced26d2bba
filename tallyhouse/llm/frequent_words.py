"""Batch tokenization and frequent-token lookup for a language model."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import slice_by_bytes, from_utf8, to_utf8_buffers
from tallyhouse.llm.maxent import word_hashes

_HASH_BATCH_BYTES = 2**15
# Shorter tokens are padded with 0xFF, which never occurs in UTF-8, and compared as two uint64s.
_KEY_BYTES = 16
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
# Tokens per chunk, sized so that their keys fit in the CPU cache.
_CHUNK = 2**14
# Hash prefix length. A lookup scans from the first hash with the same prefix.
_TOP_BITS = 18


def tokenize_with_separators(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return alternating tokens and separators, and the offsets delimiting each text's tokens.

    Tokens are ASCII-lowercased words, plus an empty token marking the end of each text.
    """
    end_marker, separator = pa.array([" . ", ""], texts.type)
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts), end_marker, separator)
    )
    is_space = np.append(
        True, (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    )
    boundaries = np.flatnonzero(np.append(is_space[1:] != is_space[:-1], True))
    offsets = boundaries.searchsorted(offsets)
    boundaries[offsets[1:] - 1] -= 1
    return from_utf8(data, boundaries), offsets // 2


def token_hashes(tokens: pa.Array) -> np.ndarray:
    hash_batches = map(word_hashes, slice_by_bytes(tokens, _HASH_BATCH_BYTES))
    return np.concatenate([np.empty(0, np.uint64), *hash_batches])


def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build a key of two uint64s for each byte range. Ranges must be in ascending order.

    Keys uniquely identify tokens shorter than ``_KEY_BYTES``.
    """
    data = np.append(data[starts[0] : ends[-1]], np.zeros(_KEY_BYTES, np.uint8))
    windows = np.ndarray(
        len(data) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", data, strides=(1,)
    )
    keys = windows[starts - starts[0]].view(np.uint64).reshape(-1, 2)
    return keys | _PADDING_MASKS.take(ends - starts, axis=0, mode="clip")


@dataclass(frozen=True)
class FrequentWords:
    rows: pa.RecordBatch
    """Each ``token`` with its ``count``, ``rank`` and ``hash``, sorted by count for locality."""

    @classmethod
    def of(cls, rows: pa.Table) -> "FrequentWords":
        rows = pa.record_batch(
            [column.combine_chunks() for column in rows], rows.column_names
        )
        rows = rows.append_column("hash", pa.array(token_hashes(rows["token"])))
        return cls(rows.sort_by([("count", "descending"), ("token", "ascending")]))

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def find(self, segments: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Look up the tokens produced by ``tokenize_with_separators``.

        Return each token's row index (-1 if not found), the unmatched tokens, and their hashes.
        """
        row_indices = self._by_key(segments)
        misses = np.flatnonzero(row_indices < 0)
        tokens = segments.take(2 * misses).cast(pa.string()).dictionary_encode()
        hashes = token_hashes(tokens.dictionary)
        indices = tokens.indices.to_numpy()
        row_indices[misses] = fallback_rows = self._by_hash(
            tokens.dictionary, hashes
        ).take(indices)
        unmatched = indices[fallback_rows < 0]
        return row_indices, tokens.dictionary.take(unmatched), hashes.take(unmatched)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * 0xBF58476D1CE4E5B9 + keys[:, 1] * 0x94D049BB133111EB
        return (hashes >> 64 - self._slot_bits).view(np.int64)

    @property
    def _slot_bits(self) -> int:
        return (len(self.rows) - 1).bit_length() + 2

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Each row's key and a slot-to-row hash table. Collisions keep the most frequent token."""
        data, offsets = to_utf8_buffers(self.rows["token"])
        keys = _keys(data, offsets[:-1], offsets[1:])
        order = np.argsort(self.column("count"))
        slot_to_row = np.zeros(2**self._slot_bits, np.int32)
        slot_to_row[self._slots(keys)[order]] = order
        return keys, slot_to_row

    def _by_key(self, segments: pa.Array) -> np.ndarray:
        """Fast path: return the row index of each short token found in its slot, otherwise -1."""
        row_indices = np.full(len(segments) // 2, -1, np.int32)
        if not len(self.rows):
            return row_indices
        (row_keys, slot_to_row), (data, offsets) = self._table, to_utf8_buffers(
            segments
        )
        for start in range(0, len(row_indices), _CHUNK):
            chunk = slice(start, start + _CHUNK)
            starts = offsets[:-1:2][chunk]
            ends = offsets[1::2][chunk]
            keys = _keys(data, starts, ends)
            candidate_rows = slot_to_row.take(self._slots(keys))
            differences = keys ^ row_keys.take(candidate_rows, axis=0)
            is_match = (differences[:, 0] | differences[:, 1] == 0) & (
                ends - starts < _KEY_BYTES
            )
            row_indices[chunk] += (candidate_rows + 1) * is_match
        return row_indices

    @cached_property
    def _rising_hashes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes plus a max-value sentinel, their row indices, and each prefix's offset."""
        rows = np.argsort(self.column("hash"), kind="stable").astype(np.int32)
        hashes = np.append(self.column("hash")[rows], np.uint64(2**64 - 1))
        starts = hashes.searchsorted(
            np.arange(2**_TOP_BITS, dtype=np.uint64) << 64 - _TOP_BITS
        )
        return hashes, np.append(rows, rows[0]), starts.astype(np.int32)

    def _by_hash(self, tokens: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each token's row index, or -1. On a hash collision, only the first is found."""
        row_indices = np.full(len(tokens), -1)
        if not len(self.rows):
            return row_indices
        sorted_hashes, rows, starts = self._rising_hashes
        positions = starts[hashes >> 64 - _TOP_BITS]
        pending = np.arange(len(hashes))
        while len(
            pending := pending[sorted_hashes[positions[pending]] < hashes[pending]]
        ):
            positions[pending] += 1
        hash_matches = np.flatnonzero(sorted_hashes[positions] == hashes)
        rows = rows[positions[hash_matches]]
        is_match = pc.equal(self.rows["token"].take(rows), tokens.take(hash_matches))
        row_indices[hash_matches] = np.where(
            is_match.to_numpy(zero_copy_only=False), rows, -1
        )
        return row_indices
