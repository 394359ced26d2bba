"""Numerical routines for a hashed maximum-entropy language model (Mikolov et al., ASRU 2011).

The model uses a hierarchical softmax: the vocabulary is sorted by prefix and count, then
recursively bisected by total count down to single words. A word's probability is the product of the
branch probabilities on its path. Each history feature is hashed to one weight per branch. Weights
are added to the unigram log odds, so all-zero weights give the unigram model.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import pairwise
from math import log2
from operator import iadd

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    positions_in_segment,
    run_length_encode,
    splitmix64,
    sort_with_indices,
    to_utf8_buffers,
)

# Tokens per chunk when traversing a block of levels, sized to keep their weights in the CPU cache.
_CHUNK = 2**11
# Tokens per chunk when hashing histories, sized to keep the hashes in the CPU cache.
_HASHING_CHUNK = 2**13
# Tree levels per block. A feature's weights for one block are contiguous in memory.
_BLOCK_LEVELS = 4
_MIN_WEIGHT_BITS = 21
# Upper bound on the summed weights of one binary decision, so its odds cannot overflow.
MAX_LOGIT = 30
# Words with the same prefix share ancestor classes, so rare words benefit from the others' data.
PREFIX_BYTES = 2
_ALIGNMENT_BYTES = 256
_UFUNC_BUFFER_SIZE = 2**10


def word_hashes(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each token, with the token's prefix in the low bytes."""
    data, offsets = to_utf8_buffers(tokens)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(splitmix64((positions_in_segment(offsets) + 1) << 8 | data), out=sums[1:])
    hashes = np.diff(sums[offsets])
    data = np.append(data, np.uint8(0))
    for pos in range(PREFIX_BYTES):
        hashes = (
            hashes << 8 | data[np.where(pos < np.diff(offsets), offsets[:-1] + pos, -1)]
        )
    return hashes


@dataclass(frozen=True)
class FeatureConfig:
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    """Token lags for each feature. Defaults to a bigram, a trigram and two skip bigrams."""
    prefix_features: tuple[tuple[int, ...], ...] = ((1,),)
    """Additional prefix-only features, which stay informative after an out-of-vocabulary word."""
    weight_bits: int | None = None
    """Log2 of the weight count. By default the count grows with the square root of corpus size."""

    @property
    def n_features(self) -> int:
        return len(self.features) + len(self.prefix_features)

    def zeros(self, n_tokens: int = 0) -> np.ndarray:
        bits = self.weight_bits or max(
            _MIN_WEIGHT_BITS, round(10 + log2(n_tokens + 1) / 2)
        )
        return np.zeros(2**bits, np.float32)

    def histories(
        self, words: np.ndarray, offsets: np.ndarray, idx: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a context hash per token and feature, optionally only at the sorted ``idx``."""
        features = self.features + self.prefix_features
        bos_hash = np.uint64(2**64 - 1)
        lags = {lag for feature in features for lag in feature}
        idx, words = np.arange(len(words)) if idx is None else idx, words.astype(
            np.uint64, copy=False
        )
        history_lengths = idx - offsets[:-1].repeat(np.diff(idx.searchsorted(offsets)))
        keys = np.empty((len(idx), self.n_features), np.uint32)
        seeds = splitmix64(np.arange(self.n_features) + 1)
        for start in range(0, len(idx), _HASHING_CHUNK):
            chunk = slice(start, start + _HASHING_CHUNK)
            words_by_lag = {n: words.take(idx[chunk] - n, mode="clip") for n in lags}
            for lag, word in words_by_lag.items():
                word[history_lengths[chunk] < lag] = bos_hash
            for feature_idx, feature in enumerate(features):
                key = seeds[feature_idx]
                for word in map(words_by_lag.get, feature):
                    if feature_idx >= len(self.features):
                        word = np.where(
                            word == bos_hash, word, word & 256**PREFIX_BYTES - 1
                        )
                    key = splitmix64(key ^ word)
                keys[chunk, feature_idx] = key >> 32
        return keys


@dataclass(frozen=True)
class WordClassTree:
    """Binary tree of word classes, derived from the vocabulary's run-length encoded counts.

    A word is identified by its rank, and a class is a range of ranks.
    """

    counts: np.ndarray
    """The frequency shared by the words in each run."""
    types: np.ndarray
    """The number of words in each run."""

    def paths(self, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the tree paths of the sorted ``ranks``, one block of levels at a time.

        Each tuple holds, per path through the block, the index of its first rank and its number of
        ranks, and per level and path the hash and prior log odds of the branch taken. Sibling
        branches differ in the lowest hash bit. A path ends at a single-word class, and the paths
        of a block are grouped by length.
        """
        edges = lengths_to_offsets(self.types).astype(float)
        masses = lengths_to_offsets(self.types * (self.counts + 1)).astype(float)
        (ranks, offsets), block_mask = run_length_encode(ranks), 2**_BLOCK_LEVELS - 1
        # Class bounds, each stored as a rank, a cumulative mass and an index into ``ranks``.
        starts = np.zeros((3, 1))
        ends = np.array([[edges[-1]], [masses[-1]], [len(ranks)]])
        while len(
            active := np.flatnonzero((ends[0] - starts[0] > 1) & (ends[2] > starts[2]))
        ):
            starts = starts.take(active, axis=1)
            ends = ends.take(active, axis=1)
            levels = []
            for level in range(_BLOCK_LEVELS):
                (low, low_mass, low_idx), (high, high_mass, high_idx) = starts, ends
                mid = np.interp((low_mass + high_mass) / 2, masses, edges).round()
                mid = np.maximum(np.minimum(mid, high - 1), low + 1)
                mid_mass = np.interp(mid, edges, masses)
                mid_idx = _segment_lower_bounds(mid, ranks, low_idx, high_idx)
                if level == 0:
                    codes = (
                        splitmix64(mid).view(np.int64) & (2**32 - 1 - block_mask) | 1
                    )
                with np.errstate(divide="ignore"):
                    logits = np.log(
                        (high_mass - mid_mass) / (mid_mass - low_mass)
                    ).astype(np.float32)

                children = np.flatnonzero(
                    _interleave(mid_idx > low_idx, high_idx > mid_idx)
                )
                parents = children >> 1
                branches = children & 1
                mids = np.stack([mid, mid_mass, mid_idx])
                bounds, idx = np.hstack([starts, mids, ends]), parents + branches * len(
                    mid_idx
                )
                starts = bounds.take(idx, axis=1)
                ends = bounds.take(idx + len(mid_idx), axis=1)
                codes = codes[parents]
                hashes = (codes << 1 | branches).astype(np.uint32)
                levels.append((parents, hashes, _interleave(-logits, logits)[children]))
                codes = codes + (codes & block_mask) + branches

            path_starts = offsets[starts[2].astype(np.int64)]
            path_ends = offsets[ends[2].astype(np.int64)]
            hashes, priors = _iter_ancestor_values(levels)
            sizes = path_ends - path_starts
            lengths = (priors < np.inf).sum(axis=0, dtype=np.int8)
            for length in range(1, _BLOCK_LEVELS + 1):
                idx = np.flatnonzero(lengths == length)
                decisions = (
                    rows[:length].take(idx, axis=1) for rows in (hashes, priors)
                )
                yield path_starts[idx], sizes[idx], *decisions


@dataclass(frozen=True)
class ClassPathCache:
    """Drop-in replacement for ``classes`` that caches paths for words recurring in every batch."""

    classes: WordClassTree
    ranks: np.ndarray
    """The sorted ranks of all words that may be queried."""

    @cached_property
    def _paths(self) -> list[tuple[np.ndarray, ...]]:
        return list(self.classes.paths(self.ranks))

    def paths(self, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        (ranks, offsets), counts = run_length_encode(ranks), np.zeros(
            len(self.ranks), np.int64
        )
        counts[self.ranks.searchsorted(ranks)] = np.diff(offsets)
        offsets = lengths_to_offsets(counts)
        for word_starts, n_words, *levels in self._paths:
            starts = offsets[word_starts]
            ends = offsets[word_starts + n_words]
            used = np.flatnonzero(ends > starts)
            yield starts[used], (ends - starts)[used], *(
                rows.take(used, 1) for rows in levels
            )


def _segment_lower_bounds(
    targets: np.ndarray, ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Find each target's lower bound in its segment of ``ranks``. Singletons skip the search."""
    targets = targets.astype(np.int64)
    indices = starts.astype(np.int64)
    indices += ranks[indices] < targets
    unresolved = np.flatnonzero((indices > starts) & (indices < ends))
    indices[unresolved] = ranks.searchsorted(targets[unresolved])
    return indices


def _iter_path_chunks(
    path_starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, priors: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the paths' token indices and per-level hashes and priors in fixed-size chunks."""
    offsets = lengths_to_offsets(sizes)
    shifts = path_starts - offsets[:-1]
    edges = [*range(0, offsets[-1], _CHUNK), offsets[-1]]
    lows = offsets.searchsorted(edges[:-1], "right") - 1
    highs = offsets.searchsorted(edges[1:])
    for (start, end), low, high in zip(pairwise(edges), lows.tolist(), highs.tolist()):
        counts = sizes[low:high].copy()
        counts[0] -= start - offsets[low]
        counts[-1] -= offsets[high] - end
        idx = np.arange(start, end) + shifts[low:high].repeat(counts)
        yield idx, *(
            rows[:, low:high].repeat(counts, axis=1) for rows in (hashes, priors)
        )


def _iter_weight_indices(hashes: np.ndarray, keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each feature's weight indices per level and token, reusing one output buffer."""
    hashes, indices = hashes.astype(np.intp), np.empty(hashes.shape, np.intp)
    for key in keys.astype(np.intp):
        yield np.bitwise_xor(hashes, key, out=indices)


def _apply_signs(values: np.ndarray, sign_bits: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint32)
    bits ^= sign_bits
    return values


@contextmanager
def _small_buffers() -> Iterator[None]:
    """Shrink the ufunc buffer, since NumPy copies broadcast operands if it exceeds a chunk."""
    previous_size = np.setbufsize(_UFUNC_BUFFER_SIZE)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


def _aligned_zeros(size: int, dtype: type) -> np.ndarray:
    """Allocate cache-line-aligned zeros, so each block spans as few cache lines as possible."""
    buffer = np.zeros(size + _ALIGNMENT_BYTES, dtype)
    return buffer[-buffer.ctypes.data % _ALIGNMENT_BYTES // buffer.itemsize :][:size]


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack([left, right], axis=1).ravel()


def _iter_ancestor_values(levels: list[tuple[np.ndarray, ...]]) -> Iterator[np.ndarray]:
    """Follow parent indices to gather the values on the path to each class in the last level."""
    idx, rows = np.arange(len(levels[-1][0])), []
    for parents, *values in reversed(levels):
        rows.insert(0, [value[idx] for value in values])
        idx = parents[idx]
    return map(np.stack, zip(*rows))


def expected_counts(observed: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Return each weight's expected count, given expected minus observed for each left branch."""
    return observed + _interleave(deltas, -deltas)


@dataclass(frozen=True)
class MaxEnt:
    design: FeatureConfig
    classes: WordClassTree | ClassPathCache
    weights: np.ndarray

    def only_for(self, ranks: np.ndarray) -> "MaxEnt":
        """Return a copy that caches paths for these distinct ranks and is invalid for others."""
        return replace(self, classes=ClassPathCache(self.classes, np.sort(ranks)))

    @_small_buffers()
    def log10_probabilities(
        self, ranks: np.ndarray, histories: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each word given its history."""
        ranks, order = sort_with_indices(ranks)
        losses = np.zeros(len(ranks))
        log_probs = np.empty(len(ranks))
        for idx, *_, odds in self._odds_against(ranks, histories, order):
            np.add.at(losses, idx, np.log(1 + odds).astype(float).sum(axis=0))
        log_probs[order] = losses / -np.log(10)
        return log_probs

    def feature_counts(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return each weight's observed and expected count. Their difference is the gradient."""
        observed, deltas = self.choice_counts(batches)
        return np.stack([observed, expected_counts(observed, deltas)])

    @_small_buffers()
    def choice_counts(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each weight's observed count, and expected minus observed for each left branch."""
        # Complex values accumulate a branch's count (real) and residual 1 - p (imag) in one pass.
        sums = _aligned_zeros(len(self.weights), np.complex64)
        ones = np.ones(_BLOCK_LEVELS * _CHUNK, np.complex64)
        for ranks, histories in batches:
            ranks, order = sort_with_indices(ranks)
            for _, keys, branches, odds in self._odds_against(ranks, histories, order):
                terms = ones[: odds.size]
                terms.imag = (odds / (1 + odds)).ravel()
                for indices in _iter_weight_indices(branches, keys):
                    np.add.at(sums, indices.ravel(), terms)
        return sums.real, sums.imag[1::2] - sums.imag[::2]

    @cached_property
    def _leads(self) -> np.ndarray:
        """The left minus the right weight of each pair. Prediction needs only these margins."""
        margins = _aligned_zeros(len(self.weights) // 2, np.float32)
        return np.subtract(self.weights[::2], self.weights[1::2], out=margins)

    @cached_property
    def _is_unigram(self) -> bool:
        return not self.weights.any()

    def _odds_against(
        self, ranks: np.ndarray, histories: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple]:
        """Yield indices into ``order``, feature keys, branches and odds per block and chunk."""
        mask = len(self.weights) - 1
        sorted_histories = histories.take(order, axis=0)
        sorted_histories &= mask
        for starts, sizes, hashes, priors in self.classes.paths(ranks):
            for idx, branches, logits in _iter_path_chunks(
                starts, sizes, hashes & mask, priors
            ):
                keys = np.ascontiguousarray(sorted_histories.take(idx, axis=0).T)
                if not self._is_unigram:
                    logits += self._lead_of(branches, keys)
                yield idx, keys, branches, np.exp(-logits)

    def _lead_of(self, branches: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each branch's weight margin over its sibling, summed across features."""
        margins = (
            self._leads.take(idx, mode="wrap")
            for idx in _iter_weight_indices(branches >> 1, keys >> 1)
        )
        # A pair's second weight has an odd index, so an odd key or branch hash flips the sign.
        return _apply_signs(
            reduce(iadd, map(_apply_signs, margins, keys << 31)), branches << 31
        )
