"""Word n-gram sets, MinHash LSH banding, and exact Jaccard similarity between blocks of sets."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    splitmix64,
    split_words,
)

# Entries per chunk of the indicator matrices that are multiplied to get intersection sizes.
_MATRIX_ENTRIES = 2**22


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    def collision_chance(self, similarity):
        """Return the probability that two sets of this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @staticmethod
    def for_recall(threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the banding with the fewest false positives that meets the recall at threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        options = [
            Banding(bands, rows)
            for rows in range(1, max_hashes + 1)
            for bands in range(1, max_hashes // rows + 1)
        ]
        options = [
            option for option in options if option.collision_chance(threshold) >= recall
        ]
        if not options:
            n_required = ceil(log(1 - recall) / log(1 - threshold))
            raise ValueError(
                f"a recall of {recall} at {threshold} needs {n_required} hashes or more"
            )
        similarities = np.linspace(0, threshold, 101)
        return min(
            options, key=lambda option: option.collision_chance(similarities).sum()
        )

    def hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one hash per band for each text with n-grams. Different bands share no hash."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        keys = (ngrams >> 32).astype(np.uint32)
        permuted = np.empty_like(keys)
        # Multiplying by an odd number permutes the keys, which are already random.
        factors = (
            splitmix64(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        bands = (
            np.arange(self.bands, dtype=np.uint64)[:, None].repeat(len(starts), axis=1)
            << 32
        )
        for band, band_factors in zip(bands, factors.reshape(self.bands, self.rows)):
            for factor in band_factors:
                minhashes = np.minimum.reduceat(
                    np.multiply(keys, factor, out=permuted), starts
                )
                band[:] = splitmix64(band + minhashes)
        return bands.T.view(np.int64)


def hash_word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word n-gram, and the offsets that delimit each text's hashes.

    A text with fewer than ``n`` words yields one n-gram, and a text without words yields none.
    """
    words, word_offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))

    # Zero-pad each text so that its n-grams do not extend into the next one.
    padded = np.zeros(len(words) + (len(texts) + 1) * n, np.uint64)
    padded[np.arange(len(words)) + segment_ids(word_offsets) * n] = hashes[
        encoded.indices.to_numpy()
    ]
    ngrams = padded[:-n].copy()
    for step in range(1, n):
        ngrams *= 0x9E3779B97F4A7C15
        ngrams += padded[step : step - n]

    lengths = np.diff(word_offsets)
    offsets = lengths_to_offsets(np.maximum(lengths - n + 1, lengths > 0))
    shifts = word_offsets[:-1] + np.arange(len(texts)) * n - offsets[:-1]
    return (
        splitmix64(
            ngrams[np.arange(offsets[-1]) + np.repeat(shifts, np.diff(offsets))]
        ),
        offsets,
    )


def _build_ngram_sets(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (n-gram id, text id) pairs as two arrays, and each text's set size."""
    ngrams, offsets = hash_word_ngrams(texts, n)
    codes = pa.array(ngrams).dictionary_encode().indices.to_numpy().astype(np.int64)
    entries = np.sort(codes * len(texts) + segment_ids(offsets))
    ngram_ids, text_ids = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], len(texts)
    )
    return ngram_ids, text_ids, np.bincount(text_ids, minlength=len(texts))


def jaccard_with_consensus(
    texts: pa.Array, is_reference: np.ndarray, n: int
) -> np.ndarray:
    """Return each text's Jaccard similarity to the n-grams in a majority of the reference texts."""
    ngram_ids, text_ids, sizes = _build_ngram_sets(texts, n)
    in_consensus = (
        np.bincount(ngram_ids, is_reference[text_ids]) > is_reference.sum() / 2
    )
    intersections = np.bincount(text_ids, in_consensus[ngram_ids])
    return intersections / (sizes + in_consensus.sum() - intersections)


def jaccard(texts: pa.Array, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Return the exact ``left`` by ``right`` Jaccard matrix. Self-pair entries are not valid."""
    ngram_ids, text_ids, sizes = _build_ngram_sets(texts, n)
    is_shared = np.bincount(ngram_ids) > 1
    col_ids = lengths_to_offsets(is_shared)[ngram_ids[is_shared[ngram_ids]]]
    text_ids = text_ids[is_shared[ngram_ids]]
    n_cols = is_shared.sum()
    step = max(1, _MATRIX_ENTRIES // len(texts))
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, n_cols, step):
        chunk = slice(*np.searchsorted(col_ids, [start, start + step]))
        indicators = np.zeros((len(texts), min(step, n_cols - start)), np.float32)
        indicators[text_ids[chunk], col_ids[chunk] - start] = 1
        intersections += indicators[left] @ indicators[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
