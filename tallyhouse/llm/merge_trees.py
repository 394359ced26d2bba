"""Byte-pair merges, ordered by a segment tree over the ranks of a word's adjacent pairs.

Leaf ``i`` holds ``rank * width + i`` for the pair that starts at symbol ``i``, and each internal
node the minimum of its children. The root is thus the leftmost pair of the lowest rank. A merge
updates three leaves, so a word of n symbols takes O(n log n) steps, however repetitive it is.
"""

from collections.abc import Mapping

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets

_REMOVED = -1
_UNRANKED = 2**30
# Minimum number of words of the same width to justify the overhead of vectorized merging.
_FOREST_WORDS = 24


def _pair_key(left, right):
    return left << 32 | right


class MergeTable:
    """BPE merge table that maps a pair of token ids to its rank and merged token id."""

    def __init__(self, table: Mapping[tuple[int, int], tuple[int, int]]):
        self._rank_of = {
            _pair_key(*pair): rank for pair, (rank, _) in sorted(table.items())
        }
        self._pairs = np.array([*self._rank_of, np.iinfo(np.int64).max])
        self._ranks = np.array([*self._rank_of.values(), _UNRANKED])
        self._merged = np.zeros(max(self._rank_of.values(), default=0) + 1, np.int64)
        for rank, token in table.values():
            self._merged[rank] = token

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word delimited by ``offsets``. Return tokens and new offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        # Pad each word to a power-of-two number of leaves, leaving at least the last one empty.
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            words = np.flatnonzero(depths == depth)
            width = 1 << depth
            is_used = np.arange(width) < lengths[words, None]
            indices = (offsets[words, None] + np.arange(width))[is_used]
            padded = np.full(is_used.shape, _REMOVED)
            padded[is_used] = symbols[indices]
            if len(words) < _FOREST_WORDS:
                padded = np.array([self._merge_word(word) for word in padded.tolist()])
            else:
                padded = self._merge_forest(padded)
            symbols[indices] = padded[is_used]
        keep_mask = symbols != _REMOVED
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_word(self, word: list[int]) -> list[int]:
        width = len(word)
        prev_pos = [width - 1, *range(width - 1)]
        next_pos = [*range(1, width), 0]
        tree = [_UNRANKED * width] * (2 * width)

        def update_leaf(pos: int) -> None:
            node = width + pos
            tree[node] = (
                self._rank_of.get(_pair_key(word[pos], word[next_pos[pos]]), _UNRANKED)
                * width
                + pos
            )
            while (node := node // 2) and tree[node] != (
                child_min := min(tree[2 * node], tree[2 * node + 1])
            ):
                tree[node] = child_min

        for pos in range(width):
            update_leaf(pos)
        while tree[1] < _UNRANKED * width:
            rank, pos = divmod(tree[1], width)
            right_pos = next_pos[pos]
            word[pos], word[right_pos] = int(self._merged[rank]), _REMOVED
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed in (prev_pos[pos], pos, right_pos):
                update_leaf(changed)
        return word

    def _merge_forest(self, padded: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge_word``: each pass applies the next merge in every row."""
        n_words, width = padded.shape
        symbols = padded.ravel()
        indices = np.arange(padded.size).reshape(padded.shape)
        prev_pos = np.roll(indices, 1, axis=1).ravel()
        next_pos = np.roll(indices, -1, axis=1).ravel()

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pairs = _pair_key(symbols[pos], symbols[next_pos[pos]])
            pair_idx = np.searchsorted(self._pairs, pairs)
            ranks = np.where(
                self._pairs[pair_idx] == pairs, self._ranks[pair_idx], _UNRANKED
            )
            return ranks * width + (pos & (width - 1))

        levels = [compute_leaves(indices)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()

        row_offsets = np.arange(n_words) * width
        while len(
            row_offsets := row_offsets[trees[2 * row_offsets + 1] < _UNRANKED * width]
        ):
            tree_offsets = 2 * row_offsets
            rank, pos = np.divmod(trees[tree_offsets + 1], width)
            pos += row_offsets
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = self._merged[rank], _REMOVED
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            changed = np.stack([prev_pos[pos], pos, right_pos])
            nodes = changed - row_offsets + width
            trees[tree_offsets + nodes] = compute_leaves(changed)
            for _ in levels[1:]:
                nodes >>= 1
                left = tree_offsets + 2 * nodes
                trees[tree_offsets + nodes] = np.minimum(trees[left], trees[left + 1])
        return symbols.reshape(padded.shape)
