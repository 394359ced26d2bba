"""Per-task logic of the Jaccard join. Each task processes a tile of one or two blocks of texts."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.minhash import jaccard, jaccard_with_consensus

CLIQUE_SCHEMA = "doc_id long, copies long, clique long"
LINK_SCHEMA = "original long, root long, n_links long"


def find_clique_members(block: pa.Table, ngram_size: int, threshold: float) -> pa.Table:
    """Return the ``is_home`` texts that form a clique around the ``is_voter`` texts' consensus.

    Members are close enough to the consensus that any two of them must meet ``threshold``.
    """
    is_voter, is_home = (block[name].to_numpy() for name in ("is_voter", "is_home"))
    similarity = jaccard_with_consensus(
        block["text"].combine_chunks(), is_voter, ngram_size
    )
    members = block.filter(is_home & (similarity > (1 + threshold) / 2))
    return members.select(["doc_id", "copies", "leader"]).rename_columns(
        {"leader": "clique"}
    )


def verified_links(tile: pa.Table, ngram_size: int, threshold: float) -> pa.Table:
    """Verify candidate pairs and return each linked text's link count and component root."""
    tile = tile.sort_by("doc_id")
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    adjacency = _is_first_shared_leader(
        leader, tile["buckets"].combine_chunks(), left, right
    )
    cliques = (
        tile["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    adjacency &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)
    if low == high:
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        adjacency &= (
            jaccard(tile["text"].combine_chunks(), left, right, ngram_size) >= threshold
        )

    n_links = np.zeros(len(ids), np.int64)
    n_links[left] += adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency
    roots = ids[_component_roots(adjacency, left, right, len(ids))]
    return pa.table({"original": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _is_first_shared_leader(
    leader: int, buckets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs for which ``leader`` is the smallest leader of a shared bucket."""
    row_indices = buckets.value_parent_indices().to_numpy()
    bands, leaders = (field.to_numpy() for field in buckets.flatten().flatten())
    unique_leaders, ranks = np.unique(leaders, return_inverse=True)
    leader_rank = np.searchsorted(unique_leaders, leader)
    band_ranks = np.full((bands.max() + 1, len(buckets)), len(unique_leaders), np.int32)
    band_ranks[bands, row_indices] = ranks
    min_rank = np.full((len(left), len(right)), len(unique_leaders), np.int32)
    for band in band_ranks[band_ranks.min(axis=1) <= leader_rank]:
        np.minimum(
            min_rank, band[right], out=min_rank, where=band[left, None] == band[right]
        )
    return min_rank == leader_rank


def _component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    src, dst = np.nonzero(adjacency)
    src = left[src]
    dst = right[dst]
    roots = np.arange(n_rows)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
