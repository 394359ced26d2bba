"""Approximate nearest neighbours by inner product, using LSH collision counting.

The method is query-aware LSH (Huang et al., VLDB 2015). An index is one sorted array per random
projection. At radius R, a vector collides with the query in each projection where it falls within
1.4 R of the query. Vectors that reach the collision threshold are scored exactly. Widening the
windows replaces rehashing at a larger radius, and the search ends once R covers the current k-th
best candidate.

Inner products become distances by scaling vectors into the unit ball and lifting them to its sphere
with one more coordinate (Neyshabur and Srebro, ICML 2015).
"""

from dataclasses import dataclass
from math import ceil, comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallyhouse.llm.workers import ship_library

_HALF_WIDTH = 1.4
_RADIUS_GROWTH_FACTOR = 1.25
# Fraction of the vectors covered by the initial windows. At this width, few vectors reach the
# collision threshold by chance, and every candidate that smaller windows would find is included.
_INITIAL_COVERAGE = 0.6


@dataclass(frozen=True)
class SearchConfig:
    projections: int = 128
    recall: float = 0.95
    """Minimum probability that a true neighbour is scored. It is higher for closer neighbours."""
    shard_rows: int = 16_384
    """Vectors per index, on average. With ``block_rows`` this bounds a task's memory and time."""
    block_rows: int = 1_024
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The largest collision count reached at the radius with probability >= ``recall``."""
        m = self.projections
        p = erf(_HALF_WIDTH / sqrt(2))
        tail_prob = 0.0
        for hits in range(m, 0, -1):
            tail_prob += comb(m, hits) * p**hits * (1 - p) ** (m - hits)
            if tail_prob >= self.recall:
                return hits
        return 0


def _lengths(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


class _LshIndex:
    def __init__(self, vectors: np.ndarray, config: SearchConfig):
        self._vectors = vectors
        self._threshold = config.threshold
        self._scale = _lengths(vectors).max()
        extra_coord = np.sqrt(np.maximum(0, 1 - (_lengths(vectors) / self._scale) ** 2))
        shape = (config.projections, vectors.shape[1] + 1)
        self._directions = np.random.default_rng(config.seed).standard_normal(shape)
        projected = (
            self._directions @ np.column_stack([vectors / self._scale, extra_coord]).T
        )
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._places, order, np.arange(len(vectors)), axis=1)

    def nearest(self, queries: np.ndarray, excluded: np.ndarray, k: int) -> np.ndarray:
        """Return each query's inner products with its candidates, and -inf for other vectors."""
        norms = _lengths(queries)
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T
        scores = np.full(excluded.shape, -np.inf)
        is_seen = excluded.copy()
        active = np.arange(len(queries))
        radii = self._first_radii(centres)
        while len(active):
            is_new = self._collisions(centres[:, active], radii) >= self._threshold
            is_new &= ~is_seen[active]
            is_seen[active] |= is_new
            kth_score = np.full(len(active), -np.inf)
            for row, query in enumerate(active):
                new_idx = np.flatnonzero(is_new[row])
                # Unlike a matrix product, this gives equal vectors exactly equal scores.
                scores[query, new_idx] = np.einsum(
                    "ij,j->i", self._vectors[new_idx], queries[query]
                )
                if len(seen_scores := scores[query, is_seen[query]]) >= k:
                    kth_score[row] = np.partition(seen_scores, -k)[-k]
            kth_distance = np.sqrt(
                np.maximum(0, 2 - 2 * kth_score / norms[active] / self._scale)
            )
            is_active = (kth_distance > radii) & ~is_seen[active].all(axis=1)
            active = active[is_active]
            radii = np.minimum(radii * _RADIUS_GROWTH_FACTOR, kth_distance)[is_active]
        return scores

    def _windows(self, centres: np.ndarray, radii: np.ndarray):
        """Yield the start indices and sizes of the query windows in each projection."""
        for values, centre in zip(self._sorted, centres):
            starts = values.searchsorted(centre - _HALF_WIDTH * radii)
            yield starts, values.searchsorted(
                centre + _HALF_WIDTH * radii, "right"
            ) - starts

    def _first_radii(self, centres: np.ndarray) -> np.ndarray:
        candidate_radii = np.geomspace(2, 0.01, 100)
        sizes = [
            sizes for _, sizes in self._windows(centres[:16], candidate_radii[:, None])
        ]
        too_wide = np.mean(sizes, axis=0) > _INITIAL_COVERAGE * len(self._vectors)
        return candidate_radii[np.maximum(too_wide.sum(axis=0) - 1, 0)]

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        counts = np.zeros(
            (len(radii), len(self._vectors)), np.min_scalar_type(len(centres))
        )
        for positions, window in zip(self._places, self._windows(centres, radii)):
            starts, sizes = (bound.astype(positions.dtype)[:, None] for bound in window)
            # Unsigned subtraction wraps around, so positions before the window fail the check too.
            counts += (positions - starts < sizes).view(np.uint8)
        return counts


def _to_matrix(rows: pa.Table) -> np.ndarray:
    flat = rows["vector"].combine_chunks().flatten().to_numpy()
    return flat.astype(float).reshape(len(rows), -1)


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, config: SearchConfig
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(shard):
        shard = shard.sort_by("id")
        index = _LshIndex(_to_matrix(shard), config)
        ids = shard["id"].to_numpy()
        for start in range(0, len(queries), 32):
            query_batch = queries[start : start + 32]
            query_ids = query_batch["id"].to_numpy()
            scores = index.nearest(
                _to_matrix(query_batch), query_ids[:, None] == ids, k
            )
            for query_id, row in zip(query_ids, scores):
                candidates = np.flatnonzero(row > -np.inf)
                top_k = candidates[np.argsort(-row[candidates], kind="stable")[:k]]
                results["query_id"] += [query_id] * len(top_k)
                results["vec_id"] += ids[top_k].tolist()
                results["score"] += row[top_k].tolist()
    return pa.table(results, pa.schema(zip(results, ["int64", "int64", "double"])))


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = rows.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    rows = rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return rows.withColumn("dimensions", size("vector"))


def _shard_and_replicate(
    rows: DataFrame, partition_col: str, replica_col: str, counts: dict[str, int]
):
    """Hash rows into ``partition_col``, replicate them across ``replica_col`` and group them."""
    rows = rows.withColumn(
        partition_col, pmod(xxhash64("id"), lit(counts[partition_col])).cast("int")
    )
    rows = rows.withColumn(
        replica_col, explode(sequence(lit(0), lit(counts[replica_col] - 1)))
    )
    # Groups are small but CPU-heavy, so fix the partition count to stop AQE from coalescing them.
    n_partitions = min(4 * counts[partition_col] * counts[replica_col], 2**16)
    keys = "dimensions", "shard", "block"
    return rows.repartition(n_partitions, *keys).groupBy(*keys)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Vectors are sharded by a hash of their id, so duplicate vectors do not cause skew. Every block
    of queries searches every shard. Scores are exact inner products in double precision, and ties
    go to the smaller id. A query never matches its own id or vectors of a different dimension.

    Rows with a null id, and vectors that are null, empty or zero or contain a null or non-finite
    component, are dropped. Rows are deduplicated by id, keeping the vector that sorts first. The
    result is empty if either input is empty. Only the id and vector columns are read.
    """
    ship_library(vectors.sparkSession)
    queries, vectors = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, vectors)
    )
    counts = {
        "block": max(1, ceil(queries.count() / config.block_rows)),
        "shard": max(1, ceil(vectors.count() / config.shard_rows)),
    }
    blocks = _shard_and_replicate(
        _top_n_per_key(queries, "id", "vector", rows=1), "block", "shard", counts
    )
    shards = _shard_and_replicate(
        _top_n_per_key(vectors, "id", "vector", rows=1), "shard", "block", counts
    )
    candidates = blocks.cogroup(shards).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, config),
        "query_id long, vec_id long, score double",
    )
    top_k = _top_n_per_key(candidates, "query_id", desc("score"), "vec_id", rows=k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _top_n_per_key(df: DataFrame, key: str, *order_by, rows: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= rows)
