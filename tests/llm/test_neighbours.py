import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import SearchConfig, _LshIndex, nearest_neighbours
from tests.llm.samples import read_sample_table
from tests.support import values


def embeddings(spark, vectors, ids=None):
    ids = pa.array(ids or range(len(vectors)), pa.int64())
    columns = {
        "vec_id": ids,
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def recall(neighbours_df, vectors, query_stride, k):
    """Return recall@k, asserting that each query has ``k`` ranked rows with exact scores."""
    rows = np.array(
        values(neighbours_df, "query_id", "rank", "vec_id", "score")
    ).reshape(-1, k, 4)
    assert rows[:, 0, 0].tolist() == list(range(0, len(vectors), query_stride))
    hits = 0
    for query_id, (_, ranks, ids, scores) in zip(
        range(0, len(vectors), query_stride), rows.swapaxes(1, 2)
    ):
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        assert ranks.tolist() == list(range(1, k + 1)) and (np.diff(scores) <= 0).all()
        assert scores == pytest.approx(exact_scores[ids.astype(int)], rel=1e-12)
        hits += np.isin(ids, np.argsort(-exact_scores)[:k]).sum()
    return hits / (len(rows) * k)


def test_meets_target_recall_across_shards_and_blocks_with_skewed_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(size=(3000, 1))
    df = embeddings(spark, vectors)
    config = SearchConfig(shard_rows=1000, block_rows=40)
    neighbours_df = nearest_neighbours(df.filter("vec_id % 50 = 0"), df, 10, config)
    assert recall(neighbours_df, vectors, 50, 10) >= 0.95


def test_lsh_index_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(50, 32)).repeat(100, axis=0) + rng.normal(size=(5000, 32)) / 5
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = _LshIndex(vectors, SearchConfig()).nearest(
        vectors[::500], np.zeros((10, 5000), bool), 10
    )
    assert np.isfinite(scores).mean() < 0.05
    assert scores.argmax(axis=1).tolist() == list(range(0, 5000, 500))


def test_handles_ties_invalid_vectors_duplicate_ids_and_too_few_candidates(spark):
    valid_vectors = [[1, 0], [2, 0], [2, 0], [-1, 0], [9, 9], [1e150, 0], [1, 1, 1]]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [5, 5],
    ]
    df = embeddings(
        spark,
        valid_vectors + invalid_vectors,
        [0, 2, 1, 3, 3, 4, 5, *range(10, 16), None],
    )
    df = df.withColumns({name: lit("x") for name in ("id", "rank", "score", "shard")})
    neighbours_df = nearest_neighbours(df.filter("vec_id = 0 OR vec_id >= 5"), df, 20)
    assert values(neighbours_df, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 4, 1e150),
        (0, 2, 1, 2),
        (0, 3, 2, 2),
        (0, 4, 3, -1),
    ]


def test_ties_between_duplicate_vectors_break_by_smallest_id(spark):
    df = embeddings(spark, [np.random.default_rng(2).normal(size=63)] * 600)
    neighbours_df = nearest_neighbours(
        df.filter("vec_id = 1"), df, 4, SearchConfig(shard_rows=256)
    )
    assert values(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3), (4, 4)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = embeddings(spark, [[1], [2]])
    empty_df = embeddings(spark, [])
    assert nearest_neighbours(df, empty_df, 3).collect() == []
    assert nearest_neighbours(empty_df, df, 3).collect() == []


def test_query_meets_target_recall_on_sample(spark, sample_dir):
    vectors = np.array(
        [row["embedding"] for row in read_sample_table(sample_dir, "embeddings")]
    )
    neighbours_df = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(neighbours_df, vectors, 20, 20) >= 0.95
