import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit

from tallyhouse.llm import queries
from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyhouse.llm.minhash import Banding, hash_word_ngrams
from tallyhouse.llm.tiles import verified_links
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_same_rows, run_sql, values


def brute_force_jaccard_join(texts):
    def extract_ngrams(words):
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    ngram_sets = [extract_ngrams(split_words(text)) for text in texts]
    adjacency = [
        [
            j
            for j, b in enumerate(ngram_sets)
            if i != j and a and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for i, a in enumerate(ngram_sets)
    ]
    cluster_ids = list(range(len(texts)))
    while cluster_ids != (
        updated_ids := [
            min(cluster_ids[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    ):
        cluster_ids = updated_ids
    return [
        (i, cluster_ids[i], len(neighbours)) for i, neighbours in enumerate(adjacency)
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled():
    """Return overlapping texts and their expected clusters.

    Covers exact duplicates, near duplicates above and below the similarity threshold,
    a transitive chain of matches, and texts that share a passage.
    """
    base = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    passage = generate_text(3, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 30,
        base.replace(" ", "\n"),
        generate_text(4, 20_000),
    ]
    texts += [apply_random_edits(base, 1 + seed % 4, seed) for seed in range(90)] + [
        apply_random_edits(base, 1, 0)
    ] * 3
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {generate_text(seed, 5 + seed)}" for seed in range(5, 30)]
    texts += [
        apply_random_edits(generate_text(4, 20_000), 100, 5),
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    random.Random(0).shuffle(texts)
    return texts, brute_force_jaccard_join(texts)


@pytest.mark.parametrize("block_texts", [1024, 16])
def test_clusters_and_link_counts_match_brute_force_across_block_sizes(
    spark, tangled, block_texts
):
    texts, expected = tangled
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_texts=block_texts)
    )
    assert values(clusters_df, "doc_id", "class_id", "n_links") == expected


def test_deduplication_keeps_smallest_id_per_cluster(spark, as_on_a_cluster, tangled):
    texts, expected = tangled
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_texts=32)
    )
    assert values(deduplicated_df, "doc_id") == sorted(
        {cluster_id for _, cluster_id, _ in expected}
    )


def test_large_near_duplicate_clique_skips_pairwise_comparison(spark, monkeypatch):
    def verify_with_size_check(tile, words, threshold):
        assert tile["clique"].null_count < 10
        return verified_links(tile, words, threshold)

    monkeypatch.setattr(
        "tallyhouse.llm.jaccard_join.verified_links", verify_with_size_check
    )
    base = generate_text(6, 150)
    texts = [
        *(apply_random_edits(base, 1, seed) for seed in range(3000)),
        f"{base} {generate_text(7, 60)}",
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_texts=100)
    )
    assert values(clusters_df, "class_id", "n_links") == [(0, 2999)] * 3000 + [
        (3000, 0)
    ]


def test_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    docs = documents(
        spark, ["a", "a", "a", "b", "c", "d", None], ids=[3, 3, 9, 4, 4, None, 5]
    )
    docs = docs.withColumns(
        {name: lit("x") for name in ("class_id", "number", "digest")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "number") == [(3, "x"), (4, "x"), (5, "x")]
    clusters = values(cluster_near_duplicates(docs), "doc_id", "class_id", "n_links")
    assert clusters == [(3, 3, 1), (4, 4, 0), (5, 5, 0), (9, 3, 1)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("langs", [["fr", "de", "en"], ["en", "fr", "de"]])
def test_tie_break_is_deterministic_for_same_id_and_text(spark, langs):
    docs = documents(spark, [generate_text(0, 20)] * 3, [7] * 3, langs)
    docs = docs.withColumn("odd.`name", create_map(lit("key"), "lang"))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row["lang"] for row in deduplicated_df.collect()] == ["de"]


def test_banding_meets_target_recall_and_expected_collision_rate():
    banding = Banding.for_recall(0.8, 0.9999, 200)
    assert (
        banding.bands * banding.rows <= 200 and banding.collision_chance(0.8) >= 0.9999
    )
    assert Banding(banding.bands - 1, banding.rows).collision_chance(0.8) < 0.9999
    with pytest.raises(ValueError, match="hashes"):
        Banding.for_recall(0.1, 0.9999, 20)

    # 80 of 100 n-grams are shared, so the Jaccard similarity is exactly at the threshold.
    word_lists = [generate_text(seed, 104).split() for seed in range(500)]
    texts = pa.array(
        [" ".join(words[:end]) for words in word_lists for end in (84, 104)]
    )
    hashes = banding.hashes(*hash_word_ngrams(texts, 5))
    collisions = hashes[::2] == hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**banding.rows, abs=0.015)

    # Expect five false negatives among 60,000 pairs at the threshold.
    ngrams = np.random.default_rng(0).integers(0, 2**64, (60_000, 10), np.uint64)
    hashes = banding.hashes(
        np.hstack([ngrams[:, :8], ngrams]).ravel(), lengths_to_offsets([8, 10] * 60_000)
    )
    assert (hashes[::2] != hashes[1::2]).all(axis=1).sum() <= 12


def test_query_matches_reference_sql_on_sample(spark, sample_dir):
    expected = run_sql(sample_dir, queries.NEAR_DUPLICATE_CLASSES_SQL)
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir).toArrow(), expected
    )
