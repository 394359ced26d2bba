from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from contextvars import copy_context
from dataclasses import replace
from math import log10
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.frequent_words import FrequentWords, tokenize_with_separators
from tallyhouse.llm.language_model import score_texts, train_language_model
from tallyhouse.llm.maxent import WordClassTree, FeatureConfig, MaxEnt, word_hashes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    read_sample_table,
    split_words,
)

SMALL_DESIGN = FeatureConfig(weight_bits=13)


def tokens_of(text):
    return [*(word.encode().lower() for word in split_words(text)), None]


def assert_unigram_columns(rows, texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total() + len(counts) + 1
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(log10((counts[t] + 1) / total) for t in tokens)
        )
        assert -np.inf < row["score"] < 0


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=SMALL_DESIGN.zeros().shape).astype(np.float32) / 2
    classes = WordClassTree(
        np.array([900, 40, 7, 2, 1, 0]), np.array([1, 3, 20, 300, 2000, 1])
    )
    return MaxEnt(SMALL_DESIGN, classes, weights)


def test_next_word_probabilities_sum_to_one(random_model):
    texts = np.array(
        [
            [5, 60, 17, next_word]
            for next_word in range(random_model.classes.types.sum())
        ]
    )
    histories = SMALL_DESIGN.histories(texts.ravel(), np.arange(0, texts.size + 1, 4))
    log_probs = random_model.log10_probabilities(texts.ravel(), histories)
    assert (10 ** log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(log_probs[::4], log_probs[0])


def test_observed_minus_expected_counts_match_numerical_gradient(random_model):
    words = np.random.default_rng(1).integers(0, 9, 60)
    offsets = np.array([0, 25, 60])
    histories = SMALL_DESIGN.histories(words, offsets)
    observed, expected = random_model.feature_counts([(words, histories)])
    step = np.random.default_rng(2).normal(size=observed.shape).astype(np.float32) / 100
    log_probs_plus, log_probs_minus = (
        replace(random_model, weights=random_model.weights + delta).log10_probabilities(
            words, histories
        )
        for delta in (step, -step)
    )
    central_difference = (log_probs_plus - log_probs_minus).sum() * np.log(10) / 2
    assert ((observed - expected) * step).sum() == pytest.approx(
        central_difference, rel=0.01
    )


def test_chunked_results_match_per_token_results(random_model, monkeypatch):
    rng = np.random.default_rng(3)
    offsets = np.array([0, 1, 3, 40, 90])
    words = rng.permutation(
        np.append(rng.integers(0, 5, 45), rng.integers(0, 2325, 45))
    )
    histories = SMALL_DESIGN.histories(words, offsets)
    single_token_batches = [
        (words[[n]], SMALL_DESIGN.histories(words, offsets, np.array([n])))
        for n in range(90)
    ]
    log_probs = [
        random_model.log10_probabilities(*batch)[0] for batch in single_token_batches
    ]
    counts = sum(random_model.feature_counts([batch]) for batch in single_token_batches)

    monkeypatch.setattr("tallyhouse.llm.maxent._CHUNK", 7)
    monkeypatch.setattr("tallyhouse.llm.maxent._HASHING_CHUNK", 11)
    assert np.array_equal(SMALL_DESIGN.histories(words, offsets), histories)
    assert np.allclose(random_model.log10_probabilities(words, histories), log_probs)
    observed, expected = random_model.feature_counts([(words, histories)])
    assert np.array_equal(observed, counts[0])
    assert np.allclose(expected, counts[1], atol=1e-5)


def test_frequent_word_class_paths_are_cached_across_batches(random_model, monkeypatch):
    rng = np.random.default_rng(4)
    calls = []
    original_paths = WordClassTree.paths
    frequent_words = rng.permutation(2325)[:200]
    texts = [rng.choice(frequent_words, size) for size in (0, 1, 33, 500)]
    batches = [
        (words, SMALL_DESIGN.histories(words, np.array([0, len(words)])))
        for words in texts
    ]
    log_probs = [random_model.log10_probabilities(*batch).tolist() for batch in batches]
    counts = random_model.feature_counts(batches)

    monkeypatch.setattr(
        WordClassTree,
        "paths",
        lambda *args: calls.append(args) or original_paths(*args),
    )
    model = random_model.only_for(frequent_words)
    assert [
        model.log10_probabilities(*batch).tolist() for batch in batches
    ] == log_probs
    assert np.array_equal(model.feature_counts(batches), counts)
    assert len(calls) == 1


def test_frequent_word_lookup_is_exact_and_mostly_avoids_hashing(monkeypatch):
    similar_words = [
        "x" * n + suffix
        for n in (0, 7, 14, 15, 16, 40)
        for suffix in ("a", "b", "\0", "é")
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " ".join(similar_words),
        ". .",
        generate_text(0, 3000, "abcdAB"),
    ]
    tokens = [(token or b"").decode() for text in texts for token in tokens_of(text)]
    vocabulary = sorted({"", *similar_words[::3], *texts[-1].lower().split()})
    frequent_words = FrequentWords.of(
        pa.table({"token": vocabulary, "count": range(len(vocabulary))})
    )
    hashed_words = []

    def spy_word_hashes(words):
        hashed_words.extend(words)
        return word_hashes(words)

    monkeypatch.setattr("tallyhouse.llm.frequent_words.word_hashes", spy_word_hashes)
    monkeypatch.setattr("tallyhouse.llm.frequent_words._CHUNK", 100)
    raw_tokens, offsets = tokenize_with_separators(pa.array(texts))
    indices, rare_tokens, hashes = frequent_words.find(raw_tokens)
    index_by_token = {
        token: index
        for index, token in enumerate(frequent_words.rows["token"].to_pylist())
    }
    assert np.diff(offsets).tolist() == [len(tokens_of(text)) for text in texts]
    assert indices.tolist() == [index_by_token.get(token, -1) for token in tokens]
    assert rare_tokens.to_pylist() == [
        token for token in tokens if token not in index_by_token
    ]
    assert np.array_equal(hashes, word_hashes(rare_tokens))
    assert len(hashed_words) < len(vocabulary) / 4


def test_training_scans_input_twice_regardless_of_step_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [generate_text(seed, 100, "abcd") for seed in range(12)])
    model = train_language_model(
        docs.mapInArrow(count_rows, docs.schema), design=SMALL_DESIGN, steps=3
    )
    assert model.maxent.weights.any()
    assert rows_read.value == 2 * 12


def test_edge_case_scores_are_independent_of_broadcast_limit(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000, "abAB"), "x" * 50_000]
    docs = documents(spark, texts).withColumns(
        {name: lit(0) for name in ("row", "token", "score")}
    )
    model = train_language_model(
        docs.filter("doc_id % 2 = 0"), design=SMALL_DESIGN, steps=2
    )
    joined_rows, broadcast_rows = (
        collect_sorted_by_doc_id(score_texts(docs, model, frequent_tokens=limit))
        for limit in (1, 10_000)
    )
    assert_unigram_columns(joined_rows, texts, texts[::2])
    assert joined_rows == [pytest.approx(row) for row in broadcast_rows]
    duplicate_rows = collect_sorted_by_doc_id(
        score_texts(documents(spark, ["word"] * 3, ids=[5, 5, None]), model)
    )
    assert [row["score"] for row in duplicate_rows] == [
        pytest.approx(joined_rows[5]["score"])
    ] * 3


def test_skip_gram_features_learn_distant_context_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.language_model._FAN_IN", 2)
    docs = documents(
        spark, [f"{a} x x {b} n{n}" for n in range(300) for a, b in ("ab", "cd")]
    )
    single_partition_model, multi_partition_model = (
        train_language_model(docs.repartition(n), design=SMALL_DESIGN, steps=2)
        for n in (1, 5)
    )
    assert np.allclose(
        single_partition_model.maxent.weights,
        multi_partition_model.maxent.weights,
        atol=1e-3,
    )
    seen, unseen = collect_sorted_by_doc_id(
        score_texts(documents(spark, ["a x x b", "a x x d"]), single_partition_model)
    )
    assert seen["base_score"] == pytest.approx(unseen["base_score"])
    assert seen["score"] > unseen["score"] + 0.5


def test_context_distinguishes_rare_words_with_same_prefix_and_suffix(spark):
    common_text = " ".join(f"w{n}" for n in range(600))
    pairs = ["abXcd left", "abYcd right", "one efXgh", "two efYgh"]
    swapped = ["abYcd left", "abXcd right", "one efYgh", "two efXgh"]
    texts = [f"{common_text} n{n}" for n in range(70)]
    texts += [f"{pair} n{n}" for n in range(60) for pair in pairs]
    model = train_language_model(documents(spark, texts), steps=2)
    rows = collect_sorted_by_doc_id(
        score_texts(documents(spark, pairs + swapped), model)
    )
    for seen, unseen in zip(rows[:4], rows[4:], strict=True):
        assert seen["base_score"] == pytest.approx(unseen["base_score"])
        assert seen["score"] > unseen["score"] + 0.5


def test_token_ranks_are_unique_and_weights_are_independent_of_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.language_model._NUMBERING_TOKENS", 4)
    docs = documents(spark, [generate_text(seed, 300, "abcd") for seed in range(20)])
    joined_model, broadcast_model = (
        train_language_model(docs, design=SMALL_DESIGN, steps=2, frequent_tokens=n)
        for n in (1, 10_000)
    )
    assert joined_model.maxent.weights.any()
    assert np.allclose(
        joined_model.maxent.weights, broadcast_model.maxent.weights, atol=1e-3
    )
    ranks = (
        joined_model.counts.select("rank")
        .union(joined_model.unknown.select("unknown_rank"))
        .collect()
    )
    assert sorted(rank for (rank,) in ranks) == list(
        range(joined_model.maxent.classes.types.sum() - 1)
    )


def test_training_on_many_small_partitions_has_bounded_shuffle_disk_usage(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    local_dirs = [Path(local_dir) for local_dir in local_dirs]

    def get_shuffle_file_sizes():
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    docs = documents(
        spark, [generate_text(seed, 2000, "abcd") for seed in range(96)]
    ).repartition(48)
    existing_files = get_shuffle_file_sizes()
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        config = FeatureConfig(weight_bits=17)
        future = pool.submit(
            copy_context().run, train_language_model, docs, design=config
        )
        while wait([future], timeout=0.2).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    n
                    for path, n in get_shuffle_file_sizes().items()
                    if path not in existing_files
                ),
            )
    weights = future.result().maxent.weights
    assert weights.any() and peak_bytes < 10 * weights.nbytes


def test_rare_tokens_are_not_shuffled_individually(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffle_records_by_stage():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(200)
        )
        stages = [stages.apply(n) for n in range(stages.size())]
        return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}

    words = [f"w{n}" for n in range(500)]
    docs = documents(spark, [" ".join(words[n:] + words[:n]) for n in range(200)])
    last_stage_id = max(get_shuffle_records_by_stage(), default=-1)
    model = train_language_model(docs, design=SMALL_DESIGN, steps=1, frequent_tokens=1)
    rows = collect_sorted_by_doc_id(score_texts(docs, model, frequent_tokens=1))
    n_shuffled = sum(
        n
        for stage_id, n in get_shuffle_records_by_stage().items()
        if stage_id > last_stage_id
    )
    assert {row["n_known"] for row in rows} == {501}
    assert 0 < n_shuffled < 200 * 501 / 10


def test_sharded_lookup_scores_match_in_memory_lookup(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.rare_words._SHARD_TYPES", 16)
    monkeypatch.setattr("tallyhouse.llm.rare_words._PART_TOKENS", 200)
    long_prefix = "é" * 100
    training_texts = [
        generate_text(0, 400, "abc"),
        f"{long_prefix}a {long_prefix}a {long_prefix}b a\0 a\0b",
        "",
    ]
    texts = [
        *training_texts,
        generate_text(1, 400, "abcd"),
        f"{long_prefix}c",
        "zzz " * 1000,
        f"{long_prefix}a " * 1000,
    ]
    model = train_language_model(
        documents(spark, training_texts), design=SMALL_DESIGN, steps=1
    )
    rows = collect_sorted_by_doc_id(
        score_texts(documents(spark, texts), model, frequent_tokens=0)
    )
    assert_unigram_columns(rows, texts, training_texts)

    known_ranks = {row["token"].encode(): row["rank"] for row in model.counts.collect()}
    unknown_ranks = {bytes(prefix): rank for prefix, rank in model.unknown.collect()}
    last_rank = model.maxent.classes.types.sum() - 1
    for row, text in zip(rows, texts, strict=True):
        tokens = [token or b"" for token in tokens_of(text)]
        ranks = np.array(
            [
                known_ranks.get(token, unknown_ranks.get(token[:2], last_rank))
                for token in tokens
            ]
        )
        hashes = word_hashes(pa.array(tokens).cast(pa.string()))
        histories = SMALL_DESIGN.histories(hashes, np.array([0, len(tokens)]))
        log_probs = model.maxent.log10_probabilities(ranks, histories)
        assert row["score"] == pytest.approx(log_probs.sum())


def test_weight_table_grows_with_corpus_size():
    assert (
        len(FeatureConfig().zeros(10**6))
        < len(FeatureConfig().zeros(10**8))
        < len(FeatureConfig().zeros(10**9))
    )


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    model = train_language_model(documents(spark, []), design=SMALL_DESIGN, steps=1)
    assert_unigram_columns(
        collect_sorted_by_doc_id(score_texts(documents(spark, ["a b"]), model)),
        ["a b"],
        [],
    )
    assert collect_sorted_by_doc_id(score_texts(documents(spark, []), model)) == []


def test_query_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    held_out = [crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    training_texts = [
        doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    rows = collect_sorted_by_doc_id(queries.language_model_scores(spark, sample_dir))
    assert [row["held_out"] for row in rows] == held_out
    assert {row["train_tokens"] for row in rows} == {
        sum(len(tokens_of(t)) for t in training_texts)
    }
    assert_unigram_columns(rows, [doc["text"] for doc in docs], training_texts)
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )
