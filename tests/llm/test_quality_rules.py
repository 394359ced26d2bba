import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.decision_lists import Condition, learn_rules
from tallyhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tallyhouse.llm.text_statistics import with_statistics
from tallyhouse.sources.inputs import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    labels,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, run_sql, values


def reference_quality_counts(text):
    words = split_words(text)
    chars = "".join(words)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": len(chars),
        "n_symbols": sum(char in "#*$%&|<>" for char in chars),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        generate_text(0, 15_000) * 2,
        "x " * 30_000,
        "#" * 90_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "<|> ", "\n"], k=n)) for n in range(300)
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_doc_id(with_statistics(documents(spark, texts))),
        strict=True,
    ):
        assert row.items() >= reference_quality_counts(text).items(), text


def test_applies_base_rule_thresholds_and_reports_first_matching_rule(spark):
    repeated_prefix = "a b c d e a b c d e "
    texts = [
        generate_text(0, 9),
        generate_text(0, 10),
        repeated_prefix + generate_text(0, 40),
        repeated_prefix + generate_text(0, 39),
        None,
    ]
    texts += [generate_text(0, 10).upper(), generate_text(0, 10).upper() + " ##"]
    rules = [
        (Condition("symbols_per_word", True, 0.1),),
        (Condition("capital_share", True, 0.5),),
    ]
    rows = collect_sorted_by_doc_id(apply_quality_rules(documents(spark, texts), rules))
    assert [row["base_failed"] for row in rows] == [
        True,
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert [row["kept"] for row in rows] == [
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [row["matched_rule"] for row in rows[5:]] == [
        "capital_share > 0.5",
        "symbols_per_word > 0.1",
    ]


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "xyzw"}
    true_labels = (features["x"] > 0.6) & (features["y"] <= 0.5) | (features["z"] > 0.9)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.02))
    predictions = np.any(
        [np.all([c.holds(features[c.statistic]) for c in r], 0) for r in rules], 0
    )
    assert (predictions == true_labels).mean() > 0.99
    assert sum(map(len, rules)) <= 8


@pytest.mark.parametrize("share", [0, 0.2, 1])
def test_learns_no_rules_when_labels_are_independent_of_features(share):
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            {name: rng.random(3000) for name in "xyz"}, rng.random(3000) < share
        )
        == []
    )


def test_handles_edge_case_labels_duplicate_rows_column_collisions_and_empty_input(
    spark,
):
    texts = [
        generate_text(n, 30).replace(" ", " | " if n % 3 == 0 else " ")
        for n in range(60)
    ]
    docs = documents(spark, [*texts, texts[0], texts[1]], ids=[*range(60), 0, None])
    docs = docs.withColumns(
        {name: lit("x") for name in ("kept", "n_words", "record", "quality")}
    )
    label_rows = [(n, int(n % 3 > 0)) for n in range(40)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (99, 0),
    ]
    rules = learn_quality_rules(docs, labels(spark, label_rows), max_examples=30)
    result_df = apply_quality_rules(docs, rules)
    assert values(result_df.filter("NOT kept"), "doc_id") == [0, *range(0, 60, 3)]
    assert set(values(result_df, "record")) == {"x"}
    assert learn_quality_rules(documents(spark, []), labels(spark, label_rows)) == []
    assert collect_sorted_by_doc_id(apply_quality_rules(documents(spark, []), [])) == []


def test_learned_rules_generalize_to_held_out_sample(spark, sample_dir):
    docs, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels_df.filter("doc_id % 2 = 0"))
    result_df = apply_quality_rules(
        docs.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    rows = values(result_df.filter("NOT base_failed"), "quality", "kept")
    assert {label for label, _ in rows} == {0, 1}
    assert np.mean([label == prediction for label, prediction in rows]) > 0.98


def test_query_matches_reference_sql_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    result_df = queries.quality_verdicts(spark, sample_dir)
    expected = run_sql(sample_dir, queries.BASE_QUALITY_SQL)
    assert_same_rows(result_df.toArrow().select(expected.column_names), expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
