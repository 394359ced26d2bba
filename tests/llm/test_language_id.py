from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import (
    FilterConfig,
    identify_languages,
    fit_language_filters,
)
from tests.llm.samples import (
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    read_sample_table,
)

# Ten synthetic languages with disjoint alphabets, enough to need more than one bitmask byte.
LETTERS = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "éèê", "дом", "日本語"]
ALPHABETS = {f"l{n}": letters for n, letters in enumerate(LETTERS)}


@pytest.fixture
def training(spark):
    texts = [generate_text(0, 3000, letters) for letters in ALPHABETS.values()]
    return documents(
        spark,
        [*texts, None, generate_text(0, 99, "xyz")],
        langs=[*ALPHABETS, "mute", None],
    )


def verdicts(docs, filters):
    return [
        (row["lang_pred"], row["score"])
        for row in collect_sorted_by_doc_id(identify_languages(docs, filters))
    ]


def test_predicts_from_full_text_and_returns_undetermined_without_letters(
    spark, training
):
    filters = fit_language_filters(training)
    assert filters.languages == tuple(ALPHABETS)
    texts = [generate_text(1, 20, letters).upper() for letters in ALPHABETS.values()]
    predictions = verdicts(documents(spark, texts, langs=["l3"] * 10), filters)
    assert predictions == [(lang, pytest.approx(1, abs=0.02)) for lang in ALPHABETS]

    mixed_text = f"{generate_text(2, 30_000, 'abc')} {generate_text(3, 90_000, 'def')}"
    texts = [mixed_text, generate_text(4, 20, "xyz"), None, "", " \n", "12 + 3 = 15 😀"]
    mixed_pred, unknown_pred, *no_letter_preds = verdicts(
        documents(spark, texts), filters
    )
    assert mixed_pred == ("l1", pytest.approx(0.75, abs=0.02))
    assert unknown_pred[0] in ALPHABETS and unknown_pred[1] == 0
    assert no_letter_preds == [("und", 0)] * 4


def test_scores_correct_for_false_positives_in_saturated_filters(training):
    filters = fit_language_filters(training, FilterConfig(slot_bits=10, probes=2))
    assert filters.false_positives.max() > 0.3
    # With an alphabet this large, n-grams rarely repeat, so filter hits are independent samples.
    hit_rates = filters.shares(
        pa.array([generate_text(5, 9000, list(map(chr, range(0xAC00, 0xD000))))])
    )
    assert np.abs(hit_rates).max() < 0.1


def test_ngrams_do_not_cross_text_boundaries():
    [(ngrams, text_indices)] = FilterConfig(lengths=(3,)).grams(
        pa.array(["Ab", "", "1, c!"])
    )
    assert [int(ngram).to_bytes(3, "little") for ngram in ngrams] == [
        b" ab",
        b"ab ",
        b" c ",
    ]
    assert text_indices.tolist() == [0, 0, 2]


def test_handles_ties_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(spark, ["same words"] * 3, ids=[1, 1, None], langs=["b", "b", "a"])
    docs = docs.withColumns({name: lit("x") for name in ("score", "gram", "record")})
    filters = fit_language_filters(docs)
    assert verdicts(docs, filters) == [("a", 1)] * 3
    assert verdicts(documents(spark, []), filters) == []
    assert (
        verdicts(docs, fit_language_filters(documents(spark, []))) == [("und", 0)] * 3
    )


def test_query_meets_target_accuracy_on_held_out_sample(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    rows = collect_sorted_by_doc_id(queries.language_predictions(spark, sample_dir))
    for row, doc in zip(rows, docs, strict=True):
        assert row["held_out"] == (crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, docs)
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98
