import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    labels,
    generate_text,
)
from tests.support import values

CLEAN_DOC_COUNT = 40
# Synthetic test data: the password is not a real credential.
INJECTED_DOCS = {
    100: generate_text(100, 60).replace(" ", " ### "),
    101: generate_text(101, 60, "qwzxjkv"),
    102: " ".join(map(str, range(1000, 1060))),
    103: generate_text(0, 60),
    104: generate_text(1, 60) + " more",
    105: generate_text(105, 60) + " password=hunter2x",
    106: generate_text(106, 30_000),
}


@pytest.fixture
def corpus(spark, tmp_path):
    low_quality_texts = {
        200 + n: generate_text(200 + n, 60).replace(" ", "** ") for n in range(12)
    }
    texts = (
        {n: generate_text(n, 60) for n in range(CLEAN_DOC_COUNT)}
        | INJECTED_DOCS
        | low_quality_texts
    )
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    langs = [
        "en" if doc_id < CLEAN_DOC_COUNT or doc_id == 106 else None for doc_id in texts
    ]
    docs = documents(spark, list(texts.values()), list(texts), langs)
    docs = docs.union(docs.filter("doc_id = 2")).union(
        documents(spark, [generate_text(99, 60)], [None])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = labels(
        spark,
        [
            (n, int(n not in low_quality_texts))
            for n in [*range(CLEAN_DOC_COUNT), *low_quality_texts]
        ],
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, corpus):
    colliding_columns = {
        name: lit("mine")
        for name in ("kept", "score", "class_id", "document", "n_tokens")
    }
    docs = spark.read.parquet(f"{corpus}/documents.parquet").withColumns(
        colliding_columns
    )
    schema, removed_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, corpus), name)
        assert docs.dtypes == schema and set(values(docs, *colliding_columns)) == {
            ("mine",) * len(colliding_columns)
        }
        removed_ids.append(
            set(values(input_df, "doc_id")) - set(values(docs, "doc_id"))
        )
    short_or_low_quality_ids = {
        100,
        *range(200, 212),
        *range(300, 300 + len(EDGE_CASE_TEXTS)),
    }
    assert removed_ids == [
        short_or_low_quality_ids,
        {101, 102},
        {103, 104, None},
        set(),
    ]

    rows = collect_sorted_by_doc_id(docs)
    assert [row["doc_id"] for row in rows] == [*range(CLEAN_DOC_COUNT), 105, 106]
    assert rows[-2]["text"] == generate_text(105, 60) + " password=<SECRET>"
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_run_packs_documents_that_pass_filters(spark, corpus):
    batches_df = corpus_pipeline.run(spark, corpus)
    assert values(batches_df.filter("part = 0"), "doc_id") == [
        *range(CLEAN_DOC_COUNT),
        105,
        106,
    ]
    assert None not in values(batches_df, "batch_id")


def test_every_stage_handles_empty_input(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), corpus).collect() == []


def test_language_filter_drops_only_texts_without_letters_when_unlabeled(spark):
    filtered_df = corpus_pipeline.drop_unknown_languages(
        spark, documents(spark, ["abc", "123", None]), ""
    )
    assert values(filtered_df, "text") == ["abc"]
