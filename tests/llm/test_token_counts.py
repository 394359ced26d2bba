import re
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from tallyhouse.llm import queries
from tallyhouse.llm.batches import MemoizedArrayFunction, slice_by_bytes
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabularies import (
    LETTERS,
    LONG_PIECE_BYTES,
    JsonVocabulary,
    load_vocabulary,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    spaceless,
    read_sample_table,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def reference_token_counts(name, texts):
    path, texts = queries.tokenizer_path(name), [text or "" for text in texts]
    if name.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_token_counts_match_reference(spark, name):
    random_texts = [
        generate_text(seed, 20, "ab1'.é \n\t\u00a0\u2003▁s") for seed in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(0, 40_000),
        "x" * 30_000,
        "\n".join(["row"] * 20_000),
    ]
    counts_df = count_tokens(
        documents(spark, texts), queries.tokenizer_path(name), batch_bytes=2000
    )
    assert [
        row["n_tokens"] for row in collect_sorted_by_doc_id(counts_df)
    ] == reference_token_counts(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splits_long_text_into_short_chunks(name):
    chunks, offsets = load_vocabulary(queries.tokenizer_path(name)).cut(
        pa.array([generate_text(1, 5000)])
    )
    assert offsets.tolist() == [0, 5000] and max(map(len, chunks.to_pylist())) < 10


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_for_texts_without_spaces(spark, name):
    texts = [*map(spaceless, range(60)), f"{spaceless(0)} between {spaceless(1)}"]
    counts_df = count_tokens(documents(spark, texts), queries.tokenizer_path(name))
    assert [
        row["n_tokens"] for row in collect_sorted_by_doc_id(counts_df)
    ] == reference_token_counts(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
@pytest.mark.parametrize("unit", ['{"key":17},', "漢字の文章です。", "QUJD+/"])
def test_splits_long_text_without_spaces_on_punctuation(name, unit):
    chunks, _ = load_vocabulary(queries.tokenizer_path(name)).cut(
        pa.array([unit * 10_000])
    )
    assert "".join(chunks.to_pylist()) == unit * 10_000
    assert (
        max(len(chunk.encode()) for chunk in chunks.to_pylist()) < 2 * LONG_PIECE_BYTES
    )


def test_does_not_split_on_punctuation_when_tokenizer_adds_prefix_space():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(TOKENIZER_FILES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    chunks, _ = JsonVocabulary(tokenizer.to_str().encode()).cut(
        pa.array([spaceless(0)])
    )
    assert chunks.to_pylist() == [spaceless(0)]


def test_does_not_split_when_tokens_can_span_words():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(TOKENIZER_FILES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    chunks, _ = JsonVocabulary(tokenizer.to_str().encode()).cut(pa.array(["a b\nc"]))
    assert chunks.to_pylist() == ["a b\nc"]


def test_counts_plain_words_without_encoding_each_word():
    words = generate_text(0, 300, "abZéяω字").split()
    texts = [
        prefix + word + suffix
        for word in words
        for prefix in ("", " ", "\n")
        for suffix in ("", ",")
    ]
    vocabulary = load_vocabulary(queries.tokenizer_path(TOKENIZER_FILES[0]))
    assert vocabulary.lengths(pa.array([], pa.string())).to_pylist() == []
    vocabulary.tokenizer = tokenizer_spy = Mock(wraps=vocabulary.tokenizer)
    assert vocabulary.lengths(pa.array(texts)).to_pylist() == reference_token_counts(
        TOKENIZER_FILES[0], texts
    )
    assert (
        sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 10
    )


def test_pre_tokenizer_treats_all_plain_letters_as_one_word():
    letters = "".join(re.findall(f"[{LETTERS}]", "".join(map(chr, range(0x110000)))))
    assert (
        len(load_vocabulary(queries.tokenizer_path(TOKENIZER_FILES[0])).words(letters))
        == 1
    )


@pytest.mark.parametrize(
    ("steps", "added"),
    [
        ({}, []),
        ({"normalizer": normalizers.Lowercase()}, []),
        ({"pre_tokenizer": pre_tokenizers.ByteLevel(add_prefix_space=True)}, []),
        (
            {
                "pre_tokenizer": pre_tokenizers.ByteLevel(
                    add_prefix_space=False, use_regex=False
                )
            },
            [],
        ),
        ({}, ["Zs"]),
        ({}, ["\na"]),
        ({}, [AddedToken(".Z", single_word=True)]),
        ({}, [AddedToken(".Z", lstrip=True, rstrip=True)]),
    ],
)
def test_short_text_counts_match_reference_across_tokenizer_configs(steps, added):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(TOKENIZER_FILES[0]))
    tokenizer.add_tokens(added)
    for name, step in steps.items():
        setattr(tokenizer, name, step)
    texts = [
        generate_text(seed, 1, "aZs1'.。é字ա\u0301😀 \n\t\u00a0\0")
        for seed in range(5000)
    ]
    texts += EDGE_CASE_TEXTS[1:]
    counts = (
        JsonVocabulary(tokenizer.to_str().encode()).lengths(pa.array(texts)).to_pylist()
    )
    assert counts == [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def test_batches_are_sized_by_bytes_not_row_count():
    texts = pa.array(["x" * 10] * 20 + ["y" * 500, "", "z"])
    assert [len(batch) for batch in slice_by_bytes(texts, 100)] == [10, 10, 1, 2]
    assert list(slice_by_bytes(texts[:0], 100)) == []


def test_memoized_function_computes_each_string_once_until_evicted():
    computed_strings = []

    def compute_lengths(strings):
        computed_strings.extend(strings.to_pylist())
        return pa.array(map(len, strings.to_pylist()), pa.int64())

    cached_lengths = MemoizedArrayFunction(compute_lengths, budget=30)
    assert cached_lengths(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert cached_lengths(pa.array(["ccc", "bb", "dddd"])).to_pylist() == [3, 2, 4]
    assert cached_lengths(pa.array(["dddd", "a"])).to_pylist() == [4, 1]
    assert computed_strings == ["a", "bb", "ccc", "dddd", "dddd"]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = documents(spark, ["a b", "a b", "a"], ids=[1, 1, None])
    docs_df = docs_df.withColumn("n_tokens", lit("x"))
    path = queries.tokenizer_path(TOKENIZER_FILES[0])
    counts_df = count_tokens(docs_df, path)
    assert counts_df.columns == docs_df.columns
    assert [row["n_tokens"] for row in collect_sorted_by_doc_id(counts_df)] == [2, 2, 1]
    assert collect_sorted_by_doc_id(count_tokens(documents(spark, []), path)) == []


def test_token_counts_query_matches_reference_on_sample_documents(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    counts = reference_token_counts(TOKENIZER_FILES[0], [doc["text"] for doc in docs])
    result_df = queries.token_counts(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert [tuple(row.values()) for row in collect_sorted_by_doc_id(result_df)] == [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 1024)
        for doc, n in zip(docs, counts)
    ]
