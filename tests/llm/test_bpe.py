import json
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.merge_trees import MergeTable
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    spaceless,
    read_sample_table,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def reference_bpe_merge(word, merges):
    while candidates := [
        (merges[p], i) for i, p in enumerate(pairwise(word)) if p in merges
    ]:
        (_, token), i = min(candidates)
        word = [*word[:i], token, *word[i + 2 :]]
    return word


@pytest.mark.parametrize("count", [5, 600])
def test_merge_table_merges_leftmost_lowest_rank_pair(count):
    rng = random.Random(count)
    # Ranks are random, so a merge can create a pair with higher priority than the one just merged.
    pairs = rng.sample([(a, b) for a in range(6) for b in range(6)], 20)
    merges = {pair: (rank, rng.randrange(8)) for rank, pair in enumerate(pairs)}
    words = [
        rng.choices(range(3), k=rng.choice([0, 1, 2, 3, 4, 8, 15, 70]))
        for _ in range(count)
    ]
    symbols = np.array([symbol for word in words for symbol in word])
    tokens, offsets = MergeTable(merges).apply(
        symbols, lengths_to_offsets(list(map(len, words)))
    )
    assert [tokens[a:b].tolist() for a, b in pairwise(offsets)] == [
        reference_bpe_merge(word, merges) for word in words
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    random_texts = [
        generate_text(seed, 20, "aB1'.é\u0301 \n\u00a0Σs😀") for seed in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(0, 20_000),
        "ab" * 20_000,
        generate_text(1, 4000).replace(" ", ""),
    ]
    path = queries.tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    rows = collect_sorted_by_doc_id(
        bpe.encode(documents(spark, texts), path, round_trip=True)
    )
    for text, row in zip(texts, rows, strict=True):
        assert (
            row["ids"] == tokenizer.encode(text or "", add_special_tokens=False).ids
        ), text
        assert row["decoded"] == tokenizer.decode(
            row["ids"], skip_special_tokens=False
        ), text


def test_byte_level_round_trip_is_lossless(spark):
    path = queries.tokenizer_path(TOKENIZER_FILES[1])
    rows = collect_sorted_by_doc_id(
        bpe.decode(bpe.encode(documents(spark, EDGE_CASE_TEXTS), path), path)
    )
    assert [row["decoded"] for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_decode_skips_invalid_ids_and_replaces_malformed_utf8(spark):
    ids_df = spark.sql(
        "VALUES (1, array(64, NULL, 999999, -1, 65)), (2, NULL), (3, array(127))"
    )
    decoded_df = bpe.decode(
        ids_df.toDF("doc_id", "ids").coalesce(1),
        queries.tokenizer_path(TOKENIZER_FILES[1]),
    )
    assert [row["decoded"] for row in collect_sorted_by_doc_id(decoded_df)] == [
        "ab",
        "",
        "�",
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    path = queries.tokenizer_path(TOKENIZER_FILES[1])
    docs = documents(spark, ["a", "a", "b"], ids=[1, 1, None])
    rows = collect_sorted_by_doc_id(
        bpe.encode(docs.withColumns({"ids": lit("x"), "record": lit(7)}), path)
    )
    assert [(row["ids"], row["record"]) for row in rows] == [
        ([64], 7),
        ([64], 7),
        ([65], 7),
    ]
    assert collect_sorted_by_doc_id(bpe.encode(documents(spark, []), path)) == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(queries.tokenizer_path(TOKENIZER_FILES[1])).read_bytes())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), str(tmp_path / "random.json"))


def test_query_digests_match_reference_on_sample(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(TOKENIZER_FILES[0]))

    def build_expected_row(doc):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert [
        tuple(row.values())
        for row in collect_sorted_by_doc_id(queries.bpe_round_trip(spark, sample_dir))
    ] == [build_expected_row(doc) for doc in read_sample_table(sample_dir, "documents")]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_texts_without_spaces_match_unsplit_encoding(spark, name):
    path = queries.tokenizer_path(name)
    texts = list(map(spaceless, range(20)))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoded = collect_sorted_by_doc_id(bpe.encode(documents(spark, texts), path))
    assert [row["ids"] for row in encoded] == [encoding.ids for encoding in expected]
