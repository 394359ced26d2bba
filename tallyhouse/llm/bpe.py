"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` file.

The file's normalizer and pre-tokenizer split text into words. This module implements merging and
decoding.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.batches import MemoizedArrayFunction, lengths_to_offsets
from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.llm.merge_trees import MergeTable
from tallyhouse.llm.vocabularies import CHAR_TO_BYTE, JsonVocabulary, load_vocabulary
from tallyhouse.llm.workers import apply_text_udf, ship_library

_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class _Codec:
    """Lookup tables for one tokenizer. Memory use scales with the tokenizer file size."""

    def __init__(self, tokenizer_path: str):
        self._vocabulary = load_vocabulary(tokenizer_path)
        if not isinstance(self._vocabulary, JsonVocabulary):
            raise ValueError(f"{tokenizer_path} holds no list of merges")
        settings = json.loads(self._vocabulary.content)
        _validate_settings(settings)
        model = settings["model"]
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        added_regex = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({added_regex or '(?!)'})")
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )

        to_bytes, self._joint = (
            (_token_to_bytes, b"") if settings["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | self._added).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, text_offsets = self._vocabulary.cut(texts)
        encoded = self._memo(pieces)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(ids, mask=is_unknown))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._joint
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _memo(self) -> MemoizedArrayFunction:
        return MemoizedArrayFunction(self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words = []
        added_ids_by_index = {}
        piece_offsets = [0]
        for piece in pieces.to_pylist():
            for segment in self._added_pattern.split(piece):
                if segment in self._added:
                    added_ids_by_index[len(words)] = self._added[segment]
                    words.append(segment[0])
                elif segment:
                    words += filter(None, self._vocabulary.words(segment))
            piece_offsets.append(len(words))
        symbols, offsets = self._symbols(words)
        # Replace each added token's single-symbol placeholder with its token id.
        symbols[offsets[list(added_ids_by_index)]] = list(added_ids_by_index.values())
        is_known = symbols >= 0
        tokens, offsets = self._merges.apply(
            symbols[is_known], lengths_to_offsets(is_known)[offsets]
        )
        return pa.ListArray.from_arrays(
            offsets[piece_offsets], pa.array(tokens, pa.int32())
        )

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's id (-1 if out of vocabulary) and the word offsets."""
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbol_keys = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) * 2
        symbol_keys[offsets[1:] - 1] += 1
        encoded = pa.array(symbol_keys).dictionary_encode()
        ids = [
            self._ids.get(chr(key // 2) + self._word_end * (key % 2), -1)
            for key in encoded.dictionary.to_pylist()
        ]
        return np.array(ids, np.int64)[encoded.indices.to_numpy()], offsets


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"]
    unsupported = [option for option in _MODEL_OPTIONS if model.get(option)]
    unsupported += [
        o for o in _ADDED_TOKEN_OPTIONS if any(t[o] for t in settings["added_tokens"])
    ]
    if model["type"] != "BPE":
        unsupported.append(f"model {model['type']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"decoder {decoder['type']}")
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(CHAR_TO_BYTE.get, token))
        if CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add token ``ids`` for the full text, plus their ``decoded`` text if ``round_trip`` is set.

    No special tokens are inserted, but any found in the text are encoded as their ids. Null and
    empty texts produce no ids and decode to an empty string. Rows are encoded independently,
    without a shuffle. Output columns replace columns of the same name; all others pass through.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(_Codec(tokenizer_path))

    def encode_batch(texts: pa.Array) -> pa.Array:
        fields = {"ids": codec.value.encode(texts)}
        if round_trip:
            fields["decoded"] = codec.value.decode(fields["ids"])
        return pa.record_batch(fields).to_struct_array()

    result_type = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_struct_fields(
        docs, apply_text_udf(spark, encode_batch, text_col, result_type)
    )


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode arrays of token ids, including special tokens, and add or replace ``decoded``.

    Null and unknown ids are skipped, null arrays count as empty, and invalid UTF-8 becomes U+FFFD.
    """
    ship_library(df.sparkSession)
    codec = df.sparkSession.sparkContext.broadcast(_Codec(tokenizer_path))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")(ids_col))
