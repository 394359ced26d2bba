"""Count the tokens in each text without materializing its token sequence."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import MemoizedArrayFunction, lengths_to_offsets
from tallyhouse.llm.vocabularies import Vocabulary, load_vocabulary
from tallyhouse.llm.workers import apply_text_udf


class _TokenCounter:
    """Token counter, broadcast so that each worker reuses its tokenizer and cache across tasks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _lengths(self) -> MemoizedArrayFunction:
        return MemoizedArrayFunction(self._vocabulary.lengths)

    def count(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = self._vocabulary.cut(texts)
        return pa.array(
            np.diff(lengths_to_offsets(self._lengths(pieces).to_numpy())[offsets])
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text: str = "text", batch_bytes: int = 2**22
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's count when no special tokens are added.

    Rows are regrouped into batches of about ``batch_bytes``. Texts are split at safe boundaries,
    and only uncached pieces are encoded, again in evenly sized batches. A span with no safe
    boundary is encoded whole. There is no shuffle, and the Python worker returns only the counts.

    Null and empty texts have 0 tokens. Each row is counted independently, including duplicates.
    Other columns pass through, except that an existing ``n_tokens`` is replaced.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        _TokenCounter(load_vocabulary(tokenizer_path))
    )
    n_tokens = apply_text_udf(
        spark, lambda texts: counter.value.count(texts), text, "long", batch_bytes
    )
    return docs.withColumn("n_tokens", n_tokens)
