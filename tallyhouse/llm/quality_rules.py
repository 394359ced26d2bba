"""Flag low-quality documents using interpretable rules learned from labelled examples.

Statistics and rules are evaluated as native Spark expressions, so executors run no Python.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyhouse.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tallyhouse.llm.text_statistics import RATIOS, with_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
STATISTICS = (*RATIOS, "n_words")


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    quality_col: str = "quality",
) -> list[Rule]:
    """Learn a decision list that predicts label 0 among documents that pass the base rules.

    It is fitted on at most ``max_examples`` labelled documents, sampled by a hash of their id. Only
    their statistics are collected to the driver. Null labels and labels without a document are
    ignored, and the lowest label per id is used. The list is empty unless both classes are present.
    """
    texts = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    targets = labels.groupBy(col(id_col).alias("doc_id"))
    targets = targets.agg(
        (F.min(col(quality_col).cast("int")) == 0).alias("is_poor")
    ).dropna()
    sample_key = xxhash64("doc_id").alias("draw")
    sampled_labels = (
        targets.join(texts, "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )

    doc_stats = with_statistics(texts.join(broadcast(sampled_labels), "doc_id")).filter(
        ~_fails_base_rules()
    )
    sample = doc_stats.select(sample_key, "is_poor", *STATISTICS)
    rows = sample.orderBy(*sample.columns).limit(max_examples).drop("draw").collect()
    is_poor, *columns = np.array(rows, float).reshape(-1, 1 + len(STATISTICS)).T
    return learn_rules(dict(zip(STATISTICS, columns)), is_poor == 1)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], text_col: str = "text"
) -> DataFrame:
    """Add the columns of ``with_statistics``, and ``base_failed``, ``matched_rule`` and ``kept``.

    A text fails the base rules if it has under 10 words (including null and empty texts) or if over
    20% of its words repeat. ``matched_rule`` is the first of ``rules`` that rejects it. ``kept`` is
    true if neither applies. Rows are evaluated independently, and existing columns with the same
    names are overwritten.
    """
    flagged = with_statistics(docs, text_col).withColumns(
        {"base_failed": _fails_base_rules(), "matched_rule": first_matching_rule(rules)}
    )
    return flagged.withColumn(
        "kept", ~col("base_failed") & col("matched_rule").isNull()
    )
