"""Pipeline that filters, deduplicates, redacts and packs raw documents into training batches.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the input tables.
Every stage except the last preserves its input columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_id import identify_languages, fit_language_filters
from tallyhouse.llm.packing import pack_sequences
from tallyhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tallyhouse.llm.queries import BYTE_TOKENIZER, tokenizer_path
from tallyhouse.llm.secret_scans import redact_secrets
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.scratch import materialize

# Minimum fraction of a text's n-grams that must match a single known language.
MIN_LANGUAGE_SCORE = 0.25


def _filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Annotate and filter documents. A struct protects the input columns from being overwritten."""
    annotated_df = annotate(docs.select(struct("*").alias("document"), "text"))
    return annotated_df.filter(condition).select("document.*")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, or fail the base rules or those learned from ``labels``."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return _filter_documents(
        docs, lambda df: apply_quality_rules(df, rules), col("kept")
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages in ``lang``.

    Documents with a null ``lang`` are scored like any other. If no document has a language label,
    there is nothing to compare against, so every text that contains a letter is kept.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = col("score") >= MIN_LANGUAGE_SCORE
    return _filter_documents(docs, lambda df: identify_languages(df, filters), is_known)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changed. No rows are dropped."""
    redacted_df = redact_secrets(docs.select(struct("*").alias("document"), "text"))
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("text") != col("document.text"), length)
        document = document.withField(
            "n_chars", n_chars.otherwise(col("document.n_chars"))
        )
    return redacted_df.select(document.alias("document")).select("document.*")


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with bucket, batch and slot. Zero-token texts get no batch."""
    return pack_sequences(count_tokens(docs, tokenizer_path(BYTE_TOKENIZER)))


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("secret_scans", blank_out_secrets),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
