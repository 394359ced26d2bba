"""Language identification with one Bloom filter of n-grams per language, stored bit-sliced.

All filters have the same size and hash functions, so a slot is a bitmask with one bit per language.
ANDing an n-gram's slots tests membership in all languages at once. Hits are counted per text and
language, then corrected for each filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    shiftright,
)

from tallyhouse.llm.batches import (
    slice_by_bytes,
    lengths_to_offsets,
    segment_ids,
    iter_with_memory_release,
    splitmix64,
    to_utf8_buffers,
)
from tallyhouse.llm.columns import text_or_empty, with_struct_fields
from tallyhouse.llm.workers import apply_text_udf, ship_library
from tallyhouse.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512
_BATCH_BYTES = 2**19
_COUNT_BATCH_BYTES = 2**21
_SPACE = 0x20
# Non-letter ASCII characters are treated as word separators.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 0x7F or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class FilterConfig:
    """N-gram selection and sizing parameters for each language's Bloom filter."""

    lengths: tuple[int, ...] = (3, 5)
    """N-gram lengths in bytes of lowercase UTF-8, each at most 7."""
    min_share: float = 2e-6
    """Minimum relative frequency within a language. Caps a filter at ``1 / min_share`` n-grams."""
    min_ratio: float = 0.25
    """Minimum ratio of an n-gram's relative frequency to its maximum across languages."""
    slot_bits: int = 21
    probes: int = 3

    def __post_init__(self):
        if max(self.lengths) > 7 or self.slot_bits * self.probes > 64:
            raise ValueError("an n-gram and its probes must each fit into 64 bits")

    def grams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the integer-encoded n-grams and their source text indices."""
        data, offsets = to_utf8_buffers(
            pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        )
        data = _BYTE_NORMALIZATION_TABLE[data]
        keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
        keep_mask[offsets[:-1]] = True
        data = data[keep_mask]
        text_ids = segment_ids(lengths_to_offsets(keep_mask)[offsets])
        padded = np.append(data, np.zeros(8, np.uint8))
        windows = np.ndarray(len(data), "<i8", padded, strides=1)
        for n in self.lengths:
            n_windows = max(0, len(data) - n + 1)
            in_bounds = text_ids[:n_windows] == text_ids[n - 1 :]
            yield (windows[:n_windows] & (256**n - 1))[in_bounds], text_ids[
                :n_windows
            ][in_bounds]

    def slots(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        hashes = splitmix64(ngrams).view(np.int64)
        for probe in range(self.probes):
            yield (hashes >> (probe * self.slot_bits)) & (2**self.slot_bits - 1)


@dataclass(frozen=True)
class LanguageFilters:
    profile: FilterConfig
    languages: tuple[str, ...]
    masks: np.ndarray
    """Bit-sliced filters: one row per group of eight languages, one byte per slot."""
    false_positives: np.ndarray
    """False positive rate of each language's filter."""

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams present in each language's filter."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, text_ids in self.profile.grams(texts):
            totals[:, 0] += np.bincount(text_ids, minlength=len(texts))
            probe_slots = list(self.profile.slots(ngrams))
            for lang_group, masks in enumerate(self.masks):
                matches = np.bitwise_and.reduce(
                    [masks.take(slots) for slots in probe_slots]
                )
                mask_counts = np.bincount(
                    text_ids << 8 | matches, minlength=len(texts) << 8
                )
                hits[:, lang_group] += mask_counts.reshape(
                    -1, 256
                ) @ _BYTE_TO_BITS.astype(float)
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        return (hit_rates - self.false_positives) / np.maximum(
            1 - self.false_positives, 1e-9
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            hit_rates = self.shares(texts)[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[has_letters] = hit_rates.max(axis=1).clip(0, 1)
        fields = {"lang_pred": pa.array(labels, pa.string()), "score": scores}
        return pa.record_batch(fields).to_struct_array()


def fit_language_filters(
    docs: DataFrame,
    config: FilterConfig = FilterConfig(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageFilters:
    """Fit Bloom filters from the n-gram counts of all labelled texts. Null texts add no n-grams.

    Only the filter bits are collected to the driver: ``2**slot_bits`` per language, for at most
    ``MAX_LANGUAGES`` languages.
    """
    ship_library(docs.sparkSession)
    labelled_df = docs.select(
        col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    counts_df = materialize(_count_ngrams(labelled_df.dropna(), config), "grams")
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    languages = tuple(sorted(row["lang"] for row in totals_df.take(MAX_LANGUAGES + 1)))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"column {lang} names more than {MAX_LANGUAGES} languages")

    rel_freq = col("count") / col("total")
    frequent_df = counts_df.join(broadcast(totals_df), "lang").filter(
        rel_freq >= config.min_share
    )
    ratio = rel_freq / F.max(rel_freq).over(Window.partitionBy("gram"))
    selected_df = frequent_df.withColumn("ratio", ratio).filter(
        col("ratio") >= config.min_ratio
    )

    filter_words = _build_filter_bits(selected_df, config).toArrow()
    bitmaps = np.zeros((len(languages), 2**config.slot_bits // 64), "<i8")
    lang_ids = pc.index_in(
        filter_words["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    bitmaps[lang_ids, filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    masks = np.zeros((-(-len(languages) // 8), 2**config.slot_bits), np.uint8)
    for lang_id, bitmap in enumerate(bitmaps.view(np.uint8)):
        masks[lang_id // 8] |= np.unpackbits(bitmap, bitorder="little") << lang_id % 8
    fill_ratios = (
        np.bitwise_count(bitmaps.view(np.uint64)).sum(axis=1) / 2**config.slot_bits
    )
    return LanguageFilters(config, languages, masks, fill_ratios**config.probes)


def _count_ngrams(labelled_df: DataFrame, config: FilterConfig) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for texts in slice_by_bytes(lang_texts, _COUNT_BATCH_BYTES):
                    for ngrams, _ in config.grams(texts):
                        distinct, counts = pc.value_counts(ngrams).flatten()
                        langs = pa.repeat(lang, len(counts))
                        yield pa.record_batch(
                            {"lang": langs, "gram": distinct, "count": counts}
                        )

    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "lang string, gram long, count long"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _build_filter_bits(ngrams_df: DataFrame, config: FilterConfig) -> DataFrame:
    """Return the ``bits`` of each language's filter, one row per non-zero 64-bit ``word``."""

    def hash_to_slots(ngrams: pa.Array) -> pa.Array:
        flat_slots = np.column_stack(list(config.slots(ngrams.to_numpy()))).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(ngrams) + 1) * config.probes, flat_slots
        )

    slots_df = ngrams_df.withColumn(
        "slot", explode(arrow_udf(hash_to_slots, "array<long>")("gram"))
    )
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("slot") % 64).cast("int")
    )
    by_word = slots_df.groupBy("lang", shiftright("slot", 6).alias("word"))
    return by_word.agg(bit_or(bit).alias("bits"))


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its n-gram hit rate (``score``) for each text.

    Texts that are null, empty or contain no letters get ``und`` with a score of 0, as do all texts
    if no languages were fitted. Ties are broken by language name. Each row is scored independently
    on its full text, without a shuffle. Output columns overwrite existing columns of the same name;
    all others pass through.
    """
    spark = docs.sparkSession
    filters_bc = spark.sparkContext.broadcast(filters)
    prediction = apply_text_udf(
        spark,
        lambda texts: filters_bc.value.predict(texts),
        text,
        "lang_pred string, score double",
        _BATCH_BYTES,
    )
    return with_struct_fields(docs, prediction)
