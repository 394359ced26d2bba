"""Trains a hashed maximum-entropy language model on a corpus, and scores texts with it.

Each text is tokenized into ASCII-lowercased words followed by an end token. The model (see
``maxent``) predicts each token from the full tokens preceding it. Every distinct training token is a
separate outcome, and each prefix reserves one entry for unknown words. The weights are broadcast,
while the vocabulary remains a distributed table.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    substring,
    xxhash64,
)

from tallyhouse.frames import estimate_input_bytes
from tallyhouse.llm.batches import (
    slice_by_bytes,
    lengths_to_offsets,
    iter_with_memory_release,
    splitmix64,
)
from tallyhouse.llm.bundles import (
    bundle_by_group,
    unpack_numbers,
    pack_numbers,
    pooled,
    pack_tokens,
    unpack_tokens,
)
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.frequent_words import (
    FrequentWords,
    token_hashes,
    tokenize_with_separators,
)
from tallyhouse.llm.maxent import (
    MAX_LOGIT,
    PREFIX_BYTES,
    WordClassTree,
    FeatureConfig,
    MaxEnt,
    expected_counts,
)
from tallyhouse.llm.rare_words import RARE_COLUMNS, RareTokenMatches, ShardedVocabulary
from tallyhouse.llm.workers import freeze_imports, apply_text_udf, ship_library
from tallyhouse.session import default_settings
from tallyhouse.sources.scratch import materialize, scratch_path, scratch_scope

_BATCH_BYTES = 2**21
_COUNT_BATCH_BYTES = 2**24
_BUFFER_BYTES = 2**22
# Partial counts are merged in groups: target input bytes per group, and minimum groups per
# shuffle partition.
_GROUP_BYTES = 2**23
_GROUPS_PER_PARTITION = 4
# Number of consecutive texts per group when aggregating rare-token scores.
_TEXTS_PER_GROUP = 2**14
# Maximum size of a broadcast token. Longer tokens are joined, like rare ones.
_SHORT_TOKEN_BYTES = 64
# Tokens with the same prefix and count are salted into buckets of about this size for ranking.
# This avoids skew, since most of the vocabulary has a count of 1.
_NUMBERING_TOKENS = 2**14
# The gradient is split into slices, each summed by tree aggregation with this fan-in.
_GRADIENT_SLICES = 256
_FAN_IN = 256
# Each task emits counts for all weights. Sizing tasks by tokens per weight keeps that output
# proportional to the corpus size.
_TOKENS_PER_WEIGHT = 0.5
# Without this, shuffle files from every step stay on disk until the driver runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Use a shuffled hash join to avoid sorting tokens when all partitions of one side fit this limit.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
# Packed numbers and rare tokens have high cardinality, so Parquet dictionary encoding is wasted work.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# Pseudocount added for every weight, which keeps the weights of rare features near zero.
_DAMPING = 10
_STEP_SIZE = 1.5


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    """Each training ``token`` with its ``count`` and ``rank``. The end token is the empty string."""
    unknown: DataFrame
    """The ``unknown_rank`` assigned to out-of-vocabulary words for each known ``prefix``."""
    n_tokens: int
    n_types: int
    maxent: MaxEnt
    vocabulary: ShardedVocabulary
    """``counts`` and ``unknown``, sharded for the rare-token join."""


def _token_prefix() -> Column:
    return substring(col("token").cast("binary"), 1, PREFIX_BYTES)


def _rank_tokens(counts_df: DataFrame) -> tuple[DataFrame, DataFrame, WordClassTree]:
    """Assign zero-based ranks to tokens and unknown words, by prefix and then descending count."""
    run_keys = ["prefix", "count"]
    counts_df = counts_df.withColumn("prefix", _token_prefix())
    runs = counts_df.groupBy(*run_keys).agg(count("*").alias("types")).toArrow()
    prefixes = runs["prefix"].unique()
    zeros = np.zeros(len(prefixes), np.int64)
    runs = pa.concat_tables(
        [runs, pa.table([prefixes, zeros, zeros + 1], schema=runs.schema)]
    )
    runs = runs.sort_by([("prefix", "ascending"), ("count", "descending")])
    run_lengths = runs["types"].to_numpy()
    # Words with an unknown prefix rank last, as does the end token if the corpus is empty.
    n_unseen = 1 if len(runs) else 2
    tree = WordClassTree(
        np.append(runs["count"].to_numpy(), 0), np.append(run_lengths, n_unseen)
    )

    runs = runs.append_column("first", pa.array(lengths_to_offsets(run_lengths)[:-1]))
    runs = counts_df.sparkSession.createDataFrame(runs)
    unknown_df = runs.filter(col("count") == 0).select(
        "prefix", col("first").alias("unknown_rank")
    )
    counts_df = counts_df.join(broadcast(runs), run_keys)
    salt = pmod(xxhash64("token"), F.ceil(col("types") / _NUMBERING_TOKENS))
    counts_df = counts_df.select("token", "count", "first", salt.alias("part"))
    buckets_df = counts_df.groupBy("first", "part").agg(count("*").alias("types"))
    offset = F.sum("types").over(Window.partitionBy("first").orderBy("part")) - col(
        "types"
    )
    counts_df = counts_df.join(
        buckets_df.select("first", "part", offset.alias("before")), ["first", "part"]
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("first", "part").orderBy("token")) - 1
    )
    rank = col("first") + col("before") + rank_in_bucket
    return counts_df.select("token", "count", rank.alias("rank")), unknown_df, tree


def _select_frequent_words(counts_df: DataFrame, limit: int) -> FrequentWords:
    """Select short tokens using the lowest count threshold that keeps at most ``limit`` of them."""
    counts_df = counts_df.filter(octet_length("token") <= _SHORT_TOKEN_BYTES)
    histogram = (
        counts_df.groupBy("count").agg(count("*").alias("types")).orderBy(desc("count"))
    )
    histogram = histogram.limit(limit).toArrow()
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["types"].to_numpy()) <= limit
    ]
    is_frequent = col("count") >= int(top_counts[-1]) if len(top_counts) else lit(False)
    return FrequentWords.of(counts_df.filter(is_frequent).toArrow())


def _encode_texts(
    texts: pa.Array, frequent: FrequentWords, design: FeatureConfig
) -> pa.RecordBatch:
    """Encode each text as indices into ``frequent`` (``places``) and rare tokens (``RARE_COLUMNS``).

    Rare tokens are stored with their histories so they can be scored on any partition after a join.
    """
    segments, offsets = tokenize_with_separators(texts)
    token_ids, rare_tokens, rare_hashes = frequent.find(segments)
    positions = np.flatnonzero(token_ids < 0)
    rare_offsets = positions.searchsorted(offsets)
    histories = design.histories(
        _merge_token_hashes(token_ids, frequent, rare_hashes), offsets, positions
    )
    columns = {
        "places": pack_numbers(token_ids, offsets),
        "tokens": pack_tokens(rare_tokens, rare_offsets),
        "hashes": pack_numbers(rare_hashes, rare_offsets),
        "histories": pack_numbers(histories, rare_offsets),
    }
    return pa.record_batch(columns)


def _merge_token_hashes(
    token_ids: np.ndarray, frequent: FrequentWords, rare_hashes: np.ndarray
) -> np.ndarray:
    hashes = frequent.column("hash")
    hashes = (
        hashes.take(token_ids, mode="clip")
        if len(hashes)
        else np.empty(len(token_ids), np.uint64)
    )
    hashes[token_ids < 0] = rare_hashes
    return hashes


def _unpack_frequent_tokens(
    encoded: pa.RecordBatch, frequent: FrequentWords, design: FeatureConfig
) -> tuple:
    """Return the ids, histories and offsets of the frequent tokens in an ``_encode_texts`` batch."""
    token_ids, offsets = unpack_numbers(encoded["places"], np.int32)
    rare_hashes, _ = unpack_numbers(encoded["hashes"], np.uint64)
    hashes = _merge_token_hashes(token_ids, frequent, rare_hashes)
    positions = np.flatnonzero(token_ids >= 0)
    return (
        token_ids[positions],
        design.histories(hashes, offsets, positions),
        positions.searchsorted(offsets),
    )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    design: FeatureConfig = FeatureConfig(),
    steps: int = 6,
    frequent_tokens: int = 2**18,
) -> LanguageModel:
    """Count all tokens, then train for one epoch of ``steps`` gradient updates.

    Texts are assigned to steps by hash. In each step, tasks compute the observed and expected
    feature counts under the current weights, Spark sums them, and each weight is updated by its
    gradient divided by its curvature. Up to rounding, the result is independent of the partitioning
    and of ``frequent_tokens``, the number of tokens that are broadcast instead of joined.

    ``docs`` is read twice: once to count tokens and once to encode them for training.

    Null texts are treated as empty and contribute one end token. Texts are not deduplicated. With
    an empty corpus, every token is unknown, and a word is as likely as the end token.
    """
    ship_library(docs.sparkSession)
    texts_df = docs.select(text_or_empty(text).alias("text"))
    with default_settings(
        docs.sparkSession,
        _SHUFFLE_CLEANUP_CONF | _HASH_JOIN_CONF | _NO_DICTIONARY_OPTIONS,
    ):
        return _fit_context_weights(
            _fit_unigram_model(texts_df, design), texts_df, steps, frequent_tokens
        )


def _fit_unigram_model(texts_df: DataFrame, design: FeatureConfig) -> LanguageModel:
    counts_df, unknown_df, tree = _rank_tokens(
        materialize(_count_tokens(texts_df), "counts")
    )
    counts_df = materialize(counts_df, "vocabulary")
    n_tokens = int(tree.counts @ tree.types)
    n_types = int(tree.types[tree.counts > 0].sum())

    maxent = MaxEnt(design, tree, design.zeros(n_tokens))
    vocabulary = ShardedVocabulary.of(counts_df, unknown_df, int(tree.types.sum()))
    return LanguageModel(counts_df, unknown_df, n_tokens, n_types, maxent, vocabulary)


def _fit_context_weights(
    model: LanguageModel, texts_df: DataFrame, steps: int, frequent_tokens: int
) -> LanguageModel:
    spark = texts_df.sparkSession
    maxent = model.maxent
    design = model.maxent.design
    frequent = _select_frequent_words(model.counts, frequent_tokens)
    frequent_bc = spark.sparkContext.broadcast(frequent)
    n_frequent = frequent.column("count").sum()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            offset = 0
            for chunk in slice_by_bytes(batch["text"], _BATCH_BYTES):
                encoded = _encode_texts(chunk, frequent_bc.value, design)
                yield encoded.append_column(
                    "step", batch["step"].slice(offset, len(chunk))
                )
                offset += len(chunk)

    def bundle_by_step(matches: RareTokenMatches) -> pa.RecordBatch:
        return bundle_by_group(
            "step", matches.keys, ranks=matches.ranks, histories=matches.histories
        )

    # Rare tokens are about twice as deep in the class tree, so they cost twice as much to process.
    tokens_per_task = steps * _TOKENS_PER_WEIGHT * len(maxent.weights)
    task_counts = [
        max(1, ceil(n / tokens_per_task))
        for n in (n_frequent, 2 * (model.n_tokens - n_frequent))
    ]
    texts_df = texts_df.withColumn("step", pmod(xxhash64("text"), lit(steps)))
    encoded_df = texts_df.mapInArrow(
        encode_partition, f"places binary, {RARE_COLUMNS}, step long"
    )
    max_weight = MAX_LOGIT / design.n_features
    with scratch_scope(spark):
        encoded_df = _materialize_by_step(encoded_df, "coded")
        schema = "step long, ranks binary, histories binary"
        rare_df = _materialize_by_step(
            model.vocabulary.join(encoded_df, "step", bundle_by_step, schema), "rare"
        )
        encoded_df = encoded_df.drop("tokens", "histories")
        for step in iter_with_memory_release(range(steps)):
            step_dfs = (
                df.filter(col("step") == step).drop("step")
                for df in (encoded_df, rare_df)
            )
            weights = maxent.weights.reshape(_GRADIENT_SLICES, -1)
            for slice_id, observed, expected in _compute_feature_counts(
                *step_dfs, frequent_bc, maxent, task_counts
            ):
                # All features are updated at once, so scale the step down by the number of features.
                curvature = design.n_features * (observed + expected + _DAMPING) / 2
                weights[slice_id] += _STEP_SIZE * (observed - expected) / curvature
            maxent = replace(
                maxent,
                weights=weights.clip(-max_weight, max_weight, out=weights).ravel(),
            )
    frequent_bc.destroy()
    return replace(model, maxent=maxent)


def _materialize_by_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` partitioned by ``step``, so each step reads only its own partition."""
    path = scratch_path(df.sparkSession, label)
    df.write.partitionBy("step").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    """Return each ``token`` with its ``count``. Partial counts are bundled by hash for the shuffle."""
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(
        _GROUPS_PER_PARTITION * n_partitions,
        estimate_input_bytes(texts_df) // _GROUP_BYTES,
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for batch in iter_with_memory_release(batches):
            for texts in slice_by_bytes(batch["text"], _COUNT_BATCH_BYTES):
                tokenized = (
                    tokenize_with_separators(chunk)[0]
                    for chunk in slice_by_bytes(texts, _BATCH_BYTES)
                )
                tokens = [
                    chunk.take(np.arange(0, len(chunk), 2)).cast(pa.string())
                    for chunk in tokenized
                ]
                table = pa.table({"token": pa.chunked_array(tokens)})
                table = table.group_by("token", use_threads=False).aggregate(
                    [([], "count_all")]
                )
                tokens = table["token"].combine_chunks()
                counts = table["count_all"].to_numpy()
                groups = splitmix64(token_hashes(tokens)) % n_groups
                yield bundle_by_group("group", groups, tokens=tokens, counts=counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.table(
            {"token": pa.array([], pa.string()), "count": pa.array([], pa.int64())}
        )
        for batch in pooled(batches, _BUFFER_BYTES):
            columns = [
                unpack_tokens(batch["tokens"]),
                unpack_numbers(batch["counts"], np.int64)[0],
            ]
            combined = pa.concat_tables(
                [totals, pa.table(columns, schema=totals.schema)]
            )
            totals = combined.group_by("token", use_threads=False).aggregate(
                [("count", "sum")]
            )
            totals = totals.rename_columns({"count_sum": "count"})
        yield from totals.to_batches()

    partial_counts_df = texts_df.mapInArrow(
        count_partition, "group long, tokens string, counts binary"
    )
    return partial_counts_df.groupBy("group").applyInArrow(
        merge_counts, "token string, count long"
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    """Compress counts as float32 with zstd, splitting them into byte planes to group similar bytes."""
    planes = counts.astype(np.float32).view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True)


def _decompress_counts(data: bytes, width: int) -> np.ndarray:
    """Decompress a slice's counts: one for each of ``width`` weights, then one per weight pair."""
    planes = pa.decompress(data, 4 * (width + width // 2), "zstd")
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
        .view(np.float32)
        .ravel()
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about ``_BATCH_BYTES`` of the packed ``column`` each."""
    for batch in iter_with_memory_release(batches):
        _, offsets = unpack_numbers(batch[column], np.uint8)
        starts = np.flatnonzero(np.diff(offsets[:-1] // _BATCH_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def _compute_feature_counts(
    encoded_df: DataFrame,
    rare_df: DataFrame,
    frequent_bc: Broadcast,
    maxent: MaxEnt,
    task_counts: list[int],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each weight slice's index with its observed and expected counts over all texts."""
    frequent_model = maxent.only_for(frequent_bc.value.column("rank"))
    models_bc = encoded_df.sparkSession.sparkContext.broadcast(
        {"frequent": frequent_model, "rare": maxent}
    )
    width = len(maxent.weights) // _GRADIENT_SLICES

    def read_frequent(
        design: FeatureConfig, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        for batch in _slice_batches(batches, "places"):
            token_ids, histories, _ = _unpack_frequent_tokens(
                batch, frequent_bc.value, design
            )
            yield frequent_bc.value.column("rank").take(token_ids), histories

    def read_rare(
        design: FeatureConfig, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        for batch in _slice_batches(pooled(batches, _BUFFER_BYTES), "ranks"):
            ranks, _ = unpack_numbers(batch["ranks"], np.int64)
            histories, _ = unpack_numbers(batch["histories"], np.uint32)
            yield ranks, histories.reshape(-1, design.n_features)

    def count_features(
        df: DataFrame, model_key: str, reader: Callable, n_tasks: int
    ) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_imports()
            model = models_bc.value[model_key]
            chunks = reader(model.design, batches)
            tables = (
                np.split(table, _GRADIENT_SLICES)
                for table in model.choice_counts(chunks)
            )
            for slice_id, slice_counts in enumerate(map(np.concatenate, zip(*tables))):
                if slice_counts.any():
                    yield pa.record_batch(
                        {
                            "slice": [slice_id],
                            "counts": [_compress_counts(slice_counts)],
                        }
                    )

        return df.coalesce(n_tasks).mapInArrow(
            count_partition, "slice long, counts binary"
        )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blobs = (blob for batch in batches for blob in batch["counts"].to_pylist())
        row = [
            *key,
            _compress_counts(
                sum(_decompress_counts(blob, width).astype(float) for blob in blobs)
            ),
        ]
        yield pa.record_batch([[value] for value in row], ["slice", "node", "counts"])

    counts_df = count_features(encoded_df, "frequent", read_frequent, task_counts[0])
    counts_df = counts_df.union(
        count_features(rare_df, "rare", read_rare, task_counts[1])
    )
    counts_df = counts_df.withColumn("node", spark_partition_id())
    n_nodes = sum(task_counts)
    while n_nodes > 1:
        n_nodes = ceil(n_nodes / _FAN_IN)
        by_node = counts_df.withColumn("node", col("node") % n_nodes).groupBy(
            "slice", "node"
        )
        counts_df = by_node.applyInArrow(
            merge_counts, "slice long, node int, counts binary"
        )
    slices = counts_df.select("slice", "counts").collect()
    models_bc.destroy()
    for slice_id, counts in slices:
        observed, pair_deltas = np.split(_decompress_counts(counts, width), [width])
        yield slice_id, observed, expected_counts(observed, pair_deltas)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    doc_id: str = "doc_id",
    text: str = "text",
    frequent_tokens: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per row.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the
    same under a unigram model with add-one smoothing. Counts for up to ``frequent_tokens`` common
    tokens are broadcast, which removes the hot keys from the join used to look up the rest. This
    limit does not affect the result.

    Null texts are treated as empty and consist of one end token. Rows with duplicate or null ids
    are scored like any others. Only the id and text columns are read.
    """
    sc = docs.sparkSession.sparkContext
    frequent = _select_frequent_words(model.counts, frequent_tokens)
    frequent_model = model.maxent.only_for(frequent.column("rank"))
    models_bc = sc.broadcast({"frequent": frequent_model, "rare": model.maxent})
    frequent_bc = sc.broadcast(frequent)

    def score_rare(matches: RareTokenMatches) -> pa.RecordBatch:
        scores = models_bc.value["rare"].log10_probabilities(
            matches.ranks, matches.histories
        )
        groups = matches.keys // _TEXTS_PER_GROUP
        return bundle_by_group(
            "group", groups, rows=matches.keys, counts=matches.counts, scores=scores
        )

    partial_df = docs.select(
        monotonically_increasing_id().alias("row"),
        col(doc_id).alias("doc_id"),
        _partial_scores(docs, text, models_bc, frequent_bc).alias("partial"),
    )
    with default_settings(docs.sparkSession, _NO_DICTIONARY_OPTIONS):
        partial_df = materialize(
            partial_df.select("row", "doc_id", "partial.*"), "scores"
        )
    schema = "group long, rows binary, counts binary, scores binary"
    rare_scores = model.vocabulary.join(partial_df, "row", score_rare, schema).groupBy(
        "group"
    )
    sums_schema = "row long, n_rare long, rare_logs double, rare_score double"
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rare_scores = materialize(
            rare_scores.applyInArrow(_sum_rare_scores, sums_schema), "rare-scores"
        )

    log_counts = col("frequent_logs") + coalesce("rare_logs", lit(0))
    smoothed_total = lit(model.n_tokens + model.n_types + 1)
    score = col("frequent_score") + coalesce("rare_score", lit(0))
    return partial_df.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log10(smoothed_total)).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _sum_rare_scores(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate rare-token counts and scores per text for one group of consecutive texts."""
    first_row_id = key[0].as_py() * _TEXTS_PER_GROUP
    sums = np.zeros((4, _TEXTS_PER_GROUP))
    for batch in batches:
        row_ids, counts = (
            unpack_numbers(batch[name], np.int64)[0] for name in ("rows", "counts")
        )
        terms = (
            None,
            counts > 0,
            np.log10(counts + 1),
            unpack_numbers(batch["scores"], np.float64)[0],
        )
        sums += [
            np.bincount(row_ids - first_row_id, term, _TEXTS_PER_GROUP)
            for term in terms
        ]
    positions = np.flatnonzero(sums[0])
    _, n_known, log_counts, scores = sums[:, positions]
    columns = [first_row_id + positions, n_known.astype(np.int64), log_counts, scores]
    yield pa.record_batch(columns, ["row", "n_rare", "rare_logs", "rare_score"])


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def _partial_scores(
    docs: DataFrame, text: str, models_bc: Broadcast, frequent_bc: Broadcast
) -> Column:
    """Return a struct of each text's frequent-token scores and the rare tokens that need a join."""

    def score_frequent(texts: pa.Array) -> pa.Array:
        freeze_imports()
        model = models_bc.value["frequent"]
        frequent = frequent_bc.value
        encoded = _encode_texts(texts, frequent, model.design)
        token_ids, histories, offsets = _unpack_frequent_tokens(
            encoded, frequent, model.design
        )
        log_probs = model.log10_probabilities(
            frequent.column("rank").take(token_ids), histories
        )
        log_counts = np.log10(frequent.column("count").take(token_ids) + 1)
        fields = {
            "n_tokens": np.diff(unpack_numbers(encoded["places"], np.int32)[1]),
            "n_frequent": np.diff(offsets),
            "frequent_logs": _segment_sums(log_counts, offsets),
            "frequent_score": _segment_sums(log_probs, offsets),
            **{name: encoded[name] for name in ("tokens", "hashes", "histories")},
        }
        return pa.record_batch(fields).to_struct_array()

    sums_schema = (
        "n_tokens long, n_frequent long, frequent_logs double, frequent_score double"
    )
    return apply_text_udf(
        docs.sparkSession,
        score_frequent,
        text,
        f"{sums_schema}, {RARE_COLUMNS}",
        _BATCH_BYTES,
    )
