"""Shuffle join between a language model's vocabulary and the tokens too rare to broadcast.

Both sides are packed into bundles, shuffled and cogrouped by shard. A shard holds words with
adjacent prefixes, which share ancestor classes and are therefore cheap to predict together.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.batches import lengths_to_offsets, iter_with_memory_release
from tallyhouse.llm.bundles import (
    bundle_by_group,
    unpack_numbers,
    pooled,
    unpack_tokens,
)
from tallyhouse.llm.frequent_words import token_hashes
from tallyhouse.llm.maxent import PREFIX_BYTES
from tallyhouse.sources.scratch import materialize

RARE_COLUMNS = "tokens string, hashes binary, histories binary"

_SHARD_TYPES = 2**15
# Shards with more token lookups than this are salted into parts, so that each part fits in a task.
_PART_TOKENS = 2**18
# Longer tokens are compared by digest, which bounds the size in bytes of each shard and part.
_MAX_KEY_BYTES = 128
_BUFFER_BYTES = 2**23
_N_PREFIXES = 256**PREFIX_BYTES


def _keys(tokens: pa.Array) -> pa.Array:
    """Build join keys: short tokens as they are, and long ones as a prefix, a tab and a digest.

    Tokens never contain tabs, so the two forms cannot collide.
    """
    is_long = pc.greater(pc.binary_length(tokens), _MAX_KEY_BYTES)
    oversized = tokens.filter(is_long).to_pylist()
    keys = [
        f"{token[:PREFIX_BYTES]}\t{sha256(token.encode()).hexdigest()}"
        for token in oversized
    ]
    return (
        pc.replace_with_mask(tokens, is_long, pa.array(keys)) if oversized else tokens
    )


@dataclass(frozen=True)
class PrefixIndex:
    unknown: pa.Table
    """Each vocabulary ``prefix`` in order, with the ``unknown_rank`` that ends its rank range."""
    last_rank: int
    shard_types: int

    @cached_property
    def _ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and size (at least 1) of each rank range, indexed by a hash's prefix bits."""
        hashes = token_hashes(self.unknown["prefix"].combine_chunks().view(pa.string()))
        sizes = np.zeros(_N_PREFIXES, np.int64)
        ends = self.unknown["unknown_rank"].to_numpy()
        np.add.at(sizes, hashes % _N_PREFIXES, np.diff(ends, prepend=-1))
        return lengths_to_offsets(sizes), np.maximum(sizes, 1)

    def shards(self, hashes: np.ndarray) -> np.ndarray:
        """Map each word hash, in the vocabulary or not, to a shard in its prefix's rank range."""
        (starts, sizes), hashes = self._ranges, hashes.view(np.int64)
        prefixes = hashes & _N_PREFIXES - 1
        high_bits = hashes // _N_PREFIXES
        ranks = starts[prefixes] + high_bits % sizes[prefixes]
        return ranks // self.shard_types

    def unknown_ranks(self, tokens: pa.ChunkedArray) -> np.ndarray:
        """Look up the out-of-vocabulary rank of each token by its prefix.

        An unseen prefix gets the last rank, and an unseen end-of-text token the one before it.
        """
        prefixes = pc.binary_slice(tokens.cast(pa.binary()), 0, PREFIX_BYTES)
        ranks = self.unknown["unknown_rank"].take(
            pc.index_in(prefixes, self.unknown["prefix"])
        )
        fallback_ranks = pc.if_else(
            pc.equal(tokens, ""), self.last_rank - 1, self.last_rank
        )
        return pc.coalesce(ranks, fallback_ranks).to_numpy()


@dataclass(frozen=True)
class RareTokenMatches:
    """The text key, count (0 if out of vocabulary), rank and history of each rare token."""

    keys: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    histories: np.ndarray


@dataclass(frozen=True)
class ShardedVocabulary:
    bundles: DataFrame
    prefixes: PrefixIndex

    @classmethod
    def of(
        cls, counts: DataFrame, unknown_ranks: DataFrame, n_ranks: int
    ) -> "ShardedVocabulary":
        schema = pa.schema({"prefix": pa.binary(), "unknown_rank": pa.int64()})
        sorted_ranks = unknown_ranks.toArrow().cast(schema).sort_by("unknown_rank")
        prefixes = PrefixIndex(sorted_ranks, n_ranks - 1, _SHARD_TYPES)

        def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_with_memory_release(pooled(batches, _BUFFER_BYTES)):
                tokens = batch["token"].cast(pa.string())
                yield bundle_by_group(
                    "shard",
                    prefixes.shards(token_hashes(tokens)),
                    words=_keys(tokens),
                    counts=batch["count"].to_numpy(),
                    ranks=batch["rank"].to_numpy(),
                )

        bundles = counts.mapInArrow(
            bundle, "shard long, words string, counts binary, ranks binary"
        )
        return cls(materialize(bundles, "shards"), prefixes)

    def join(
        self,
        texts: DataFrame,
        key: str,
        finalize: Callable[[RareTokenMatches], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Join rare tokens to the vocabulary and apply ``finalize`` to the matches of each part.

        ``texts`` needs a ``key`` column of type long and the ``RARE_COLUMNS``. It is read twice,
        so it must be materialized.
        """
        prefixes = self.prefixes

        def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_with_memory_release(pooled(batches, _BUFFER_BYTES)):
                hashes, offsets = unpack_numbers(batch["hashes"], np.uint64)
                yield bundle_by_group(
                    "shard",
                    prefixes.shards(hashes),
                    tokens=_keys(unpack_tokens(batch["tokens"]).cast(pa.string())),
                    keys=batch[key].to_numpy().repeat(np.diff(offsets)),
                    histories=unpack_numbers(batch["histories"], np.uint32)[0].reshape(
                        len(hashes), -1
                    ),
                )

        def look_up_tokens(probe: pa.Table, vocab: pa.Table) -> pa.Table:
            if not len(probe):
                return pa.table({})
            tokens = unpack_tokens(probe["tokens"])
            indices = (
                pc.index_in(tokens, unpack_tokens(vocab["words"]))
                .fill_null(-1)
                .to_numpy()
            )
            counts = np.append(unpack_numbers(vocab["counts"], np.int64)[0], 0)[indices]
            ranks = np.append(unpack_numbers(vocab["ranks"], np.int64)[0], 0)[indices]
            ranks[indices < 0] = prefixes.unknown_ranks(tokens.filter(indices < 0))
            keys, _ = unpack_numbers(probe["keys"], np.int64)
            histories = unpack_numbers(probe["histories"], np.uint32)[0].reshape(
                len(keys), -1
            )
            return pa.table(finalize(RareTokenMatches(keys, counts, ranks, histories)))

        spark = texts.sparkSession
        part_counts = self._parts(texts)
        texts = texts.select(key, "tokens", "hashes", "histories").filter(
            isnotnull("tokens")
        )
        probe = texts.mapInArrow(
            bundle, "shard long, tokens string, keys binary, histories binary"
        )
        salt = pmod(xxhash64(monotonically_increasing_id()), "parts")
        all_salts = explode(sequence(lit(0), col("parts") - 1))
        probe, vocab = (
            df.join(broadcast(spark.createDataFrame(part_counts)), "shard")
            .withColumn("part", salt_expr)
            .groupBy("shard", "part")
            for df, salt_expr in ((probe, salt), (self.bundles, all_salts))
        )
        return probe.cogroup(vocab).applyInArrow(look_up_tokens, schema)

    def _parts(self, texts: DataFrame) -> pa.Table:
        """Compute the number of salted ``parts`` for each ``shard`` that the texts reference."""
        prefixes = self.prefixes

        def count_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_with_memory_release(batches):
                shards = prefixes.shards(unpack_numbers(batch["hashes"], np.uint64)[0])
                yield pa.record_batch(
                    pa.array(shards).value_counts().flatten(), ["shard", "size"]
                )

        sizes = texts.select("hashes").mapInArrow(
            count_by_shard, "shard long, size long"
        )
        parts = sizes.groupBy("shard").agg(
            ceil(F.sum("size") / _PART_TOKENS).alias("parts")
        )
        return parts.toArrow()
