"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

No step materializes one row per pair:

1. Exact duplicates are reduced to one representative with a duplicate count.
2. Representatives are shuffled on their band hashes. A bucket's smallest id is its leader.
3. Buckets with the same leader form a group, so a text is shuffled once per leader, not once per
   band. Two texts that share several leaders are compared only under the smallest.
4. In a large group, the texts within half the maximum distance of its consensus n-grams form a
   clique. Jaccard distance is a metric, so they can all be linked without pairwise comparison, and
   large sets of near-duplicates take linear time.
5. Groups are partitioned into blocks of bounded size. Each pair of blocks forms a tile, unless both
   belong to the same clique.
6. A tile verifies its candidates on their full n-gram sets (see ``tiles``). For each text, it emits
   a link count and one representative link. The clusters are the connected components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.columns import text_or_empty, unique_column_name
from tallyhouse.llm.minhash import Banding, hash_word_ngrams
from tallyhouse.llm.tiles import (
    CLIQUE_SCHEMA,
    LINK_SCHEMA,
    find_clique_members,
    verified_links,
)
from tallyhouse.llm.workers import apply_text_udf
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.scratch import materialize

# Approximate number of texts sampled from a large group to determine its consensus n-grams.
_CONSENSUS_SAMPLE_SIZE = 31


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and performance settings for the similarity join."""

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    """Probability that banding finds a pair exactly at the threshold. Rises steeply above it."""
    max_hashes: int = 200
    block_texts: int = 1024
    block_bytes: int = 2**22
    """Approximate text and byte limits per block, which bound a tile's memory use and runtime."""


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each integer ``doc_id`` with its cluster (``class_id``) and match count (``n_links``).

    A cluster is a connected component of linked documents, identified by its smallest id. Documents
    are linked if their similarity is at least the threshold, including exact duplicates. Words are
    split on ASCII whitespace and compared exactly. A text shorter than n words is a single n-gram.

    Null, empty and blank texts have no links. Rows with a null id are ignored. Rows sharing an id
    count as one document, using the text with the smallest digest. No other columns are read.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    texts = texts.filter(col("doc_id").isNotNull())
    signatures = materialize(_compute_signatures(texts, config), "signatures")
    representatives = signatures.filter(size("bands") > 0).groupBy("digest")
    representatives = representatives.agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    representatives = materialize(representatives, "originals")

    candidates = texts.join(_find_candidates(signatures, representatives), "doc_id")
    candidates = materialize(
        _deduplicate_by_id(candidates, "doc_id", "text"), "candidates"
    )
    links = materialize(_find_links(candidates, config), "links")
    clusters = materialize(_classes(links, representatives), "classes")

    clustered_docs = salted_join(
        signatures, clusters, ["digest"], "copies", ["doc_id"], "left"
    )
    return clustered_docs.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from ``cluster_near_duplicates``.

    Texts without words are all kept. Rows with a null id are dropped, as they belong to no cluster.
    Ties between rows with the same id and text are broken by the other columns, cast to a string
    and sorted in ascending order.
    """
    clusters = cluster_near_duplicates(docs, config, id_col, text_col)
    duplicates = clusters.filter(col("doc_id") != col("class_id"))
    retained_docs = docs.filter(col(id_col).isNotNull())
    retained_docs = retained_docs.join(
        duplicates.select(col("doc_id").alias(id_col)), id_col, "left_anti"
    )
    columns = {name: col("`" + name.replace("`", "``") + "`") for name in docs.columns}
    tiebreaker = struct(*[columns[name] for name in docs.drop(text_col).columns]).cast(
        "string"
    )
    return _deduplicate_by_id(retained_docs, id_col, text_col, tiebreaker).select(
        *columns.values()
    )


def _digest(text_col: str) -> Column:
    return substring(unhex(sha2(text_or_empty(text_col), 256)), 1, 16)


def _deduplicate_by_id(
    df: DataFrame, id_col: str, text_col: str, *tiebreakers: Column
) -> DataFrame:
    row_num_col = unique_column_name(df, "number")
    row_num = row_number().over(
        Window.partitionBy(id_col).orderBy(_digest(text_col), *tiebreakers)
    )
    return (
        df.withColumn(row_num_col, row_num)
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = Banding.for_recall(config.threshold, config.recall, config.max_hashes)

    def hash_bands(batch: pa.Array) -> pa.Array:
        ngrams, offsets = hash_word_ngrams(batch, config.words)
        lengths = (np.diff(offsets) > 0) * banding.bands
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), banding.hashes(ngrams, offsets).ravel()
        )

    signatures = texts.select(
        "doc_id",
        struct(
            _digest("text").alias("digest"),
            octet_length("text").alias("bytes"),
            apply_text_udf(
                texts.sparkSession, hash_bands, "text", "array<long>", 2**19
            ).alias("bands"),
        ).alias("signature"),
    )
    return (
        signatures.groupBy("doc_id")
        .agg(F.min("signature").alias("s"))
        .select("doc_id", "s.*")
    )


def _find_candidates(signatures: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return representatives in shared buckets, with each bucket's ``band`` and ``leader``."""
    unique_docs = signatures.join(
        representatives.select(col("original").alias("doc_id"), "copies"), "doc_id"
    )
    entries = unique_docs.select("doc_id", posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter(col("size") > 1), "buckets")
    doc_buckets = salted_join(
        entries, shared_buckets, ["bucket"], "size", ["doc_id"]
    ).groupBy("doc_id")
    doc_buckets = doc_buckets.agg(
        collect_list(struct("band", "leader")).alias("buckets")
    )
    return unique_docs.select("doc_id", "bytes", "copies").join(doc_buckets, "doc_id")


def _find_links(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return partial ``n_links`` counts per ``original``, each with a ``root`` in its cluster."""
    assignments = _assign_blocks(
        candidates.withColumn("clique", lit(None).cast("long")), config
    )
    cliques = materialize(_find_cliques(assignments, config), "cliques")
    if cliques.isEmpty():
        return _verify_tile_links(assignments, config)

    clique_stats = cliques.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("size")
    )
    clique_links = salted_join(
        cliques, clique_stats, ["clique"], "size", ["doc_id"]
    ).select(
        col("doc_id").alias("original"),
        "root",
        (col("size") - col("copies")).alias("n_links"),
    )
    assignments = _assign_blocks(
        candidates.join(cliques.drop("copies"), "doc_id", "left"), config
    )
    return clique_links.unionByName(_verify_tile_links(assignments, config))


def _assign_blocks(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per candidate and ``leader``, with block counts for multi-block groups.

    A group's largest clique is its ``core``, which spans ``core_blocks`` blocks. The block count
    for the remaining texts is ``blocks``.
    """
    members = candidates.withColumn("leader", explode(array_distinct("buckets.leader")))
    effective_bytes = greatest("bytes", lit(config.block_bytes // config.block_texts))
    subgroups = members.groupBy("leader", "clique").agg(
        count("*").alias("size"), F.sum(effective_bytes).alias("room")
    )
    groups = subgroups.groupBy("leader").agg(
        F.sum("size").alias("size"),
        F.sum("room").alias("room"),
        F.max(when(col("clique").isNotNull(), struct("room", "clique"))).alias("core"),
    )
    core_bytes = coalesce("core.room", lit(0))
    large_groups = groups.filter(col("room") > config.block_bytes).select(
        "leader",
        "size",
        col("core.clique").alias("core"),
        ceil(core_bytes / config.block_bytes).alias("core_blocks"),
        ceil((col("room") - core_bytes) / config.block_bytes).alias("blocks"),
    )
    large_groups = materialize(large_groups, "groups")
    return salted_join(members, large_groups, ["leader"], "size", ["doc_id"], "left")


def _find_cliques(assignments: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the texts that belong to the ``clique`` of their largest group.

    Each group's consensus sample is replicated to all of its blocks.
    """
    by_size = Window.partitionBy("doc_id").orderBy(desc("size"), "leader")
    primary_groups = assignments.dropna(subset="size").withColumn(
        "choice", row_number().over(by_size)
    )
    primary_groups = primary_groups.filter(col("choice") == 1)
    id_hash = xxhash64("doc_id")
    n_blocks = col("blocks")
    is_sampled = (
        pmod(id_hash, greatest(n_blocks, ceil(col("size") / _CONSENSUS_SAMPLE_SIZE)))
        == 0
    )
    primary_block = pmod(id_hash, n_blocks)
    target_blocks = when(is_sampled, sequence(lit(0), n_blocks - 1)).otherwise(
        array(primary_block)
    )
    block_members = primary_groups.withColumn("block", explode(target_blocks)).select(
        "leader",
        "block",
        "doc_id",
        "text",
        "copies",
        is_sampled.alias("is_voter"),
        (col("block") == primary_block).alias("is_home"),
    )
    return block_members.groupBy("leader", "block").applyInArrow(
        lambda block: find_clique_members(block, config.words, config.threshold),
        CLIQUE_SCHEMA,
    )


def _verify_tile_links(assignments: DataFrame, config: SimilarityConfig) -> DataFrame:
    assignments = assignments.fillna({"blocks": 1, "core_blocks": 0})
    id_hash = xxhash64("doc_id")
    n_blocks = col("blocks")
    in_core = col("clique") == col("core")
    # Core blocks are numbered last and are paired only with non-core blocks.
    block = when(in_core, n_blocks + pmod(id_hash, "core_blocks")).otherwise(
        pmod(id_hash, n_blocks)
    )
    n_tiles = when(in_core, n_blocks).otherwise(n_blocks + col("core_blocks"))
    tiles = assignments.filter(n_tiles > 0).withColumn(
        "other", explode(sequence(lit(0), n_tiles - 1))
    )
    tiles = tiles.select(
        "leader",
        least(block, "other").alias("low"),
        greatest(block, "other").alias("high"),
        block.alias("block"),
        *["doc_id", "text", "copies", "buckets", "clique"],
    )
    return tiles.groupBy("leader", "low", "high").applyInArrow(
        lambda tile: verified_links(tile, config.words, config.threshold), LINK_SCHEMA
    )


def _classes(links: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return ``class_id`` and ``n_links`` for each ``digest`` whose documents have any links."""
    labels = connected_components(links.select("original", "root").toDF("a", "b"))
    cluster_ids = labels.groupBy("component").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    node_clusters = salted_join(
        labels, materialize(cluster_ids, "names"), ["component"], "size", ["node"]
    )
    degrees = links.groupBy("original").agg(F.sum("n_links").alias("degree"))
    joined = representatives.join(degrees, "original", "left")
    joined = joined.join(
        node_clusters.withColumnRenamed("node", "original"), "original", "left"
    )
    return joined.select(
        "digest",
        "copies",
        coalesce("name", "original").alias("class_id"),
        (col("copies") - 1 + coalesce("degree", lit(0))).alias("n_links"),
    ).filter(col("n_links") > 0)
