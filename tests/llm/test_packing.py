import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.packing import optimal_boundaries, pack_sequences
from tests.support import collect_dicts, values


def lengths(spark, token_counts, ids=None):
    columns = {"doc_id": ids or range(len(token_counts)), "n_tokens": token_counts}
    return spark.createDataFrame(
        pa.table({k: pa.array(v, pa.int64()) for k, v in columns.items()})
    )


def count_padded_tokens(histogram, boundaries):
    return sum(
        n_rows * min(b for b in boundaries if b >= length)
        for length, n_rows in histogram.items()
    )


def assert_well_packed(rows, batch_tokens, buckets):
    boundaries = optimal_boundaries(Counter(row["n_tokens"] for row in rows), buckets)
    batches = defaultdict(list)
    for row in rows:
        assert row["padded_length"] == min(
            b for b in boundaries if b >= row["n_tokens"]
        )
        assert row["padded_length"] == boundaries[row["bucket"]]
        batches[row["batch_id"], row["padded_length"]].append(row["slot"])
    assert [batch_id for batch_id, _ in sorted(batches)] == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= batch_tokens
        )
        assert (batch_id + 1, length) not in batches or len(
            slots
        ) == batch_tokens // length


@pytest.mark.parametrize("buckets", [1, 2, 3, 5, 20])
def test_optimal_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    for _ in range(30):
        histogram = {n: rng.choice([1, 1, 2, 50]) for n in rng.sample(range(1, 40), 11)}
        *shorter_lengths, max_length = sorted(histogram)
        candidates = combinations(
            shorter_lengths, min(buckets - 1, len(shorter_lengths))
        )
        min_padded_tokens = min(
            count_padded_tokens(histogram, [*candidate, max_length])
            for candidate in candidates
        )
        boundaries = optimal_boundaries(histogram, buckets)
        assert (
            len(boundaries) <= buckets
            and count_padded_tokens(histogram, boundaries) == min_padded_tokens
        )


def test_packs_each_token_exactly_once_regardless_of_partitioning(
    spark, as_on_a_cluster
):
    token_counts = (
        [7] * 2000 + random.Random(0).choices(range(1, 200), k=1000) + [64, 65, 20_000]
    )
    docs = lengths(spark, token_counts)
    single_partition_rows, multi_partition_rows = (
        collect_dicts(
            pack_sequences(docs.repartition(n), 64, 500, 4).orderBy("doc_id", "part")
        )
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert_well_packed(single_partition_rows, 500, 4)
    assert [
        (row["doc_id"], row["token_start"], row["n_tokens"])
        for row in single_partition_rows
    ] == [
        (doc_id, start, min(64, count - start))
        for doc_id, count in enumerate(token_counts)
        for start in range(0, count, 64)
    ]


def test_handles_empty_documents_duplicate_rows_column_collisions_and_empty_input(
    spark,
):
    docs = lengths(spark, [0, None, -1, 3, 3, 3], ids=[1, 2, 3, 4, 4, None])
    packed_df = pack_sequences(
        docs.withColumns({name: lit("x") for name in ("part", "bucket", "total")})
    )
    assert values(packed_df, "n_tokens", "batch_id", "slot") == [
        *[(0, None, None)] * 3,
        *[(3, 0, slot) for slot in range(3)],
    ]
    assert pack_sequences(lengths(spark, [])).collect() == []
    with pytest.raises(ValueError, match="room"):
        pack_sequences(docs, max_length=100, batch_tokens=99)


def test_query_packs_all_sample_tokens_with_low_padding_overhead(spark, sample_dir):
    rows = collect_dicts(queries.packed_batches(spark, sample_dir))
    assert_well_packed(rows, 65_536, 16)
    total_tokens = sum(row["n_tokens"] for row in rows)
    assert total_tokens == sum(
        values(queries.token_counts(spark, sample_dir), "n_tokens")
    )
    assert total_tokens > 0.9 * sum(row["padded_length"] for row in rows)
