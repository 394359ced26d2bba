"""Tests comparing skew-aware operators with naive reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)
from pyspark.sql.types import LongType, StringType

from tallyhouse.functions.dates import DAY
from tallyhouse.operators import ordered
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import salted_join
from tallyhouse.operators.throttle import find_throttled_timestamps
from tallyhouse.schema import build_schema
from tests.support import assert_same_rows, at, event, create_df, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            "position": position,
            "value": rng.choice([None, rng.randrange(-9, 9)]),
        }
        for position in range(1200)
    ]
    return create_df(
        spark,
        rows,
        build_schema(key=StringType(), position=LongType(), value=LongType()),
    )


def max_partition_fraction(df):
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_window_scans_match_native_window_functions(skewed):
    value = col("value")
    sparse_value = when(col("position").isin(3, 4, 5, 900), col("position"))
    scanned_df = ordered.apply_window_scans(
        skewed,
        ["key"],
        ["position"],
        number=ordered.row_number(),
        so_far=ordered.running_sum(value),
        in_all=ordered.key_total(value),
        before=ordered.lag_value(value),
        after=ordered.lead_value(value),
        known=ordered.last_non_null(sparse_value),
    )
    window = Window.partitionBy("key").orderBy("position")
    expected_df = skewed.withColumns(
        {
            "number": row_number().over(window).cast("long"),
            "so_far": coalesce(F.sum(value).over(window), lit(0)),
            "in_all": F.sum(value).over(Window.partitionBy("key")),
            "before": lag(value).over(window),
            "after": lead(value).over(window),
            "known": last(sparse_value, ignorenulls=True).over(window),
        }
    )
    assert_same_rows(scanned_df.toArrow(), expected_df.toArrow())


def test_window_scan_distributes_single_key_across_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(20_000).withColumn("key", lit("only"))
    scanned_df = ordered.apply_window_scans(
        df, ["key"], ["id"], number=ordered.row_number()
    )
    correctly_numbered_df = scanned_df.filter(col("number") == col("id") + 1)
    assert correctly_numbered_df.count() == 20_000
    assert max_partition_fraction(correctly_numbered_df) < 0.25


def test_window_scan_assigns_at_most_one_block_per_task(spark):
    df = spark.range(20_000).withColumn("key", lit("only"))
    scanned_df = ordered.apply_window_scans(
        df, ["key"], ["id"], number=ordered.row_number()
    )
    assert max_partition_fraction(scanned_df.filter(col("number") > 0)) < 1.5 / 8


def test_window_scan_block_count_scales_with_input_size(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    df = spark.range(8_000_000).filter("id % 400 = 0").withColumn("key", lit("only"))
    scanned_df = ordered.apply_window_scans(
        df, ["key"], ["id"], number=ordered.row_number()
    )
    correctly_numbered_df = scanned_df.filter(col("number") == col("id") / 400 + 1)
    assert correctly_numbered_df.count() == 20_000
    assert max_partition_fraction(correctly_numbered_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_result_and_distributes_hot_key(skewed, how):
    key_counts_df = skewed.groupBy("key").count().filter("count > 6")
    joined_df = salted_join(
        skewed, key_counts_df, ["key"], "count", ["position"], how, rows_per_salt=10
    )
    key_count = count("*").over(Window.partitionBy("key"))
    expected_df = skewed.withColumn("count", when(key_count > 6, key_count))
    expected_df = expected_df if how == "left" else expected_df.dropna(subset="count")
    assert_same_rows(joined_df.toArrow(), expected_df.toArrow())
    assert max_partition_fraction(joined_df) < 0.25


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain, star = range(300), range(1000, 1200)
    edges = [
        *zip(chain, chain[1:]),
        *((1100, n) for n in star),
        (5000, 5000),
        (7, 6),
        (-1, -2),
    ]
    edges_df = create_df(
        spark,
        [{"a": a, "b": b} for a, b in edges],
        build_schema(a=LongType(), b=LongType()),
    )
    nodes_by_component = {}
    for node, component in values(connected_components(edges_df), "node", "component"):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [[-2, -1], list(chain), list(star)]


@pytest.mark.parametrize("fold_limit", [1000, 20])
def test_throttle_matches_reference_for_hot_keys(spark, fold_limit):
    rng = random.Random(2)
    keyed_timestamps = sorted(
        {
            (
                rng.choice(["hot", f"k{rng.randrange(30)}"]),
                at("2026-06-01") + timedelta(hours=hours),
            )
            for hours in rng.choices(range(110), k=400)
        }
    )
    accepted = []
    for key, ts in keyed_timestamps:
        if not accepted or accepted[-1][0] != key or ts > accepted[-1][1] + DAY:
            accepted.append((key, ts))
    events_df = create_df(spark, [event(key, ts) for key, ts in keyed_timestamps])
    throttled_df = find_throttled_timestamps(
        events_df, "event_id", "loaded_at", DAY, fold_limit
    )
    assert values(throttled_df, "event_id", "loaded_at") == sorted(
        set(keyed_timestamps) - set(accepted)
    )
