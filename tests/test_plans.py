"""Tests for the scans and shuffles in physical plans, which determine how jobs scale."""

import re

import pytest

from tallyhouse.models.anomalies import HabitModel
from tallyhouse.operators.balances import daily_balances
from tallyhouse.operators.entries import entry_balances
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.id_index import IdIndex
from tallyhouse.plans.stored_staging import StoredStaging
from tallyhouse.queries import balances, legacy, quality
from tallyhouse.queries.common import read_bookings
from tallyhouse.sources.inputs import read_raw_events
from tallyhouse.sources.scratch import materialize
from tests.support import at, event, create_df, june, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan(settings, capsys):
    """Return a function that renders a DataFrame's full physical plan as text."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan_text):
    matches = re.findall(
        r"(?<!Reused)Exchange hashpartitioning\((.*), \d+\)", plan_text
    )
    return [re.sub(r"#\d+", "", keys) for keys in reversed(matches)]


def get_scanned_columns(plan_text):
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan_text)))
    )


def test_mart_aggregates_by_day_before_shuffling_by_seller(spark, sample_dir, plan):
    plan_text = plan(daily_balances(read_bookings(spark, sample_dir)))
    dedup_keys, daily_keys, seller_keys = get_shuffle_keys(plan_text)
    assert (dedup_keys, seller_keys) == (
        "event_id",
        "seller_id",
    ) and daily_keys.endswith(", seller_id")
    assert "partial_min" in plan_text and "partial_sum" in plan_text
    assert not get_scanned_columns(plan_text) & {
        "direction",
        "source_system",
        "loaded_at",
    }


@pytest.mark.parametrize(
    "query, pushed",
    [
        (quality.gate_raw_day, "GreaterThanOrEqual(event_ts,2026-02-27"),
        (balances.balances_as_of, "LessThan(event_ts,2026-02-01"),
        (balances.balance_restatements, "LessThan(event_ts,2026-02-01"),
        (legacy.legacy_amount_sanity, "GreaterThan(amount,1000000.00"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan, query, pushed):
    assert pushed in plan(query(spark, sample_dir))


def test_quality_gate_scans_once_and_prunes_unused_columns(spark, sample_dir, plan):
    plan_text = plan(quality.gate_raw_day(spark, sample_dir))
    assert plan_text.count("FileScan") == 1
    assert not get_scanned_columns(plan_text) & {
        "currency",
        "signed_amount",
        "source_system",
        "loaded_at",
    }


def test_staging_data_tests_do_not_reshuffle_by_event_id(spark, sample_dir, plan):
    plan_text = plan(quality.model_data_tests(spark, sample_dir))
    assert plan_text.count("FileScan") == 2
    assert [
        keys for keys in get_shuffle_keys(plan_text) if re.search("event_id|_key", keys)
    ] == []


def test_day_and_month_reads_prune_other_partitions(spark, warehouse, plan):
    events_df = create_df(spark, [event("a", "2026-05-31"), event("b", "2026-06-02")])
    warehouse.replace_raw(events_df)
    [path] = warehouse.raw.read_partitions([june(2)]).inputFiles()
    assert "dt=2026-06-02" in path

    warehouse.mart.replace(daily_balances(events_df))
    plan_text = plan(warehouse.mart.read(first=june(2)))
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ >= 2026-06-01", plan_text)


@pytest.mark.parametrize("query", [quality.gate_raw_day, balances.balances_as_of])
def test_date_filtered_query_prunes_warehouse_partitions(spark, warehouse, plan, query):
    warehouse.replace_raw(create_df(spark, [event()]))
    assert re.search(
        r"PartitionFilters: \[[^]]*dt#\d+ <= 2026", plan(query(spark, warehouse.root))
    )


def test_refresh_filters_existing_ids_without_shuffling_history(spark, tmp_path, plan):
    index = IdIndex.of(
        create_df(spark, [event("a"), event("voided", "2026-06-02")]), str(tmp_path)
    )
    index.replaced_from(june(2), create_df(spark, [event("unpublished", "2026-06-02")]))
    index = index.replaced_from(june(2), create_df(spark, [event("b", "2026-06-02")]))
    recent_df = create_df(
        spark,
        [
            event(event_id, "2026-06-03")
            for event_id in ("a", "b", "voided", "unpublished")
        ],
    )
    new_events_df = index.not_taken_before(june(3), recent_df)
    assert values(new_events_df, "event_id") == ["unpublished", "voided"]
    recent_plan, history_plan = plan(new_events_df).split("\n+- ")
    assert get_shuffle_keys(recent_plan) == ["event_id"]
    assert "Bucketed: true" in history_plan and "Exchange" not in history_plan


def test_window_scan_does_not_reshuffle_blocks(spark, sample_dir, plan):
    plan_text = plan(entry_balances(read_bookings(spark, sample_dir)))
    assert (
        "Bucketed: true" in plan_text
        and "seller_id, _block" not in get_shuffle_keys(plan_text)
    )


def test_stored_staging_read_and_lookup_do_not_shuffle_history(
    spark, sample_dir, tmp_path, plan
):
    raw_df = read_raw_events(spark, sample_dir)
    staging = StoredStaging(spark, str(tmp_path))
    staging.merge_arrivals(raw_df, until=at("2026-02-20"))
    keys_df = staging.table.buckets().materialize(
        raw_df.select("event_id").distinct(), "keys"
    )
    assert get_shuffle_keys(plan(staging.table.lookup(keys_df))) == []

    staging.merge_arrivals(raw_df)
    plan_text = plan(staging.read())
    assert get_shuffle_keys(plan_text) == ["event_id"] and "Bucketed: true" in plan_text


def test_salted_join_broadcasts_only_within_threshold(
    spark, sample_dir, plan, settings
):
    raw_df = read_raw_events(spark, sample_dir)
    seller_counts_df = materialize(raw_df.groupBy("seller_id").count(), "sizes")
    for threshold, expected_shuffles in (("10MB", 0), ("100", 2)):
        settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
        plan_text = plan(
            salted_join(raw_df, seller_counts_df, ["seller_id"], "count", ["event_id"])
        )
        assert ["_salt" in keys for keys in get_shuffle_keys(plan_text)] == [
            True
        ] * expected_shuffles


def test_anomaly_scoring_does_not_explode_or_regroup_events(spark, tmp_path, plan):
    events_df = materialize(
        create_df(spark, [event("a"), event("b", seller="S2")]), "events"
    )
    plan_text = plan(
        HabitModel.fit(events_df, str(tmp_path / "model")).score(
            events_df, were_fitted=True
        )
    )
    assert not re.search(r"Generate .*event_id", plan_text)
    assert [keys for keys in get_shuffle_keys(plan_text) if "event_id" in keys] == []
