"""Tests for staging, balances and data tests, using inputs small enough to verify manually."""

from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.operators import data_tests
from tallyhouse.operators.balances import daily_balances
from tallyhouse.operators.entries import allocate_outflows_fifo
from tallyhouse.operators.features import (
    add_point_in_time_features,
    compute_rolling_features,
)
from tallyhouse.operators.staging import stage_bookings, stage_events, staging_view_sql
from tallyhouse.schema import MART_COLUMNS, MART_SCHEMA
from tallyhouse.sources.inputs import read_raw_events
from tests.support import assert_same_rows, at, event, create_df, june, values


def test_deduplication_keeps_earliest_valid_record(spark):
    events = [
        event("a", "2026-06-03", "late"),
        event("a", "2026-06-02", "early"),
        event("a", "2026-06-01", ""),
        event("a", None, "timeless"),
        event("", seller="empty id"),
        event(None, seller="no id"),
    ]
    assert values(stage_events(create_df(spark, events)), "seller_id") == [
        "early",
        "empty id",
    ]


def test_staging_is_idempotent_and_matches_sql_view(spark, awkward_dir):
    raw_df = read_raw_events(spark, awkward_dir)
    staged_df = stage_events(raw_df)
    assert_same_rows(stage_events(staged_df).toArrow(), staged_df.toArrow())
    assert_same_rows(
        spark.sql(staging_view_sql("{raw}"), raw=raw_df).toArrow(), staged_df.toArrow()
    )
    bookings_df = stage_bookings(raw_df)
    assert_same_rows(
        bookings_df.toArrow(), staged_df.select(bookings_df.columns).toArrow()
    )


deliveries = st.lists(
    st.builds(
        event,
        event_id=st.sampled_from(["a", "b", "c", "", None]),
        ts=st.sampled_from(["2026-06-01 23:59:59", "2026-06-02", "2026-07-01", None]),
        seller=st.sampled_from(["S1", "s1", "", None]),
        signed=st.none() | st.decimals(-(10**15), 10**15, places=2),
    ),
    max_size=12,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(rows=deliveries, data=st.data())
def test_mart_reconciles_and_is_invariant_to_order_and_redelivery(session, rows, data):
    mart = daily_balances(stage_events(create_df(session, rows))).toArrow()
    redelivered = data.draw(st.permutations(rows + rows[::2]))
    assert_same_rows(
        daily_balances(stage_bookings(create_df(session, redelivered))).toArrow(), mart
    )

    balances = Counter()
    for row in mart.sort_by("dt").to_pylist():
        balances[row["seller_id"]] += row["inflow"] - row["outflow"]
        assert min(row["inflow"], row["outflow"]) >= 0
        assert row["running_balance"] == balances[row["seller_id"]]


def test_balances_use_signed_amount_and_carry_over_inactive_days(spark):
    events = [
        event("a", "2026-06-01 23:59:59", signed="100", direction="out"),
        event("b", "2026-06-02 00:00:00", signed="-30"),
        event("c", "2026-06-05", signed=None),
    ]
    mart_df = daily_balances(create_df(spark, events))
    assert values(mart_df, *MART_COLUMNS) == [
        (june(1), "S1", 100, 0, 100, 100),
        (june(2), "S1", 0, 30, -30, 70),
        (june(5), "S1", 0, 0, 0, 70),
    ]


def test_fifo_allocates_oldest_inflow_even_if_it_follows_outflow(spark):
    events = [
        event("in1", "2026-06-01", signed="50"),
        event("out1", "2026-06-02", signed="-70"),
        event("in2", "2026-06-04", signed="20"),
        event("out2", "2026-06-05", signed="-5"),
    ]
    allocations_df = allocate_outflows_fifo(create_df(spark, events))
    assert values(
        allocations_df, "outflow_event_id", "inflow_event_id", "allocated", "days_held"
    ) == [
        ("out1", "in1", 50, 1),
        ("out1", "in2", 20, -2),
        ("out2", None, 5, None),
    ]


def test_rolling_features_use_requested_window_lengths(spark):
    events = [event(f"e{day}", f"2026-06-0{day}", signed=day) for day in (1, 2, 4)]
    features_df = compute_rolling_features(create_df(spark, events), window_days=(1, 3))
    actual = values(features_df, "net_1d", "net_3d", "active_days_3d")
    assert actual == [(1, 1, 1), (2, 3, 2), (4, 6, 2)]


def test_point_in_time_features_count_event_only_until_superseded(spark):
    raw_events = [
        event("old", "2026-06-01", signed="1"),
        event("moved", "2026-06-05", signed="10"),
        event("moved", "2026-06-04", "S2", loaded_at=at("2026-06-08")),
    ]
    reviews_df = spark.sql(
        "SELECT 'S1' AS seller_id, make_date(2026, 6, id) AS as_of FROM range(5, 10)"
    )
    features_df = add_point_in_time_features(reviews_df, create_df(spark, raw_events))
    actual = [row[1:] for row in values(features_df, "as_of", "balance", "idle_days")]
    assert actual == [(1, 4), (11, 1), (11, 2), (11, 3), (1, 8)]


def test_every_standard_data_test_detects_violations(spark):
    staging = [
        event("a"),
        event("a", event_type=""),
        event("a", event_type="", direction="up"),
    ]
    staging += [
        event(None, seller=None, event_type=None),
        event(None, event_type="gift"),
    ]
    mart = [
        {"inflow": Decimal(-1), "outflow": Decimal(0), "net_change": Decimal("-0.99")},
        {
            "dt": june(1),
            "inflow": Decimal(1),
            "outflow": Decimal(0),
            "net_change": Decimal("1.02"),
        },
        {"dt": june(1), "seller_id": "S1"},
    ]
    results_df = data_tests.run_model_tests(
        create_df(spark, staging), create_df(spark, mart, MART_SCHEMA)
    )
    with pytest.raises(data_tests.DataTestsFailed) as exc_info:
        data_tests.require_passed(results_df)
    assert exc_info.value.failures == {
        "staging.not_null_event_id": 2,
        "staging.not_null_seller_id": 1,
        "staging.unique_event_id": 1,
        "staging.accepted_event_type": 2,
        "staging.accepted_direction": 1,
        "mart.not_null_dt": 1,
        "mart.not_null_seller_id": 2,
        "mart.not_null_inflow": 1,
        "mart.not_null_outflow": 1,
        "mart.balance_reconciles": 1,
        "mart.flows_non_negative": 1,
    }


def test_custom_query_runs_as_data_test(spark):
    def make_over_limit_query(limit):
        return lambda df: df.groupBy("seller_id").count().filter(col("count") > limit)

    tests = [
        data_tests.QueryTest(f"at_most_{limit}", make_over_limit_query(limit))
        for limit in (1, 2)
    ]
    results_df = data_tests.run_tests(create_df(spark, [event("a"), event("b")]), tests)
    assert values(results_df, "test_name", "failures") == [
        ("at_most_1", 1),
        ("at_most_2", 0),
    ]
