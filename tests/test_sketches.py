"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds, when

from tallyhouse.operators import sketches
from tallyhouse.queries import profiling
from tests.support import collect_dicts, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_rows(spark):
    """High-cardinality rows that force every sketch out of exact mode. Amounts are 0 to n - 1."""
    row_id = col("id")
    seller = when(row_id % 3 == 0, "hot").when(row_id % 300 == 1, "warm")
    return spark.range(600_000).select(
        coalesce(seller, row_id.cast("string")).alias("seller_id"),
        timestamp_seconds(lit(0)).alias("event_ts"),
        lit("order").alias("event_type"),
        row_id.cast("decimal(18,2)").alias("amount"),
    )


def test_active_sellers(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """
        WITH seen AS (SELECT event_ts::DATE AS day, seller_id FROM raw_events WHERE seller_id <> '')
        SELECT dt, count(*) FILTER (day = dt) AS row_count,
            count(DISTINCT seller_id) FILTER (day = dt) AS sellers_1d,
            count(DISTINCT seller_id) FILTER (day > dt - 7) AS sellers_7d,
            count(DISTINCT seller_id) AS sellers_30d
        FROM (SELECT DISTINCT day AS dt FROM seen) JOIN seen ON day BETWEEN dt - 29 AND dt
        GROUP BY dt ORDER BY dt""",
    ).to_pylist()
    estimates = collect_dicts(
        profiling.approx_active_sellers(spark, data_dir).orderBy("dt")
    )
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert (estimate["dt"], estimate["row_count"]) == (
            exact["dt"],
            exact["row_count"],
        )
        for column in ("sellers_1d", "sellers_7d", "sellers_30d"):
            assert estimate[column] == pytest.approx(exact[column], rel=0.05, abs=2)


def test_amount_quantiles(spark, data_dir):
    groups = run_sql(
        data_dir,
        """
        SELECT date_trunc('month', event_ts)::DATE, event_type, list_sort(list(amount))
        FROM raw_events
        WHERE event_type IN ('order', 'payout', 'refund', 'fee')
            AND event_ts IS NOT NULL AND amount IS NOT NULL
        GROUP BY ALL""",
    )
    amounts_by_group = {
        (month, event_type): amounts
        for month, event_type, amounts in zip(*groups.to_pydict().values())
    }
    estimates = collect_dicts(profiling.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(amounts_by_group)
    for row in estimates:
        amounts, estimate = (
            amounts_by_group[row["month_start"], row["event_type"]],
            row["amount_estimate"],
        )
        ranks = range(
            bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
        )
        target_rank = len(amounts) * row["permille"] / 1000
        assert row["row_count"] == len(amounts)
        assert min(abs(rank - target_rank) for rank in ranks) <= 1 + 0.0005 * len(
            amounts
        )


def test_heavy_hitters(spark, data_dir):
    estimates = collect_dicts(profiling.approx_heavy_keys(spark, data_dir))
    for column in ("seller_id", "event_id"):
        sql = f"SELECT {column}, count(*) FROM raw_events WHERE {column} IS NOT NULL GROUP BY 1"
        counts = dict(zip(*run_sql(data_dir, sql).to_pydict().values()))
        total_rows = sum(counts.values())
        heavy_hitters = {
            row["key_value"]: row for row in estimates if row["column_name"] == column
        }
        assert {key for key in counts if counts[key] >= 0.002 * total_rows} <= set(
            heavy_hitters
        )
        for key, row in heavy_hitters.items():
            assert counts[key] >= 0.001 * total_rows and row["total_rows"] == total_rows
            assert abs(row["estimated_rows"] - counts[key]) <= 0.001 * total_rows


def test_estimates_stay_within_error_bounds_at_high_cardinality(many_rows):
    [day] = collect_dicts(
        sketches.active_sellers(sketches.build_daily_seller_sketches(many_rows))
    )
    assert day["sellers_30d"] == pytest.approx(398_002, rel=0.05)

    for row in collect_dicts(sketches.estimate_amount_quantiles(many_rows)):
        assert abs(row["amount_estimate"] + 1 - 600 * row["permille"]) <= 301

    heavy_hitters = collect_dicts(sketches.find_heavy_hitters(many_rows, ["seller_id"]))
    counts = {row["key_value"]: row["estimated_rows"] for row in heavy_hitters}
    assert counts == pytest.approx({"hot": 200_000, "warm": 2_000}, abs=600)
