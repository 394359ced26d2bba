"""Tests validating models against brute-force reference implementations or held-out data."""

import random
from collections import Counter
from datetime import date, timedelta
from math import ceil, copysign, log2

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from tallyhouse.models import forecast, risk, segments
from tallyhouse.models.anomalies import FEATURES, PRIOR_EVENTS, HabitModel
from tallyhouse.models.limits import calibrate_limits
from tallyhouse.queries import models
from tallyhouse.queries.common import KNOWN_TYPES, WITH_STAGED, read_bookings
from tallyhouse.queries.risk import POINT_IN_TIME_FEATURES_SQL
from tallyhouse.schema import EVENT_TYPES
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    event,
    create_df,
    run_sql,
    values,
)


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = np.asarray(labels) == 1
    return (ranks[positives].mean() - (positives.sum() + 1) / 2) / (~positives).sum()


@pytest.mark.parametrize(
    "query",
    [
        models.calibrate_amount_limits,
        models.seller_risk_scores,
        models.inflow_forecast,
        models.seller_segments,
        models.event_anomaly_scores,
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, query):
    result = query(spark, awkward_dir).toArrow().to_pandas()
    assert len(result) and np.isfinite(result.select_dtypes("number")).all(axis=None)
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_amount_limits_match_reference_sigma_clipping(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""{WITH_STAGED} SELECT event_type, list(ln(amount::DOUBLE)) FROM staged
        WHERE amount > 0 AND event_type IN {KNOWN_TYPES} GROUP BY 1"""
    log_amounts_by_type = dict(zip(*run_sql(data_dir, sql).to_pydict().values()))
    limits = {
        row.pop("event_type"): row
        for row in collect_dicts(models.calibrate_amount_limits(spark, data_dir))
    }
    assert limits.keys() == log_amounts_by_type.keys()
    for event_type, log_amounts in log_amounts_by_type.items():
        inliers, iterations = np.array(log_amounts), 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        bounds = np.exp(inliers.mean() + np.array([-3, 3]) * inliers.std())
        expected = [iterations, len(inliers), len(log_amounts) - len(inliers), *bounds]
        assert list(limits[event_type].values()) == pytest.approx(expected, rel=1e-10)


def test_limits_converge_to_constant_amount(spark):
    events = [event(signed="0.10")] * 30 + [event(signed="9000")]
    [limits] = collect_dicts(calibrate_limits(create_df(spark, events)))
    assert list(limits.values())[1:] == pytest.approx([1, 30, 1, 0.1, 0.1], rel=1e-12)


def test_risk_score_holdout_auc_is_comparable_to_refund_share_baseline(
    spark, sample_dir
):
    sql = f"FROM ({POINT_IN_TIME_FEATURES_SQL}) JOIN risk_labels USING (label_id, seller_id, as_of)"
    reviews = run_sql(sample_dir, sql).to_pandas()
    is_train = reviews.as_of < date(2026, 2, 1)
    scored = reviews.merge(
        models.seller_risk_scores(spark, sample_dir).toArrow().to_pandas()
    )
    assert len(scored) == (~is_train).sum() and scored.risk_score.between(0, 1).all()

    labeled = scored[scored.in_arrears.isin([0, 1])]
    refund_share = labeled.refunds_30d / labeled.events_30d.clip(lower=1)
    baseline_auc = area_under_curve(refund_share, labeled.in_arrears)
    assert (
        area_under_curve(labeled.risk_score, labeled.in_arrears) >= baseline_auc - 0.05
    )
    assert scored.risk_score.mean() == pytest.approx(
        reviews[is_train].in_arrears.mean(), abs=0.1
    )


def test_risk_model_falls_back_to_base_rate_for_single_class_labels(spark):
    reviews_df = spark.sql(
        "SELECT id, 'S1' seller_id, DATE'2026-06-09' as_of, 0 in_arrears FROM range(8)"
    )
    features_df = risk.review_signals(reviews_df, create_df(spark, [event()]))
    scored_df = risk.score_reviews(risk.fit_risk_model(features_df), features_df)
    assert values(scored_df, risk.SCORE) == [0.1] * 8


def test_forecast_error_is_close_to_or_below_baseline(spark, sample_dir):
    sql = f"""{WITH_STAGED} SELECT seller_id, event_ts::DATE AS dt,
        sum(if(signed_amount BETWEEN 0 AND 10000, signed_amount, 0))::DOUBLE AS actual
        FROM staged GROUP BY ALL"""
    daily_inflow = run_sql(sample_dir, sql).to_pandas()
    history = daily_inflow[daily_inflow.dt < date(2026, 2, 15)]
    result = models.inflow_forecast(spark, sample_dir).toArrow().to_pandas()
    assert (
        len(result.drop_duplicates(["seller_id", "dt"]))
        == 14 * history.seller_id.nunique()
    )

    baseline = (
        history[history.dt >= date(2026, 1, 18)].groupby("seller_id").actual.sum() / 28
    )
    assert np.allclose(result.baseline_inflow, result.seller_id.map(baseline).fillna(0))
    actual = result.merge(daily_inflow, how="left").actual.fillna(0)
    squared_errors = [
        ((result[column] - actual) ** 2).sum()
        for column in ("forecast_inflow", "baseline_inflow")
    ]
    assert squared_errors[0] <= 1.15 * squared_errors[1]


def test_forecast_has_no_future_data_leakage(spark, sample_dir):
    start = date(2026, 2, 1)
    daily_df = forecast.daily_inflow(read_bookings(spark, sample_dir))
    with_future_df, without_future_df = (
        forecast.fit_inflow_model(df, start, 14).forecast(df, start, 14)
        for df in (daily_df, daily_df.where(col("dt") < lit(start)))
    )
    forecasts = [
        df.orderBy("seller_id", "dt").toArrow()
        for df in (with_future_df, without_future_df)
    ]
    assert_same_rows(*[table.select(["seller_id", "dt"]) for table in forecasts])
    assert np.allclose(*[table["forecast_inflow"] for table in forecasts], rtol=1e-9)


def test_segments_are_compact_and_non_empty(spark, sample_dir):
    sql = f"""{WITH_STAGED} SELECT ln(count(*)), avg(ln(1 + abs(coalesce(signed_amount, 0)))),
        count(*) FILTER (event_type = 'refund') / count(*),
        count(*) FILTER (event_type = 'payout') / count(*)
        FROM staged GROUP BY seller_id HAVING count(*) >= 10 ORDER BY seller_id"""
    sellers = (
        models.seller_segments(spark, sample_dir)
        .orderBy("seller_id")
        .toArrow()
        .to_pandas()
    )
    features = sellers[segments.FEATURE_COLUMNS].to_numpy()
    labels = sellers.segment.to_numpy()
    assert np.allclose(features, run_sql(sample_dir, sql).to_pandas().to_numpy())
    assert set(labels) == set(range(5))

    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [standardized[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((standardized[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((standardized - centroids[labels]) ** 2).sum() <= 0.6 * (
        standardized**2
    ).sum()


@pytest.mark.parametrize("sellers", [1, 3])
def test_sellers_with_identical_features_share_one_segment(spark, sellers):
    features_df = segments.build_seller_features(
        create_df(spark, [event(seller=f"S{n}") for n in range(sellers)] * 10)
    )
    assigned_df = segments.assign_segments(
        segments.fit_segments(features_df), features_df
    )
    assert values(assigned_df, "segment") == [0] * sellers


def test_anomaly_scores_are_relative_to_seller_history(spark, tmp_path):
    rng = random.Random(6)

    def make_seller_event(event_id, seller, **overrides):
        hour, amount, source = {"day": (10, 20, "shop"), "night": (2, 3000, "app")}[
            seller
        ]
        ts = at("2026-06-01") + timedelta(
            days=rng.randrange(30), hours=hour + rng.random() * 3
        )
        return (
            event(event_id, ts, seller, amount + rng.randrange(9), source_system=source)
            | overrides
        )

    history = [
        make_seller_event(f"{seller}{n}", seller)
        for seller in ("day", "night")
        for n in range(300)
    ]
    anomalies = [
        make_seller_event("amount", "day", signed_amount=3000),
        make_seller_event("hour", "day", event_ts=at("2026-06-09 03:00")),
        make_seller_event("source", "day", source_system="app"),
        make_seller_event("type", "night", event_type="gift"),
    ]
    events_df = create_df(spark, history + anomalies)
    scores_df = HabitModel.fit(events_df, str(tmp_path / "model")).score(
        events_df, were_fitted=True
    )
    top_scores_df = scores_df.orderBy(desc("anomaly_score")).limit(len(anomalies))
    assert values(top_scores_df, "event_id", "main_reason") == [
        (row["event_id"],) * 2 for row in anomalies
    ]

    new_seller_df = create_df(
        spark, [make_seller_event("first", "day", seller_id="new")]
    )
    [score] = values(
        HabitModel.load(spark, str(tmp_path / "model")).score(new_seller_df, False),
        "anomaly_score",
    )
    assert 0 < score < min(values(top_scores_df, "anomaly_score"))


def test_unseen_sources_have_equal_surprisal(spark, tmp_path):
    model = HabitModel.fit(
        create_df(spark, [event(f"e{n}") for n in range(300)]), str(tmp_path / "m")
    )
    unseen_df = create_df(
        spark, [event(f"s{n}", source_system=f"rogue{n}") for n in range(20_000)]
    )
    [surprisal_bits] = set(
        values(model.score(unseen_df, were_fitted=False), "source_surprise")
    )
    assert surprisal_bits > 13


def test_surprisal_matches_reference_for_common_and_rare_values(
    spark, tmp_path, as_on_a_cluster
):
    rng = random.Random(7)
    rows = [
        event(
            f"e{n:04}",
            at("2026-06-01") + timedelta(hours=rng.randrange(30)),
            rng.choice(["big", "big", None, f"S{rng.randrange(200)}"]),
            rng.choice([None, "0", "5", "-5", "900"]),
            event_type=rng.choice(["order", "fee", None, f"type{rng.randrange(90)}"]),
            source_system=rng.choice(["shop", "", None, f"source{rng.randrange(150)}"]),
        )
        for n in range(1500)
    ]

    def extract_features(row):
        amount = row["signed_amount"]
        event_type = row["event_type"]
        type_group = event_type if event_type in EVENT_TYPES else "other"
        amount_bin = amount and copysign(ceil(log2(abs(amount) + 1)), amount)
        features = [
            (type_group, amount_bin),
            event_type,
            row["source_system"],
            row["event_ts"].hour,
            type_group,
            "",
        ]
        return dict(zip([*FEATURES, "family", "any"], features))

    train_rows = rows[:1200]
    seller_counts = Counter(
        (row["seller_id"], *key)
        for row in train_rows
        for key in extract_features(row).items()
    )
    global_counts = Counter(
        key for row in train_rows for key in extract_features(row).items()
    )

    def compute_surprisal(row, feature):
        feature_names = feature, "family" if feature == "amount" else "any"
        value_key, group_key = (
            (name, extract_features(row)[name]) for name in feature_names
        )
        prior = (global_counts[value_key] + 0.5) / (global_counts[group_key] + 1)
        smoothed_count = (
            seller_counts[row["seller_id"], *value_key] + PRIOR_EVENTS * prior
        )
        return log2(
            (seller_counts[row["seller_id"], *group_key] + PRIOR_EVENTS)
            / smoothed_count
        )

    model = HabitModel.fit(create_df(spark, train_rows), str(tmp_path / "model"))
    scores_df = model.score(create_df(spark, rows), were_fitted=False)
    actual = values(
        scores_df, "event_id", *[f"{feature}_surprise" for feature in FEATURES]
    )
    expected = [
        [compute_surprisal(row, feature) for feature in FEATURES] for row in rows
    ]
    assert np.allclose([row[1:] for row in actual], expected, rtol=0, atol=1e-12)
