"""Queries that train, save, reload and apply models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.limits import calibrate_limits
from tallyhouse.plans import scoring
from tallyhouse.queries.common import read_bookings
from tallyhouse.sources.inputs import read_raw_events, read_table
from tallyhouse.sources.scratch import scratch_path


def calibrate_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate amount limits per event type by iteratively trimming outliers until none remain.

    A single fixed limit ignores that typical fees and payouts differ greatly in size. The limits
    are the mean of the remaining log amounts plus or minus three standard deviations.
    """
    return calibrate_limits(read_bookings(spark, data_dir))


def seller_risk_scores(
    spark: SparkSession, data_dir: str, score_from: date = date(2026, 2, 1)
) -> DataFrame:
    """Predict the probability of arrears for reviews on or after ``score_from``.

    A logistic regression is trained on earlier reviews, using point-in-time features as of each
    review date: refunds, flows, balance and idle time. Metrics for the scored reviews are logged.
    """
    raw_df = read_raw_events(spark, data_dir)
    reviews_df = read_table(spark, data_dir, "risk_labels")
    model_dir = scratch_path(spark, "risk-model")
    return scoring.score_risk(raw_df, reviews_df, score_from, model_dir, train=True)


def inflow_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 2, 15),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each seller's daily inflow from ``start``, with its four-week average as a baseline.

    Treasury uses the forecast to plan payouts. Training uses only days before ``start`` and
    excludes out-of-range amounts. Error metrics for the forecast and the baseline are logged.
    """
    raw_df = read_raw_events(spark, data_dir)
    model_dir = scratch_path(spark, "inflow-model")
    return scoring.forecast_inflow(raw_df, start, horizon_days, model_dir, train=True)


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers with at least ten events into five segments by account usage.

    Risk limits can then be set per segment. The k-means features are activity level, amount size
    and the proportions of refunds and payouts.
    """
    raw_df = read_raw_events(spark, data_dir)
    model_dir = scratch_path(spark, "segment-model")
    return scoring.segment_sellers(raw_df, model_dir, train=True)


def event_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each staged event's amount, type, source and hour are for its seller.

    Each feature is scored as surprisal in bits. The total ranks events for review, and
    ``main_reason`` identifies the largest contributor.
    """
    raw_df = read_raw_events(spark, data_dir)
    model_dir = scratch_path(spark, "habit-model")
    return scoring.score_anomalies(raw_df, model_dir, train=True)
