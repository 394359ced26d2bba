"""Batch scoring jobs that apply a saved model to the ledger.

Each job loads its model from ``model_dir``. With ``train``, it first fits and saves a model there,
failing if one already exists. Scores therefore always come from the persisted model.
"""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.models import forecast, risk, segments
from tallyhouse.models.anomalies import HabitModel
from tallyhouse.operators.staging import stage_bookings, stage_events
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


def score_risk(
    raw: DataFrame,
    reviews: DataFrame,
    score_from: date,
    model_dir: str,
    train: bool = False,
) -> DataFrame:
    """Predict arrears probability for reviews from ``score_from`` on. Training uses earlier ones.

    Logs evaluation metrics for the reviews whose outcome is known.
    """
    is_train = col("as_of") < lit(score_from)
    features = risk.review_signals(reviews if train else reviews.filter(~is_train), raw)
    if train:
        risk.fit_risk_model(features.filter(is_train)).save(model_dir)
    scored = risk.score_reviews(
        PipelineModel.load(model_dir), features.filter(~is_train)
    )
    log.info("risk scores from %s: %s", model_dir, risk.evaluate_scores(scored))
    return scored.select("label_id", "seller_id", "as_of", risk.SCORE)


def forecast_inflow(
    raw: DataFrame, start: date, horizon_days: int, model_dir: str, train: bool = False
) -> DataFrame:
    """Forecast each seller's daily inflow from ``start`` onward, using only earlier events.

    Logs the squared errors of the forecast and its baseline against the available actuals.
    """
    spark = raw.sparkSession
    path = f"{model_dir}/model.json"
    daily = materialize(forecast.daily_inflow(stage_bookings(raw)), "daily-inflow")
    if train:
        forecast.fit_inflow_model(daily, start, horizon_days).save(spark, path)
    forecasts = forecast.InflowModel.load(spark, path).forecast(
        daily, start, horizon_days
    )
    log.info(
        "squared errors of %s: %s", model_dir, forecast.squared_errors(forecasts, daily)
    )
    return forecasts


def segment_sellers(raw: DataFrame, model_dir: str, train: bool = False) -> DataFrame:
    """Return features and a segment for each seller with enough events, including new sellers."""
    features = segments.build_seller_features(stage_bookings(raw))
    if train:
        features = materialize(features, "habits")
        segments.fit_segments(features).save(model_dir)
    return segments.assign_segments(PipelineModel.load(model_dir), features)


def score_anomalies(raw: DataFrame, model_dir: str, train: bool = False) -> DataFrame:
    """Score how anomalous each staged event's amount, type, source and hour are for its seller."""
    events = materialize(
        stage_events(raw).drop("currency", "amount", "direction"), "staged"
    )
    if not train:
        return HabitModel.load(raw.sparkSession, model_dir).score(
            events, were_fitted=False
        )
    return HabitModel.fit(events, model_dir).score(events, were_fitted=True)
