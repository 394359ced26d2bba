"""Model of the probability that a seller falls into arrears, trained on past credit reviews."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    tanh,
)

from tallyhouse.operators.features import add_point_in_time_features
from tallyhouse.sources.scratch import materialize

LABEL = "in_arrears"
SCORE = "risk_score"


@dataclass(frozen=True)
class ScoreMetrics:
    """Evaluation metrics on labelled reviews. ``auc`` is None unless both classes are present."""

    reviews: int
    arrears_share: float | None
    mean_score: float | None
    auc: float | None


def _feature_expressions() -> dict[str, Column]:
    """Return the model features. All are bounded or log-scaled so that outliers do not dominate."""
    event_count = col("events_30d")
    refund_count = col("refunds_30d")
    inflow, outflow, balance = (
        col(name).cast("double") for name in ("inflow_30d", "outflow_30d", "balance")
    )
    return {
        "refund_share": refund_count / greatest(event_count, lit(1)),
        "damped_refund_share": refund_count / (event_count + 10),
        "log_events": log1p(event_count),
        "outflow_share": outflow / (inflow + outflow + 1),
        "is_overdrawn": (balance < 0).cast("double"),
        "balance_cover": tanh(balance / (outflow + 100)),
        "idleness": least("idle_days", lit(30)) / 30,
    }


def review_signals(reviews: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Return reviews with point-in-time model features as of each review date."""
    features_df = add_point_in_time_features(
        reviews, raw_events, window_days=30
    ).withColumns(_feature_expressions())
    return materialize(
        features_df.select(*reviews.columns, *_feature_expressions()), "review-signals"
    )


def fit_risk_model(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled reviews.

    If either class is missing, fall back to a constant model that predicts the smoothed base rate.
    """
    labelled = features_df.filter(col(LABEL).isin(0, 1))
    review_count, arrears_count = labelled.agg(
        count("*"), count_if(col(LABEL) == 1)
    ).first()
    if arrears_count in (0, review_count):
        base_rate = f"CAST({(arrears_count + 1) / (review_count + 2)} AS DOUBLE)"
        constant_scorer = SQLTransformer(
            statement=f"SELECT *, {base_rate} AS {SCORE} FROM __THIS__"
        )
        return PipelineModel([constant_scorer])
    stages = [
        VectorAssembler(inputCols=list(_feature_expressions()), outputCol="features"),
        LogisticRegression(labelCol=LABEL, regParam=0.01, maxIter=50, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(labelled)


def score_reviews(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add a ``risk_score`` between 0 and 1 to each review."""
    scored = model.transform(features_df)
    if SCORE not in scored.columns:
        scored = scored.withColumn(SCORE, vector_to_array("probability")[1])
    return scored.select(*features_df.columns, SCORE)


def evaluate_scores(scored: DataFrame) -> ScoreMetrics:
    labelled = scored.filter(col(LABEL).isin(0, 1))
    review_count, arrears_share, mean_score = labelled.agg(
        count("*"), avg(LABEL), avg(SCORE)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=SCORE, labelCol=LABEL)
    auc = (
        evaluator.evaluate(labelled) if review_count and 0 < arrears_share < 1 else None
    )
    return ScoreMetrics(review_count, arrears_share, mean_score, auc)
