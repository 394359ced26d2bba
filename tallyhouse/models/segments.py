"""Seller segmentation by account activity, so that limits can be set per segment."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, log1p

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.predicates import is_type

FEATURE_COLUMNS = ["log_events", "log_size", "refund_share", "payout_share"]


def build_seller_features(events: DataFrame, min_events: int = 10) -> DataFrame:
    """Compute each seller's log event count, mean log amount, and refund and payout shares."""
    # Use decimals: floating-point sums depend on row order, and scaling would amplify that noise.
    log_amount = log1p(F.abs(coalesce_zero("signed_amount"))).cast("decimal(18, 16)")
    return (
        events.groupBy("seller_id")
        .agg(
            count("*").alias("events"),
            avg(log_amount).cast("double").alias("log_size"),
            avg(is_type("refund").cast("int")).alias("refund_share"),
            avg(is_type("payout").cast("int")).alias("payout_share"),
        )
        .filter(col("events") >= min_events)
        .withColumn("log_events", log("events"))
        .select("seller_id", *FEATURE_COLUMNS)
    )


def fit_segments(
    features_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> PipelineModel:
    """Fit k-means on standardised features. The model includes both the scaler and the centroids."""
    if features_df.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")]
        )
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="habits"),
        StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        # The default block solver fails when there are fewer distinct sellers than segments.
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=40,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        ),
    ]
    return Pipeline(stages=stages).fit(features_df)


def assign_segments(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    return model.transform(features_df).select(*features_df.columns, "segment")
