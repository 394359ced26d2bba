"""Commands that score warehouse data with a saved model and write results to a new directory."""

from pyspark.sql import SparkSession

from tallyhouse.cli.common import (
    OUTPUT_OPTION,
    WAREHOUSE_OPTION,
    Arguments,
    CommandGroup,
    day,
    option,
    required_option,
    flag_option,
    warehouse_from_args,
)
from tallyhouse.plans import scoring

commands = CommandGroup()

MODEL = (
    WAREHOUSE_OPTION
    | OUTPUT_OPTION
    | required_option("--model", "folder of the saved model")
)
MODEL |= flag_option(
    "--train", "first fit a model and save it in that folder, which must be new"
)
REVIEWS = required_option("--reviews", "Parquet table of credit reviews")
REVIEWS |= day("--day", "first review date to score; training uses the earlier ones")
HORIZON = day("--day", "first day to forecast")
HORIZON |= option("--days", "number of days to forecast", type=int, default=14)


@commands.add(MODEL | REVIEWS)
def score_risk(spark: SparkSession, args: Arguments) -> bool:
    """Score each credit review with the probability that the seller falls into arrears."""
    raw_df = warehouse_from_args(spark, args).raw.read()
    reviews_df = spark.read.parquet(args.reviews)
    scoring.score_risk(
        raw_df, reviews_df, args.day, args.model, args.train
    ).write.parquet(args.out)
    return True


@commands.add(MODEL | HORIZON)
def forecast(spark: SparkSession, args: Arguments) -> bool:
    """Forecast each seller's daily inflow."""
    raw_df = warehouse_from_args(spark, args).raw.read()
    forecasts_df = scoring.forecast_inflow(
        raw_df, args.day, args.days, args.model, args.train
    )
    forecasts_df.write.parquet(args.out)
    return True


@commands.add(MODEL)
def segment(spark: SparkSession, args: Arguments) -> bool:
    """Segment sellers by account activity."""
    raw_df = warehouse_from_args(spark, args).raw.read()
    scoring.segment_sellers(raw_df, args.model, args.train).write.parquet(args.out)
    return True


@commands.add(MODEL)
def score_anomalies(spark: SparkSession, args: Arguments) -> bool:
    """Compute an anomaly score for each event relative to its seller's activity."""
    raw_df = warehouse_from_args(spark, args).raw.read()
    scoring.score_anomalies(raw_df, args.model, args.train).write.parquet(args.out)
    return True
