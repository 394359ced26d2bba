"""Forecasts of each seller's daily inflow, for planning payout liquidity.

A forecast is the seller's level times a marketplace-wide weekday seasonality factor. The level is a
weighted sum of the seller's average inflow over several lookback windows. The weights are fitted on
rolling-origin backtests and regularised towards the simple four-week average.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    when,
)

from tallyhouse.functions.dates import DAY, date_array, date_range
from tallyhouse.functions.money import credit, coalesce_zero, total
from tallyhouse.operators.balances import aggregate_daily
from tallyhouse.schema import MAX_AMOUNT
from tallyhouse.sources import files

BASELINE_DAYS = 28
LOOKBACK_DAYS = (7, 28, 84)
BACKTESTS = 4
SEASON_WEEKS = 12
# Prior strengths: in seller-periods for the level weights, in seller-days for the weekday factors.
BLEND_PRIOR = 50
SEASON_PRIOR = 2_000

_LEVEL_COLUMNS = ["baseline_inflow", *[f"mean_{days}d" for days in LOOKBACK_DAYS]]


@dataclass(frozen=True)
class InflowModel:
    level_weights: list[float]
    weekday_factors: list[float]
    """Seasonality factors, ordered Monday to Sunday."""

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_note(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "InflowModel":
        model_json = files.read_note(spark, path)
        if model_json is None:
            raise FileNotFoundError(path)
        return cls(**json.loads(model_json))

    def forecast(self, daily: DataFrame, start: date, horizon_days: int) -> DataFrame:
        """Return each known seller's daily forecast and baseline from ``start``, using prior days."""
        level = sum(
            col(name) * weight
            for name, weight in zip(_LEVEL_COLUMNS, self.level_weights)
        )
        weekday_factor = get(lit(self.weekday_factors), F.weekday("dt"))
        forecast_dates = date_array(date_range(start, start + (horizon_days - 1) * DAY))
        return (
            _compute_levels(daily, [start], horizon_days=0)
            .withColumn("dt", explode(forecast_dates))
            .select(
                "seller_id",
                "dt",
                greatest(level * weekday_factor, lit(0.0)).alias("forecast_inflow"),
                "baseline_inflow",
            )
        )


def daily_inflow(events: DataFrame) -> DataFrame:
    """Return ``inflow`` per seller and active day, excluding implausibly large amounts."""
    inflow = total(credit(), where=col("signed_amount") <= lit(MAX_AMOUNT))
    return aggregate_daily(events, inflow.cast("double").alias("inflow"))


def fit_inflow_model(daily: DataFrame, start: date, horizon_days: int) -> InflowModel:
    """Fit on the days before ``start``. Only fixed-size aggregates are collected to the driver."""
    history = daily.filter(col("dt") < lit(start))
    return InflowModel(
        level_weights=_fit_level_weights(history, start, horizon_days),
        weekday_factors=_fit_weekday_factors(history, start),
    )


def squared_errors(forecasts: DataFrame, actuals: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors of the forecast and the baseline against actual inflow."""
    joined = forecasts.join(actuals, ["seller_id", "dt"], "left")
    errors = [
        coalesce_zero(
            F.sum((col(f"{name}_inflow") - coalesce_zero("inflow")) ** 2)
        ).alias(name)
        for name in ("forecast", "baseline")
    ]
    return joined.agg(*errors).first().asDict()


def _compute_levels(
    daily: DataFrame, origins: Sequence[date], horizon_days: int
) -> DataFrame:
    """Compute trailing averages and inflow over the horizon (``followed``) per seller and origin."""
    age_days = datediff("origin", "dt")

    def sum_inflow_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("inflow"))))

    def trailing_mean(days: int) -> Column:
        # Average new sellers over their lifetime, with a minimum of one week.
        lifetime = greatest(F.max(age_days), lit(7))
        return sum_inflow_where(age_days.between(1, days)) / least(lifetime, lit(days))

    return (
        daily.withColumn("origin", explode(date_array(origins)))
        .filter(age_days > -horizon_days)
        .groupBy("seller_id", "origin")
        .agg(
            (
                sum_inflow_where(age_days.between(1, BASELINE_DAYS)) / BASELINE_DAYS
            ).alias("baseline_inflow"),
            *[trailing_mean(days).alias(f"mean_{days}d") for days in LOOKBACK_DAYS],
            sum_inflow_where(age_days <= 0).alias("followed"),
            (F.max(age_days) > 0).alias("is_known"),
        )
        .filter("is_known")
    )


def _fit_level_weights(
    history: DataFrame, start: date, horizon_days: int
) -> list[float]:
    """Fit a ridge regression shrunk towards the baseline, aggregating normal equations in Spark."""
    origins = [start - step * horizon_days * DAY for step in range(1, BACKTESTS + 1)]
    features = list(map(col, _LEVEL_COLUMNS))
    target = col("followed") / horizon_days
    # Variance grows with seller size, so downweight the squared errors of large sellers.
    weight = 1 / (greatest(*features) + 10)
    products = [
        coalesce_zero(F.sum(weight * a * b))
        for a in features
        for b in (*features, target)
    ]
    num_samples, *sums = (
        _compute_levels(history, origins, horizon_days)
        .agg(count("*"), *products)
        .first()
    )

    equations = np.array(sums, dtype=float).reshape(len(features), -1)
    gram = equations[:, :-1]
    moments = equations[:, -1]
    identity = np.eye(len(features))
    penalty = BLEND_PRIOR * gram.diagonal().mean() / max(num_samples, 1) or 1.0
    return np.linalg.solve(
        gram + penalty * identity, moments + penalty * identity[0]
    ).tolist()


def _fit_weekday_factors(history: DataFrame, start: date) -> list[float]:
    daily_totals = (
        history.filter(
            (datediff(lit(start), "dt") <= 7 * SEASON_WEEKS) & (col("inflow") > 0)
        )
        .groupBy("dt")
        .agg(F.sum("inflow").alias("inflow"), count("*").alias("sellers"))
    )
    mean_exprs = [
        avg(when(F.weekday("dt") == weekday, col("inflow"))) for weekday in range(7)
    ]
    seller_days, *weekday_means = daily_totals.agg(
        F.sum("sellers"), *mean_exprs
    ).first()
    if None in weekday_means:
        return [1.0] * 7
    data_weight = seller_days / (seller_days + SEASON_PRIOR)
    return (
        1 + data_weight * (np.array(weekday_means) / np.mean(weekday_means) - 1)
    ).tolist()
