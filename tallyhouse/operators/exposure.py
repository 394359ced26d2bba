"""Seller exposure metrics: negative balances, drawdowns, balance aging and outlier days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import credit, debit, share, total
from tallyhouse.operators.balances import daily_window, cumulative_window
from tallyhouse.schema import TOTAL_TYPE
from tallyhouse.sources.scratch import materialize


def find_negative_balance_periods(balances: DataFrame) -> DataFrame:
    """Find each contiguous period of negative balance in the daily balances.

    A period that is still open is counted through the latest date across all sellers.
    """
    is_negative = col("running_balance") < 0
    daily = balances.withColumns(
        {
            "spell": count_if(~is_negative).over(cumulative_window()),
            "next_dt": lead("dt").over(daily_window()),
        }
    )
    # Keep each seller's last day so that the overall latest date needs no second pass.
    periods = (
        daily.filter(is_negative | col("next_dt").isNull())
        .groupBy("seller_id", "spell")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("last_dt"),
            max_by("next_dt", "dt").alias("recovered_dt"),
            F.min(struct("running_balance", "dt")).alias("lowest"),
        )
    )
    periods = materialize(periods, "spells")
    exclusive_end_dt = periods.agg(date_add(F.max("last_dt"), 1)).scalar()
    return periods.filter(col("lowest.running_balance") < 0).select(
        "seller_id",
        "start_dt",
        "recovered_dt",
        datediff(coalesce("recovered_dt", exclusive_end_dt), "start_dt").alias(
            "days_negative"
        ),
        col("lowest.running_balance").alias("lowest_balance"),
        col("lowest.dt").alias("lowest_dt"),
    )


def compute_max_drawdowns(balances: DataFrame) -> DataFrame:
    """Compute each seller's maximum drawdown and the date the balance recovered to its peak."""
    balance = col("running_balance")
    drawdown = struct((balance - col("peak")).alias("change"), "dt", "peak")
    daily = balances.withColumn(
        "peak", credit(F.max(balance).over(cumulative_window()))
    )
    daily = daily.withColumn(
        "trough", F.min(drawdown).over(Window.partitionBy("seller_id"))
    )

    is_recovered = (col("dt") > col("trough.dt")) & (balance >= col("trough.peak"))
    sellers = daily.groupBy("seller_id", "trough").agg(
        F.min(when(is_recovered, col("dt"))).alias("back_dt")
    )
    has_drawdown = col("trough.change") < 0
    return sellers.select(
        "seller_id",
        debit("trough.change").alias("max_drawdown"),
        when(has_drawdown, col("trough.dt")).alias("trough_dt"),
        when(has_drawdown, col("trough.peak")).alias("peak_balance"),
        when(has_drawdown, col("back_dt")).alias("recovered_dt"),
    )


def compute_balance_aging(
    events: DataFrame, as_of: date, bands: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Split each seller's balance on ``as_of`` into age ``bands`` (ascending upper bounds in days).

    The oldest amounts are settled first, so a balance always consists of the newest flows of the
    same sign. The portion up to a given age is therefore the sum of those flows within that age,
    capped at the balance, and no sort is needed.
    """
    age = datediff(lit(as_of), utc_day("event_ts"))
    sellers = (
        events.filter(age >= 0)
        .groupBy("seller_id")
        .agg(
            total("signed_amount").alias("balance"),
            *[total(credit(), where=age <= band).alias(f"in_{band}") for band in bands],
            *[total(debit(), where=age <= band).alias(f"out_{band}") for band in bands],
        )
    )
    balance = col("balance")
    cumulative = [
        greatest(-col(f"out_{b}"), least(balance, col(f"in_{b}"))) for b in bands
    ]
    band_names = [f"age_{low + 1}_{high}" for low, high in zip([-1, *bands], bands)]
    band_ranges = zip(
        [*band_names, f"age_over_{bands[-1]}"],
        [lit(0), *cumulative],
        [*cumulative, balance],
    )
    return sellers.select(
        "seller_id",
        balance,
        *[
            (end - start).cast(TOTAL_TYPE).alias(name)
            for name, start, end in band_ranges
        ],
    )


def find_outlier_days(
    daily: DataFrame, min_days: int = 14, mad_threshold: int = 10
) -> DataFrame:
    """Find days with an outlying net change, using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from the seller's median.
    """
    seller_window = Window.partitionBy("seller_id")

    def with_lower_median(df: DataFrame, value: Column, name: str) -> DataFrame:
        ranked = df.withColumn("rank", row_number().over(seller_window.orderBy(value)))
        in_lower_half = col("rank") * 2 <= col("days") + 1
        return ranked.withColumn(
            name, F.max(when(in_lower_half, value)).over(seller_window)
        )

    deviation = col("net_change") - col("median_net")
    mad = col("median_deviation")
    stats = daily.withColumn("days", count("*").over(seller_window)).filter(
        col("days") >= min_days
    )
    stats = with_lower_median(stats, col("net_change"), "median_net")
    stats = with_lower_median(stats, F.abs(deviation), "median_deviation")
    return stats.filter((mad > 0) & (F.abs(deviation) > mad * mad_threshold)).select(
        "seller_id",
        "dt",
        "net_change",
        "median_net",
        mad,
        share(deviation, mad).alias("score"),
    )
