"""Per-seller features for risk and scoring models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from tallyhouse.frames import union_all, with_range_index
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import credit, debit, flow_totals, coalesce_zero, share
from tallyhouse.functions.predicates import is_stageable, is_type
from tallyhouse.operators.balances import cumulative_window, aggregate_daily
from tallyhouse.operators.skew import salted_join
from tallyhouse.operators.staging import BOOKING_COLUMNS
from tallyhouse.sources.scratch import materialize


def compute_rolling_features(
    events: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute flows over each trailing window for every seller and active day.

    The active day count and refund share are computed for the longest window only.
    """
    if not window_days or min(window_days) < 1:
        raise ValueError("windows must be at least one day long")
    daily = aggregate_daily(
        events,
        *flow_totals(),
        count("*").alias("events"),
        count_if(is_type("refund")).alias("refunds"),
    ).withColumns({"day": unix_date("dt"), "days": lit(1)})

    # Spark recomputes a sliding frame for every row but sums an expanding frame incrementally, so
    # each trailing sum is the current cumulative total minus the cumulative total N days earlier.
    seller_window = Window.partitionBy("seller_id").orderBy("day")
    frames = {
        n: seller_window.rangeBetween(Window.unboundedPreceding, -n)
        for n in (0, *window_days)
    }
    totals = daily.withColumns(
        {
            f"{name}_{days_ago}_ago": F.sum(name).over(frame)
            for days_ago, frame in frames.items()
            for name in ("inflow", "outflow", "events", "refunds", "days")
        }
    )

    def trailing_sum(name: str, days: int) -> Column:
        return col(f"{name}_0_ago") - coalesce_zero(f"{name}_{days}_ago")

    def build_flow_columns(days: int) -> list[Column]:
        inflow = trailing_sum("inflow", days)
        outflow = trailing_sum("outflow", days)
        flows = {"inflow": inflow, "outflow": outflow, "net": inflow - outflow}
        return [value.alias(f"{name}_{days}d") for name, value in flows.items()]

    max_days = max(window_days)
    refund_share = share(
        trailing_sum("refunds", max_days), trailing_sum("events", max_days)
    )
    return totals.select(
        "seller_id",
        "dt",
        *[column for days in window_days for column in build_flow_columns(days)],
        trailing_sum("days", max_days).alias(f"active_days_{max_days}d"),
        refund_share.alias(f"refund_share_{max_days}d"),
        (col("inflow_0_ago") - col("outflow_0_ago")).alias("running_balance"),
    )


def build_booking_history(raw: DataFrame) -> DataFrame:
    """Return every event version that staging ever held, with its start-of-day validity range.

    A version is valid from the day after it has both occurred and been loaded, until a
    higher-priority version of the same id supersedes it. ``known_until`` is null if none has.
    """
    known_from = date_add(utc_day(greatest("event_ts", "loaded_at")), 1)
    daily_versions = (
        raw.filter(is_stageable())
        .groupBy("event_id", known_from.alias("known_from"))
        .agg(F.min(struct(*BOOKING_COLUMNS)).alias("copy"))
    )
    event_window = Window.partitionBy("event_id").orderBy("known_from")
    previous_best = F.min("copy").over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_versions.withColumn(
            "wins", coalesce(col("copy") < previous_best, lit(True))
        )
        .filter("wins")
        .select(
            "copy.*",
            "known_from",
            lead("known_from").over(event_window).alias("known_until"),
        )
    )


def add_point_in_time_features(
    reviews: DataFrame, raw: DataFrame, window_days: int = 30
) -> DataFrame:
    """Add to each review (``seller_id``, ``as_of``) the features known at the start of that day.

    Instead of being joined to reviews, each event is expanded into dated deltas for when it becomes
    known, leaves the trailing window or is superseded. The deltas are aggregated per seller and
    review date and then accumulated, so the cost does not grow with the reviews per seller.
    """
    window_metrics = {
        f"events_{window_days}d": lit(1),
        f"refunds_{window_days}d": is_type("refund").cast("int"),
        f"inflow_{window_days}d": credit(),
        f"outflow_{window_days}d": debit(),
    }
    event_day = col("event_day")
    known_until = col("known_until")
    deltas = _align_to_next_review(
        _steps(build_booking_history(raw), window_days), reviews
    ).select(
        "seller_id",
        "dt",
        when(known_until.isNull(), event_day).alias("lasting_day"),
        when(col("dt") < known_until, event_day).alias("passing_day"),
        _apply_sign("to_balance", col("signed_amount")).alias("balance"),
        *[
            _apply_sign("to_window", value).alias(name)
            for name, value in window_metrics.items()
        ],
    )
    review_days = reviews.select(
        "seller_id", col("as_of").alias("dt"), lit(1).alias("reviews")
    )
    sum_columns = ["balance", *window_metrics]
    timeline = (
        union_all([deltas, review_days])
        .groupBy("seller_id", "dt")
        .agg(
            *[F.sum(name).alias(name) for name in [*sum_columns, "reviews"]],
            *[F.max(name).alias(name) for name in ("lasting_day", "passing_day")],
        )
    )
    latest_event_day = greatest(
        F.max("lasting_day").over(cumulative_window()), "passing_day"
    )
    features = timeline.select(
        "seller_id",
        col("dt").alias("as_of"),
        "reviews",
        *[
            coalesce_zero(F.sum(name).over(cumulative_window())).alias(name)
            for name in sum_columns
        ],
        datediff("dt", latest_event_day).alias("idle_days"),
    )
    features = materialize(features.filter(col("reviews") > 0), "review-features")
    join_keys = ["seller_id", "as_of"]
    return salted_join(reviews, features, join_keys, "reviews", reviews.columns).drop(
        "reviews"
    )


def _steps(bookings: DataFrame, window_days: int) -> DataFrame:
    """Emit a delta for each date ``dt`` a booking enters (+1) or leaves (-1) the balance or window.

    Unlike a sum, a maximum cannot be retracted. A superseded booking therefore gets a row for every
    day it was valid, so that it counts towards the latest event date on those days only.
    """
    start = unix_date("known_from")
    end = unix_date("known_until")
    window_expiry = unix_date("event_day") + window_days + 1
    is_in_window = start < window_expiry
    delta_days = (
        when(end.isNotNull(), sequence(start, end))
        .when(is_in_window, array(start, window_expiry))
        .otherwise(array(start))
    )

    def get_delta_sign(exit_day: Column) -> Column:
        return when(col("day") == start, 1).when(col("day") == exit_day, -1)

    dated_bookings = bookings.withColumn("event_day", utc_day("event_ts"))
    return dated_bookings.withColumn("day", explode(delta_days)).withColumns(
        {
            "dt": date_from_unix_date("day"),
            "to_balance": get_delta_sign(end),
            "to_window": when(is_in_window, get_delta_sign(least(window_expiry, end))),
        }
    )


def _align_to_next_review(deltas: DataFrame, reviews: DataFrame) -> DataFrame:
    """Round ``dt`` up to the next review date of any seller, dropping deltas after the last one."""
    review_days = reviews.agg(sort_array(collect_set("as_of")).alias("days"))
    review_days = materialize(review_days, "review-days")
    day_count = review_days.select(size("days")).first()[0]
    indexed = with_range_index(
        deltas, "days_passed", col("dt"), review_days.scalar(), day_count
    )
    return indexed.withColumn("dt", get(review_days.scalar(), "days_passed")).dropna(
        subset="dt"
    )


def _apply_sign(sign_column: str, value: Column) -> Column:
    return when(col(sign_column) > 0, value).when(col(sign_column) < 0, -value)
