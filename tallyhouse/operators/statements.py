"""Period reports: monthly statements, opening balances, and marketplace-wide totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    grouping_id,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType

from tallyhouse.frames import calendar_frame, union_all
from tallyhouse.functions.dates import date_array, month_start, month_range, utc_day
from tallyhouse.functions.money import credit, debit, coalesce_zero, share, total
from tallyhouse.functions.predicates import is_not_in, is_type
from tallyhouse.operators.ordered import (
    key_total,
    row_number,
    running_sum,
    apply_window_scans,
)
from tallyhouse.schema import EVENT_TYPES, TOTAL_TYPE, build_schema

STATEMENT_SCHEMA = build_schema(
    seller_id=StringType(),
    month_start=DateType(),
    opening_balance=TOTAL_TYPE,
    **{f"{event_type}_total": TOTAL_TYPE for event_type in (*EVENT_TYPES, "other")},
    event_count=LongType(),
    closing_balance=TOTAL_TYPE,
)


def _event_month() -> Column:
    return month_start(utc_day("event_ts"))


def _compute_month_end_balances(
    events: DataFrame, first: date, last: date, **measures: Column
) -> DataFrame:
    """Compute each seller's month-end balances in the period, starting from its first event.

    Balances are forward-filled through inactive months. ``measures`` aggregate only the events
    within each month, and are 0 for inactive months.
    """
    measures = {
        "net_change": total("signed_amount"),
        "event_count": count("*"),
        **measures,
    }
    monthly_activity = events.groupBy(
        "seller_id", _event_month().alias("active_month")
    ).agg(
        utc_day(F.max("event_ts")).alias("last_dt"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    seller_window = Window.partitionBy("seller_id").orderBy("active_month")
    balances = monthly_activity.withColumns(
        {
            "closing_balance": F.sum("net_change").over(seller_window),
            "events_so_far": F.sum("event_count").over(seller_window),
            "next_active": lead("active_month").over(seller_window),
        }
    )

    def is_effective_in(month: Column) -> Column:
        is_superseded = coalesce(month >= col("next_active"), lit(False))
        return (month >= col("active_month")) & ~is_superseded

    effective_months = F.filter(date_array(month_range(first, last)), is_effective_in)
    is_active = col("month_start") == col("active_month")
    return balances.withColumn("month_start", explode(effective_months)).withColumns(
        {name: coalesce_zero(when(is_active, col(name))) for name in measures}
    )


def monthly_statements(events: DataFrame, first: date, last: date) -> DataFrame:
    """Return the opening balance, totals by event type and closing balance per seller and month."""
    totals = {
        f"{event_type}_total": total("signed_amount", where=is_type(event_type))
        for event_type in EVENT_TYPES
    }
    totals["other_total"] = total(
        "signed_amount", where=is_not_in("event_type", EVENT_TYPES)
    )
    return _compute_month_end_balances(events, first, last, **totals).select(
        "seller_id",
        "month_start",
        (col("closing_balance") - col("net_change")).alias("opening_balance"),
        *totals,
        "event_count",
        "closing_balance",
    )


def compute_monthly_opening_balances(
    events: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the next month's opening balances for each month from ``first`` through ``last``."""
    return _compute_month_end_balances(events, first, last).select(
        add_months("month_start", 1).alias("window_start"),
        "seller_id",
        col("closing_balance").alias("opening_balance"),
        col("events_so_far").alias("events_before"),
        "last_dt",
    )


def balances_as_of(events: DataFrame, day: date) -> DataFrame:
    """Return each seller's balance, idle days and last payout as of the end of ``day``."""
    payout = when(is_type("payout"), struct("event_ts", "event_id", "amount"))
    return (
        events.filter(utc_day("event_ts") <= lit(day))
        .groupBy("seller_id")
        .agg(
            total("signed_amount").alias("balance"),
            utc_day(F.max("event_ts")).alias("last_dt"),
            F.max(payout).alias("payout"),
        )
        .select(
            "seller_id",
            "balance",
            "last_dt",
            datediff(lit(day), "last_dt").alias("idle_days"),
            col("payout.event_ts").alias("last_payout_ts"),
            col("payout.amount").alias("last_payout_amount"),
        )
    )


def marketplace_liability(balances: DataFrame, first: date, last: date) -> DataFrame:
    """Compute the marketplace's end-of-day payables and receivables from daily balances.

    Only balance deltas are summed, so inactive sellers need no processing.
    """
    closing = col("running_balance")
    opening = closing - col("net_change")
    deltas = {
        "payable": credit(closing) - credit(opening),
        "sellers_in_credit": (closing > 0).cast("int") - (opening > 0).cast("int"),
        "receivable": debit(closing) - debit(opening),
        "sellers_in_debt": (closing < 0).cast("int") - (opening < 0).cast("int"),
    }
    daily_deltas = (
        balances.filter(col("dt") <= lit(last))
        .groupBy(greatest("dt", lit(first)).alias("since"))
        .agg(*[F.sum(delta).alias(name) for name, delta in deltas.items()])
    )
    daily_deltas = union_all(
        [daily_deltas, calendar_frame(balances.sparkSession, [first], "since")]
    )
    effective_day = explode(sequence(unix_date("since"), unix_date(lit(last))))
    return (
        daily_deltas.withColumn("day", effective_day)
        .groupBy(date_from_unix_date("day").alias("dt"))
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in deltas])
    )


def flow_cube(events: DataFrame) -> DataFrame:
    """Build a cube of flows by month, event type and source; ``rolled_up`` is the grouping ID.

    The cube expands its input eightfold, so events are pre-aggregated by seller and dimensions.
    """
    dimensions = ["month_start", "event_type", "source_system"]
    seller_totals = (
        events.withColumn("month_start", _event_month())
        .groupBy(*dimensions, "seller_id")
        .agg(
            count("*").alias("events"),
            total(credit()).alias("credits"),
            total(debit()).alias("debits"),
        )
    )
    measures = {
        "event_count": F.sum("events"),
        "sellers": count_distinct("seller_id"),
        "inflow": total("credits"),
        "outflow": total("debits"),
        "net_change": total("credits") - total("debits"),
    }
    cube = seller_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return cube.select("rolled_up", *dimensions, *measures)


def rank_sellers_by_inflow(events: DataFrame) -> DataFrame:
    """Rank sellers by inflow within each month, with individual and cumulative shares."""
    monthly_inflow = (
        events.filter(col("signed_amount") > 0)
        .groupBy(_event_month().alias("month_start"), "seller_id")
        .agg(total("signed_amount").alias("inflow"))
    )
    ranked = apply_window_scans(
        monthly_inflow.withColumn("largest_first", -col("inflow")),
        keys=["month_start"],
        order=["largest_first", "seller_id"],
        inflow_rank=row_number(),
        inflow_so_far=running_sum("inflow"),
        month_inflow=key_total("inflow"),
    )
    return ranked.select(
        *monthly_inflow.columns,
        "inflow_rank",
        share("inflow", "month_inflow").alias("inflow_share"),
        share("inflow_so_far", "month_inflow").alias("cumulative_share"),
    )
