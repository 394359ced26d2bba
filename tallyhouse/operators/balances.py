"""Daily flows and running balances.

Events are aggregated per account and day before any window function runs. A window partition
therefore holds at most one row per calendar day, however many events the account has.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from tallyhouse.frames import explode_structs, union_all
from tallyhouse.functions.dates import utc_midnight, utc_day
from tallyhouse.functions.money import credit, debit, flow_totals, coalesce_zero, total
from tallyhouse.functions.predicates import is_implausible, is_stageable
from tallyhouse.operators.staging import BOOKED_COLUMNS, BOOKING_COLUMNS
from tallyhouse.schema import MAX_AMOUNT, TOTAL_TYPE

SELLER_KEY = ("seller_id",)


def daily_window(account: Sequence[str] = SELLER_KEY) -> WindowSpec:
    return Window.partitionBy(*account).orderBy("dt")


def cumulative_window(account: Sequence[str] = SELLER_KEY) -> WindowSpec:
    return daily_window(account).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def aggregate_daily(
    events: DataFrame, *aggregates: Column, account: Sequence[str] = SELLER_KEY
) -> DataFrame:
    """Compute ``aggregates`` per UTC day (``dt``) and account."""
    return events.groupBy(utc_day("event_ts").alias("dt"), *account).agg(*aggregates)


def daily_flows(events: DataFrame, account: Sequence[str] = SELLER_KEY) -> DataFrame:
    return aggregate_daily(events, *flow_totals(), account=account)


def with_running_balance(
    daily: DataFrame, account: Sequence[str] = SELLER_KEY
) -> DataFrame:
    balance = F.sum("net_change").over(cumulative_window(account))
    return daily.withColumn("running_balance", balance.cast(TOTAL_TYPE))


def daily_balances(events: DataFrame, account: Sequence[str] = SELLER_KEY) -> DataFrame:
    """Return inflow, outflow, net change and closing balance per account and day with events."""
    return with_running_balance(daily_flows(events, account), account)


def hold_reason(max_amount: Decimal = MAX_AMOUNT) -> Column:
    """Return the reason to put an event on hold, or null if its amounts are valid."""
    is_missing = col("amount").isNull() | col("signed_amount").isNull()
    is_out_of_range = is_implausible("amount", max_amount) | is_implausible(
        "signed_amount", max_amount
    )
    return when(is_missing, "missing_amount").when(
        is_out_of_range, "amount_out_of_range"
    )


def daily_balances_with_holds(
    events: DataFrame, max_amount: Decimal = MAX_AMOUNT
) -> DataFrame:
    """Return daily balances from valid events, with the count and sum of events on hold."""
    is_held = hold_reason(max_amount).isNotNull()
    daily = aggregate_daily(
        events,
        *flow_totals(when(~is_held, col("signed_amount"))),
        count_if(is_held).alias("held_events"),
        total("signed_amount", where=is_held).alias("held_amount"),
    )
    return with_running_balance(daily)


def balances_from_openings(daily: DataFrame, openings: DataFrame) -> DataFrame:
    """Add the effective ``window_start`` and a running balance starting from its opening balance.

    Opening balances are unioned with the daily flows and sorted before the day they take effect, so
    the as-of lookup runs in the same window pass and needs no join.
    """
    opening_rows = openings.select(
        "seller_id", col("window_start").alias("dt"), "window_start", "opening_balance"
    )
    is_daily_row = col("window_start").isNull()
    window = Window.partitionBy("seller_id").orderBy("dt", is_daily_row)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    timeline = union_all([daily, opening_rows])
    timeline = timeline.withColumn(
        "from_zero", coalesce_zero(F.sum("net_change").over(window))
    )
    offset = (col("opening_balance") - col("from_zero")).alias("shift")
    latest_opening = last(
        when(~is_daily_row, struct("window_start", offset)), ignorenulls=True
    )
    balance = (col("from_zero") + coalesce_zero("opening.shift")).cast(TOTAL_TYPE)
    return (
        timeline.withColumn("opening", latest_opening.over(window))
        .filter(is_daily_row)
        .select(
            *daily.columns, "opening.window_start", balance.alias("running_balance")
        )
    )


def calendar_balances(
    balances: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return balances for every day in the inclusive range, forward-filling days without events."""
    span_start = greatest("dt", lit(start_date))
    span_end = least(date_sub(lead("dt").over(daily_window()), 1), lit(end_date))
    spans = balances.withColumns({"start": span_start, "end": span_end}).filter(
        "start <= end"
    )
    days = spans.withColumn(
        "day", explode(sequence(unix_date("start"), unix_date("end")))
    )
    has_events = col("day") == unix_date("dt")
    return days.select(
        "seller_id",
        date_from_unix_date("day").alias("dt"),
        has_events.alias("has_events"),
        coalesce_zero(when(has_events, col("net_change"))).alias("net_change"),
        "running_balance",
    )


def restatements(raw_events: DataFrame, close_date: date) -> DataFrame:
    """Return the days before ``close_date`` restated by late rows loaded on or after that date.

    Both versions of the mart are computed with one scan and one shuffle of the events.
    """
    cutoff = lit(utc_midnight(close_date))
    record = struct(*BOOKING_COLUMNS)
    record_at_close = when(col("loaded_at") < cutoff, record)
    deduplicated = (
        raw_events.filter(is_stageable() & (col("event_ts") < cutoff))
        .groupBy("event_id")
        .agg(F.min(record_at_close).alias("old"), F.min(record).alias("new"))
    )

    def build_entry(version: str, in_old: Column, in_new: Column) -> Column:
        fields = [col(version)[name].alias(name) for name in BOOKED_COLUMNS]
        return struct(*fields, in_old.alias("in_old"), in_new.alias("in_new"))

    is_unchanged = col("old").eqNullSafe(col("new"))
    superseded = when(
        col("old").isNotNull() & ~is_unchanged,
        build_entry("old", lit(True), lit(False)),
    )
    entries = explode_structs(
        deduplicated, [build_entry("new", is_unchanged, lit(True)), superseded]
    )

    def sum_flows(version: str) -> Column:
        in_version = col(f"in_{version}")
        inflow = total(credit(), where=in_version)
        outflow = total(debit(), where=in_version)
        totals = struct(inflow.alias("inflow"), (inflow - outflow).alias("net"))
        return when(bool_or(in_version), totals).alias(version)

    def running_balance(version: str) -> Column:
        return when(
            col(version).isNotNull(), F.sum(f"{version}.net").over(cumulative_window())
        )

    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") != col("new"), "flows")
        .when(col("old_balance") != col("new_balance"), "carried")
    )
    return (
        aggregate_daily(entries, sum_flows("old"), sum_flows("new"))
        .withColumns(
            {
                "old_balance": running_balance("old"),
                "new_balance": running_balance("new"),
            }
        )
        .select(
            "seller_id",
            "dt",
            change_kind.alias("change_kind"),
            col("old.net").alias("old_net"),
            col("new.net").alias("new_net"),
            "old_balance",
            "new_balance",
        )
        .filter(col("change_kind").isNotNull())
    )
