"""Entry-level ledger reports, computed in order of event time and then event id."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.functions.predicates import is_type
from tallyhouse.operators.ordered import (
    lead_value,
    last_non_null,
    row_number,
    running_sum,
    apply_window_scans,
)
from tallyhouse.schema import TOTAL_TYPE

ENTRY_ORDER = ("event_ts", "event_id")


def _select_entries(events: DataFrame, *extra_columns: Column) -> DataFrame:
    signed_amount = coalesce_zero("signed_amount").alias("signed_amount")
    return events.select(
        "event_id", "seller_id", "event_ts", signed_amount, *extra_columns
    )


def entry_balances(events: DataFrame) -> DataFrame:
    """Return each event with its per-seller entry number and the resulting running balance."""
    entries = apply_window_scans(
        _select_entries(events),
        keys=["seller_id"],
        order=ENTRY_ORDER,
        entry_no=row_number(),
        balance_after=running_sum("signed_amount"),
    )
    balance_after = col("balance_after").cast(TOTAL_TYPE)
    overdraws = (balance_after < 0) & (balance_after >= col("signed_amount"))
    return entries.select(
        "event_id",
        "seller_id",
        "event_ts",
        "entry_no",
        balance_after.alias("balance_after"),
        overdraws.alias("overdraws"),
    )


def payout_cycles(events: DataFrame) -> DataFrame:
    """Return each payout with the earnings since the previous one.

    Events after a seller's last payout form an open cycle.
    """
    is_payout = col("is_payout")
    entries = apply_window_scans(
        _select_entries(events, is_type("payout").alias("is_payout")),
        keys=["seller_id"],
        order=ENTRY_ORDER,
        payouts_so_far=running_sum(is_payout.cast("int")),
        balance=running_sum("signed_amount"),
    )
    cycle_no = col("payouts_so_far") + (~is_payout).cast("int")

    def get_payout_value(value: Column) -> Column:
        return F.max(when(is_payout, value))

    return entries.groupBy("seller_id", cycle_no.alias("cycle_no")).agg(
        F.min("event_ts").alias("started_at"),
        count("*").alias("event_count"),
        total("signed_amount", where=~is_payout).alias("earned"),
        get_payout_value(col("event_id")).alias("payout_event_id"),
        get_payout_value(col("event_ts")).alias("paid_at"),
        get_payout_value(-col("signed_amount")).cast(TOTAL_TYPE).alias("paid"),
        max_by("balance", struct(*ENTRY_ORDER)).cast(TOTAL_TYPE).alias("balance_after"),
    )


def allocate_outflows_fifo(events: DataFrame) -> DataFrame:
    """Allocate each outflow to the inflows that funded it, in FIFO order.

    A seller's inflows form consecutive intervals of cumulative amount, as do its outflows. Their
    endpoints define segments that each fall within one outflow and at most one inflow. Scanning
    the endpoints in descending order assigns both to every segment, which avoids a range join
    between inflows and outflows.
    """
    is_inflow = col("is_inflow")
    nonzero_events = events.filter(col("signed_amount") != 0)
    endpoints = apply_window_scans(
        _select_entries(nonzero_events, (col("signed_amount") > 0).alias("is_inflow")),
        keys=["seller_id", "is_inflow"],
        order=ENTRY_ORDER,
        end=running_sum(F.abs("signed_amount")),
    )
    endpoints = endpoints.select(
        "seller_id",
        "is_inflow",
        "event_id",
        utc_day("event_ts").alias("dt"),
        (-col("end")).alias("depth"),
    )
    event_ref = struct("event_id", "dt")
    segments = apply_window_scans(
        endpoints,
        keys=["seller_id"],
        order=["depth", "is_inflow"],
        next_depth=lead_value(col("depth")),
        inflow=last_non_null(when(is_inflow, event_ref)),
        outflow=last_non_null(when(~is_inflow, event_ref)),
    )
    allocated = (coalesce_zero("next_depth") - col("depth")).cast(TOTAL_TYPE)
    return segments.filter(col("outflow").isNotNull() & (allocated > 0)).select(
        "seller_id",
        col("outflow.event_id").alias("outflow_event_id"),
        col("inflow.event_id").alias("inflow_event_id"),
        allocated.alias("allocated"),
        datediff("outflow.dt", "inflow.dt").alias("days_held"),
    )


def sample_monetary_units(events: DataFrame, interval: Decimal) -> DataFrame:
    """Return the events at which cumulative ledger turnover reaches a multiple of ``interval``."""
    if interval <= 0:
        raise ValueError("the sampling interval must be positive")
    abs_amount = F.abs("signed_amount")
    entries = apply_window_scans(
        _select_entries(
            events.filter(col("signed_amount") != 0), lit(True).alias("whole_ledger")
        ),
        keys=["whole_ledger"],
        order=ENTRY_ORDER,
        turnover=running_sum(abs_amount),
    )

    def count_sample_points(turnover: Column) -> Column:
        return call_function("div", turnover, lit(interval))

    turnover = col("turnover").cast(TOTAL_TYPE)
    hits = count_sample_points(turnover) - count_sample_points(turnover - abs_amount)
    return entries.select(
        "event_id",
        "seller_id",
        "event_ts",
        "signed_amount",
        turnover.alias("cumulative_amount"),
        hits.alias("hits"),
    ).filter(col("hits") > 0)
