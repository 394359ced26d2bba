"""Staging: deduplicate at-least-once deliveries into one row per event.

For each event ID, the valid record with the earliest ``event_ts`` is kept. Ties are broken by the
other columns in table order (ascending, nulls first), so the result is independent of arrival order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, struct, try_element_at, when

from tallyhouse.functions.dates import DAY, utc_midnight
from tallyhouse.functions.predicates import is_stageable
from tallyhouse.schema import DIRECTION_BY_EVENT_TYPE, EVENT_BODY_COLUMNS

# The event columns needed to compute balances.
BOOKED_COLUMNS = ("event_ts", "seller_id", "signed_amount")
# Columns after signed_amount only break ties between duplicates with the same effect on balances.
BOOKING_COLUMNS = EVENT_BODY_COLUMNS[: EVENT_BODY_COLUMNS.index("signed_amount") + 1]
NON_BOOKING_COLUMNS = EVENT_BODY_COLUMNS[len(BOOKING_COLUMNS) :]


def stage_events(raw: DataFrame) -> DataFrame:
    """Return valid, deduplicated events with all nine columns."""
    return _deduplicate_events(raw, EVENT_BODY_COLUMNS)


def stage_bookings(raw: DataFrame, through: date | None = None) -> DataFrame:
    """Return staged events, pruning ``direction`` and ``source_system`` from the scan.

    ``through`` is an optional inclusive end date. Deduplication keeps the earliest record, so the
    filter can safely be pushed down to the scan.
    """
    return _deduplicate_events(
        filter_date_range(raw, None, through) if through else raw, BOOKING_COLUMNS
    )


def filter_date_range(raw: DataFrame, first: date | None, last: date) -> DataFrame:
    """Filter to UTC days ``first`` (optional) through ``last``, pruning ``dt`` partitions if present."""
    day, event_ts = col("dt"), col("event_ts")
    day_filter = day <= lit(last)
    time_filter = event_ts < lit(utc_midnight(last + DAY))
    if first:
        day_filter = day_filter & (day >= lit(first))
        time_filter = time_filter & (event_ts >= lit(utc_midnight(first)))
    return raw.filter(day_filter & time_filter if "dt" in raw.columns else time_filter)


def _deduplicate_events(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Partial aggregation reduces a heavily duplicated ID to one row per task before the shuffle.
    earliest = F.min(struct(*columns)).alias("winner")
    return (
        raw.filter(is_stageable())
        .groupBy("event_id")
        .agg(earliest)
        .select("event_id", "winner.*")
    )


def staging_view_sql(raw_table: str) -> str:
    """Return the Spark SQL equivalent of ``stage_events``, for use as a catalog view."""
    return f"""
        SELECT event_id, winner.* FROM (
            SELECT event_id, min(struct({", ".join(EVENT_BODY_COLUMNS)})) AS winner
            FROM {raw_table}
            WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND seller_id <> ''
            GROUP BY event_id
        )"""


def derive_signed_amounts(events: DataFrame) -> DataFrame:
    """Derive direction and signed amount from the event type and compare them with the source."""

    def matches_expected(actual: str, expected: Column) -> Column:
        return when(expected.isNotNull(), col(actual).eqNullSafe(expected))

    direction_map = create_map(
        *[lit(item) for pair in DIRECTION_BY_EVENT_TYPE.items() for item in pair]
    )
    direction = try_element_at(direction_map, col("event_type"))
    signed_amount = when(direction == "in", col("amount")).when(
        direction == "out", -col("amount")
    )
    return events.select(
        "event_id",
        direction.alias("expected_direction"),
        signed_amount.alias("expected_signed_amount"),
        matches_expected("direction", direction).alias("direction_agrees"),
        matches_expected("signed_amount", signed_amount).alias("amount_agrees"),
    )
