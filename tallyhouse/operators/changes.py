"""Change data capture (CDC): event creates, updates and deletes, ordered by ``change_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from tallyhouse.frames import explode_structs
from tallyhouse.functions.money import credit, debit, total
from tallyhouse.functions.predicates import is_bookable
from tallyhouse.operators.balances import SELLER_KEY, aggregate_daily
from tallyhouse.operators.ordered import (
    lead_value,
    lag_value,
    row_number,
    apply_window_scans,
)
from tallyhouse.schema import AMOUNT_TYPE, build_schema
from tallyhouse.sources.tables import DELETED

CREATE, UPDATE, DELETE = "c", "u", "d"

HISTORY_SCHEMA = build_schema(
    change_id=LongType(),
    event_id=StringType(),
    version_no=LongType(),
    valid_from=TimestampType(),
    valid_to=TimestampType(),
    is_deleted=BooleanType(),
    seller_id=StringType(),
    event_ts=TimestampType(),
    signed_amount=AMOUNT_TYPE,
    chain_broken=BooleanType(),
)


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return the latest state of each changed event, ready to upsert.

    An event is marked for deletion if it was deleted at the source or is no longer bookable.
    """
    latest = (
        changes.filter(col("op").isin(CREATE, UPDATE, DELETE))
        .groupBy("event_id")
        .agg(
            max_by(when(col("op") != DELETE, col("new_row")), "change_id").alias("row")
        )
    )
    return latest.select("event_id", "row.*").withColumn(DELETED, ~is_bookable())


def build_change_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each event. ``chain_broken`` flags a missing change."""
    versions = apply_window_scans(
        changes.distinct(),
        keys=["event_id"],
        order=["change_id"],
        version_no=row_number(),
        valid_to=lead_value(col("changed_at")),
        row_before=lag_value(col("new_row")),
    )
    chain_broken = (col("version_no") > 1) & ~col("row_before").eqNullSafe(
        col("old_row")
    )
    return versions.select(
        "change_id",
        "event_id",
        "version_no",
        col("changed_at").alias("valid_from"),
        "valid_to",
        (col("op") == DELETE).alias("is_deleted"),
        "new_row.seller_id",
        "new_row.event_ts",
        "new_row.signed_amount",
        chain_broken.alias("chain_broken"),
    )


def changes_to_signed_entries(changes: DataFrame) -> DataFrame:
    """Split changes into retractions (``sign`` -1) and additions (``sign`` 1) of bookable rows."""

    def build_entry(row_column: str, sign: int) -> Column:
        return struct(col(row_column).alias("row"), lit(sign).alias("sign"))

    entries = explode_structs(
        changes,
        [build_entry("old_row", -1), build_entry("new_row", 1)],
        keep=["change_id"],
    )
    return entries.select("change_id", "sign", "row.*").filter(is_bookable())


def flow_adjustments(
    entries: DataFrame, account: Sequence[str] = SELLER_KEY
) -> DataFrame:
    """Aggregate signed entries into event count and flow deltas per account and day."""
    inflow = total(col("sign") * credit())
    outflow = total(col("sign") * debit())
    return aggregate_daily(
        entries,
        F.sum("sign").alias("event_delta"),
        inflow.alias("inflow_delta"),
        outflow.alias("outflow_delta"),
        (inflow - outflow).alias("net_delta"),
        account=account,
    )
