"""Jobs that build and test the layers downstream of the raw table."""

from dataclasses import asdict, dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, max_by
from pyspark.sql.types import DateType, LongType, StringType

from tallyhouse.frames import empty_frame, union_all
from tallyhouse.functions.dates import DAY, month_range, next_month
from tallyhouse.functions.predicates import is_stageable
from tallyhouse.operators.balances import (
    balances_from_openings,
    daily_balances,
    daily_flows,
    daily_balances_with_holds,
    hold_reason,
)
from tallyhouse.operators.data_tests import run_model_tests
from tallyhouse.operators.staging import stage_bookings, stage_events
from tallyhouse.operators.statements import compute_monthly_opening_balances
from tallyhouse.plans.id_index import IdIndex
from tallyhouse.plans.warehouse import DailyMart, Warehouse
from tallyhouse.schema import (
    EVENT_SCHEMA,
    MART_COLUMNS,
    MART_SCHEMA,
    MAX_AMOUNT,
    TOTAL_TYPE,
    build_schema,
)
from tallyhouse.sources.buckets import Buckets
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import PartitionedTable, SnapshotTable

OPENING_BALANCE_SCHEMA = build_schema(
    window_start=DateType(), seller_id=StringType(), opening_balance=TOTAL_TYPE
)
_INDEX_FOLDER = "staging/event_ids"


@dataclass(frozen=True)
class Models:
    """The staging and mart models, or the subsets recomputed by an incremental refresh."""

    staging: DataFrame
    mart: DataFrame

    def test_results(self) -> DataFrame:
        return run_model_tests(self.staging, self.mart)


def stored_models(warehouse: Warehouse) -> Models:
    """Return the full staging and mart models from their catalog views."""
    spark = warehouse.spark
    if not spark.catalog.tableExists(warehouse.mart_name):
        warehouse.register()
    return Models(spark.table(warehouse.staging_name), spark.table(warehouse.mart_name))


def materialize_staged_events(raw: DataFrame) -> DataFrame:
    """Materialize staged events for reuse, preserving their hash partitioning by ``event_id``."""
    buckets = Buckets.lasting(raw.sparkSession, "event_id")
    return buckets.materialize(stage_events(raw), "staged", gather=False)


def rebuild_mart(warehouse: Warehouse, index_ids: bool = False) -> Models:
    """Recompute the mart from the entire raw table and register the views.

    The mart and its tests share one staging pass. ``index_ids`` builds the ID index for refreshes.
    """
    events = materialize_staged_events(warehouse.raw.read())
    index = (
        asdict(IdIndex.of(events, warehouse.path(_INDEX_FOLDER))) if index_ids else None
    )
    warehouse.mart.replace(daily_balances(events), id_index=index)
    warehouse.register()
    return Models(events, warehouse.mart.read())


def get_refresh_openings_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of opening balances used by each incremental refresh."""
    path = warehouse.path("dwh/refresh_openings")
    return PartitionedTable(
        warehouse.spark, path, OPENING_BALANCE_SCHEMA, "window_start", ["seller_id"]
    )


def refresh_mart(warehouse: Warehouse) -> Models:
    """Refresh the mart incrementally, starting from the earliest day changed by a load.

    Deduplication keeps the earliest record per ID, so a change cannot affect an earlier day. The
    only historical state needed is each seller's balance and the event IDs already seen.
    """
    spark = warehouse.spark
    day = warehouse.changed_since()
    if day == date.min or warehouse.mart.table.latest() is None:
        return rebuild_mart(warehouse, index_ids=True)
    if day is None:
        return Models(empty_frame(spark, EVENT_SCHEMA), empty_frame(spark, MART_SCHEMA))

    opening_balances = _materialize_opening_balances(warehouse, day)
    index = _get_or_build_id_index(warehouse)
    recent = stage_events(warehouse.raw.read().filter(col("dt") >= lit(day)))
    events = materialize(index.not_taken_before(day, recent), "recent-events")
    index = index.replaced_from(day, events)
    balances = balances_from_openings(daily_flows(events), opening_balances).select(
        *MART_COLUMNS
    )
    warehouse.mart.replace(
        balances, day, openings_day=day.isoformat(), id_index=asdict(index)
    )
    warehouse.register()
    return Models(events, warehouse.mart.read(first=day))


def _materialize_opening_balances(warehouse: Warehouse, day: date) -> DataFrame:
    """Store each seller's balance at the start of ``day`` and read it back.

    The current mart's opening balances remain valid. Unless they are dated after ``day``, they
    serve as a checkpoint of the mart's history, so a daily refresh reads only recent months.
    """
    table = get_refresh_openings_table(warehouse)
    mart = warehouse.mart
    checkpoint_iso = mart.table.latest().note.get("openings_day")
    checkpoint_day = checkpoint_iso and date.fromisoformat(checkpoint_iso)
    if (
        not checkpoint_day
        or checkpoint_day > day
        or not table.has_partition(checkpoint_day)
    ):
        history = mart.read(before=day)
    elif checkpoint_day < day:
        checkpoint_balances = table.read_partitions([checkpoint_day]).select(
            "seller_id",
            date_sub("window_start", 1).alias("dt"),
            col("opening_balance").alias("running_balance"),
        )
        history = union_all(
            [checkpoint_balances, mart.read(checkpoint_day, before=day)]
        )
    else:
        return table.read_partitions([day])

    balance = max_by("running_balance", "dt").alias("opening_balance")
    opening_balances = (
        history.groupBy("seller_id").agg(balance).withColumn("window_start", lit(day))
    )
    table.replace_partitions(opening_balances, clear=[day])
    return table.read_partitions([day])


def _get_or_build_id_index(warehouse: Warehouse) -> IdIndex:
    """Return the current mart's event ID index, building it if the mart has none."""
    if index_metadata := warehouse.mart.table.latest().note.get("id_index"):
        return IdIndex(**index_metadata)
    by_id = warehouse.raw.read().filter(is_stageable()).groupBy("event_id")
    return IdIndex.of(
        by_id.agg(F.min("event_ts").alias("event_ts")), warehouse.path(_INDEX_FOLDER)
    )


def get_monthly_openings_table(warehouse: Warehouse) -> PartitionedTable:
    schema = build_schema(
        OPENING_BALANCE_SCHEMA, events_before=LongType(), last_dt=DateType()
    )
    path = warehouse.path("dwh/monthly_openings")
    return PartitionedTable(
        warehouse.spark, path, schema, "window_start", ["seller_id"]
    )


def close_months(warehouse: Warehouse, raw: DataFrame, start: date, end: date) -> None:
    """Store the next month's opening balances for each month from ``start`` through ``end``."""
    window_starts = [next_month(month) for month in month_range(start, end)]
    balances = compute_monthly_opening_balances(
        stage_bookings(raw, through=window_starts[-1] - DAY), start, end
    )
    get_monthly_openings_table(warehouse).replace_partitions(
        balances, clear=window_starts
    )


class ValidatedMart:
    """A balance mart that quarantines events with missing or out-of-range amounts."""

    def __init__(self, warehouse: Warehouse):
        self.mart = DailyMart(
            warehouse.spark,
            warehouse.path("dwh/guarded_balance_daily"),
            build_schema(MART_SCHEMA, held_events=LongType(), held_amount=TOTAL_TYPE),
        )
        self.held = SnapshotTable(
            warehouse.spark,
            warehouse.path("quarantine/held_events"),
            build_schema(EVENT_SCHEMA, reason=StringType()),
        )

    def rebuild(self, raw: DataFrame, limit: Decimal = MAX_AMOUNT) -> None:
        events = materialize(stage_events(raw), "staged")
        self.held.publish(
            events.withColumn("reason", hold_reason(limit)).dropna(subset="reason")
        )
        self.mart.replace(daily_balances_with_holds(events, limit))
