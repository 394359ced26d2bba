"""Streaming jobs that incrementally maintain staging and balances, with no limit on late data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, struct, when
from pyspark.sql.types import DateType, LongType, StringType, StructType

from tallyhouse.frames import union_all
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.operators.balances import cumulative_window
from tallyhouse.operators.changes import changes_to_signed_entries, flow_adjustments
from tallyhouse.operators.staging import (
    BOOKED_COLUMNS,
    BOOKING_COLUMNS,
    NON_BOOKING_COLUMNS,
)
from tallyhouse.schema import (
    EVENT_BODY_COLUMNS,
    EVENT_SCHEMA,
    MART_COLUMNS,
    MART_KEY,
    MART_SCHEMA,
    TOTAL_TYPE,
    build_schema,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import DELETED, KeyedTable
from tallyhouse.streaming.dedup import deduplicate_by_key, stage_event_updates
from tallyhouse.streaming.job import StreamJob, UpsertJob
from tallyhouse.streaming.reach import build_lookback_filters

# Sentinel date: every seller has a row here, with or without events, holding its latest balance.
_MAX_DATE = date.max


class LiveStaging(UpsertJob):
    """Maintains one row per event, replacing it when an earlier version arrives late."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = KeyedTable(
            spark, f"{root}/events", EVENT_SCHEMA, key=["event_id"], bucketed=True
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return stage_event_updates(stream, self.stamp, EVENT_BODY_COLUMNS)


class LiveBalances(StreamJob):
    """Incrementally updates the daily balance mart to match a full rebuild after every batch.

    Each batch is aggregated into adjustments per seller and day: newly selected event versions
    minus the versions they supersede. The mart is read only for the affected sellers, each from its
    earliest adjusted day, and only changed rows are written.

    No batch scans the event history. The superseded version is the event's first, which comes from
    streaming state, unless the event is one of the few already recorded in ``corrections``.
    """

    unread_columns = NON_BOOKING_COLUMNS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        booking_schema = StructType(
            [EVENT_SCHEMA[name] for name in ("event_id", *BOOKED_COLUMNS)]
        )
        self.corrections = KeyedTable(
            spark, f"{root}/corrections", booking_schema, key=["event_id"]
        )
        mart_schema = build_schema(MART_SCHEMA, events=LongType())
        self.mart = KeyedTable(
            spark, f"{root}/mart", mart_schema, key=MART_KEY, month_of="dt"
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return stage_event_updates(stream, self.stamp, BOOKING_COLUMNS, with_first=True)

    def prepare(self, df: DataFrame) -> DataFrame:
        is_correction = col("first").isNotNull()
        first_version = struct(
            *[col("first")[name].alias(name) for name in BOOKED_COLUMNS]
        )
        correction = when(
            is_correction,
            struct("event_id", *BOOKED_COLUMNS, first_version.alias("first")),
        )
        entries = df.withColumns({"sign": lit(1), "correction": correction})
        return flow_adjustments(entries, account=["seller_id", "correction"])

    def apply(self, df: DataFrame, batch_id: int) -> None:
        new_corrections = df.dropna(subset="correction").select("correction.*")
        last_version = struct(*BOOKED_COLUMNS).alias("last")
        prior_corrections = self.corrections.read(batch_id).select(
            "event_id", last_version
        )
        superseded = new_corrections.join(prior_corrections, "event_id", "left").select(
            coalesce("last", "first").alias("copy"), lit(-1).alias("sign")
        )
        reversals = flow_adjustments(superseded.select("copy.*", "sign"))
        adjustments = df.drop("correction").unionByName(reversals)
        self.mart.upsert(self._restated(adjustments, batch_id), batch_id)
        self.corrections.upsert(new_corrections, batch_id)

    def _restated(self, adjustments: DataFrame, batch_id: int) -> DataFrame:
        sellers = adjustments.groupBy("seller_id").agg(F.min("dt").alias("since"))
        sellers = materialize(sellers, "adjusted-sellers")
        is_affected = col("dt") >= col("since")
        existing = self.mart.lookup(
            sellers, batch_id, is_affected, parts=build_lookback_filters(sellers)
        )
        sentinel_rows = sellers.select("seller_id", lit(_MAX_DATE).alias("dt"))
        daily_df = (
            union_all([existing, adjustments, sentinel_rows])
            .groupBy(*MART_KEY)
            .agg(
                F.sum(coalesce_zero("events") + coalesce_zero("event_delta")).alias(
                    "events"
                ),
                total(coalesce("inflow", "inflow_delta")).alias("inflow"),
                total(coalesce("outflow", "outflow_delta")).alias("outflow"),
                F.max(col("running_balance") - col("net_change")).alias(
                    "stored_opening"
                ),
                F.max("running_balance").alias("stored_balance"),
                (count("event_delta") > 0).alias("is_adjusted"),
            )
            .withColumn("net_change", col("inflow") - col("outflow"))
        )
        unbounded_window = cumulative_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        opening_balance = coalesce_zero(
            first("stored_opening", ignorenulls=True).over(unbounded_window)
        )
        daily_df = daily_df.withColumn(
            "running_balance",
            opening_balance + F.sum("net_change").over(cumulative_window()),
        )
        balance_changed = ~col("running_balance").eqNullSafe(col("stored_balance"))
        should_delete = (col("events") == 0) & (col("dt") != lit(_MAX_DATE))
        return daily_df.filter(col("is_adjusted") | balance_changed).withColumn(
            DELETED, should_delete
        )

    def result(self) -> DataFrame:
        return self.mart.read().filter(col("events") > 0).select(*MART_COLUMNS)


class ChangeAdjustments(StreamJob):
    """Aggregates a stream of CDC records into flow adjustments per seller and day."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = build_schema(
            seller_id=StringType(),
            dt=DateType(),
            event_delta=LongType(),
            inflow_delta=TOTAL_TYPE,
            outflow_delta=TOTAL_TYPE,
            net_delta=TOTAL_TYPE,
        )
        self.adjustments = KeyedTable(
            spark, f"{root}/adjustments", schema, key=MART_KEY, month_of="dt"
        )

    def track(self, stream: DataFrame) -> DataFrame:
        dedup_key = ["change_id", "sign", *BOOKED_COLUMNS]
        return deduplicate_by_key(
            changes_to_signed_entries(stream), self.stamp, dedup_key
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return flow_adjustments(df)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self.adjustments.accumulate(df, batch_id)

    def result(self) -> DataFrame:
        return self.adjustments.read()
