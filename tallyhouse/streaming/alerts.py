"""Streaming jobs that monitor seller accounts for overdrafts, rapid payouts and refund bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, StringType, TimestampType

from tallyhouse.frames import union_all
from tallyhouse.functions.dates import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    time_bucket,
)
from tallyhouse.functions.money import total
from tallyhouse.functions.predicates import is_stageable, is_type
from tallyhouse.operators.ordered import running_sum, apply_window_scans
from tallyhouse.operators.staging import BOOKING_COLUMNS, NON_BOOKING_COLUMNS
from tallyhouse.schema import TOTAL_TYPE, build_schema
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import AppendTable, KeyedTable, difference
from tallyhouse.streaming.dedup import deduplicate_by_key, deduplicate_versions
from tallyhouse.streaming.job import OrderedJob, StreamJob, is_out_of_order
from tallyhouse.streaming.reach import build_lookback_filters


class OverdraftAlerts(OrderedJob):
    """Alerts when a seller's live balance drops below zero or recovers.

    Only the first delivery of an event id is counted, so alerts never need to be retracted.
    Transactions that arrive out of ``loaded_at`` order are applied just after the high-water mark
    and recorded in ``out_of_order``.
    """

    unread_columns = NON_BOOKING_COLUMNS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        alert_schema = build_schema(
            seller_id=StringType(),
            loaded_at=TimestampType(),
            alert_kind=StringType(),
            balance_before=TOTAL_TYPE,
            balance_after=TOTAL_TYPE,
        )
        self.alerts = AppendTable(spark, f"{root}/alerts", alert_schema)
        self.balances = KeyedTable(
            spark,
            f"{root}/balances",
            build_schema(seller_id=StringType(), net=TOTAL_TYPE),
            key=["seller_id"],
        )
        late_schema = build_schema(
            seller_id=StringType(), loaded_at=TimestampType(), net=TOTAL_TYPE
        )
        self.out_of_order = AppendTable(spark, f"{root}/out_of_order", late_schema)

    def track(self, stream: DataFrame) -> DataFrame:
        valid = stream.filter(is_stageable())
        delivery = struct("loaded_at", *BOOKING_COLUMNS)
        first_deliveries = deduplicate_by_key(
            valid, self.stamp, ["event_id"], delivery=delivery
        )
        return first_deliveries.select("delivery.*")

    def prepare(self, df: DataFrame) -> DataFrame:
        by_timestamp = df.groupBy("seller_id", "loaded_at", "reached")
        return by_timestamp.agg(total("signed_amount").alias("net"))

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self.out_of_order.append(df.filter(is_out_of_order()), batch_id)
        is_late = coalesce(col("loaded_at") <= col("reached"), lit(False))
        adjusted_ts = timestamp_micros(unix_micros("reached") + 1).alias("loaded_at")
        late_by_seller = df.filter(is_late).groupBy("seller_id", adjusted_ts)
        deltas = [
            df.filter(~is_late).drop("reached"),
            late_by_seller.agg(total("net").alias("net")),
        ]

        sellers = materialize(
            df.groupBy("seller_id").agg(total("net").alias("net")), "sellers"
        )
        # Opening balances have a null loaded_at, so they sort before the seller's new transactions.
        opening_balances = self.balances.lookup(sellers.select("seller_id"), batch_id)
        timeline = apply_window_scans(
            union_all([*deltas, opening_balances]),
            keys=["seller_id"],
            order=["loaded_at"],
            balance_after=running_sum("net"),
        )
        before = col("balance_after") - col("net")
        after = col("balance_after")
        crossings = timeline.filter(
            col("loaded_at").isNotNull() & ((before < 0) != (after < 0))
        )
        alert_kind = when(after < 0, "overdrawn").otherwise("recovered")
        alerts = crossings.withColumns(
            {"alert_kind": alert_kind, "balance_before": before}
        )
        self.alerts.append(alerts, batch_id)
        self.balances.accumulate(sellers, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class PayoutVelocity(StreamJob):
    """Finds sliding windows in which a seller has at least ``min_payouts`` payouts."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_payouts: int = 3,
        length: timedelta = HOUR,
        slide: timedelta = 15 * MINUTE,
    ):
        super().__init__(spark, root)
        self.min_payouts = min_payouts
        self.length = length
        self.slide = slide
        schema = build_schema(
            seller_id=StringType(),
            window_start=TimestampType(),
            payouts=LongType(),
            paid=TOTAL_TYPE,
        )
        key = ["seller_id", "window_start"]
        self.windows = KeyedTable(
            spark, f"{root}/windows", schema, key=key, month_of=key[1]
        )
        self.alerts = KeyedTable(spark, f"{root}/alerts", schema, key=key)

    def track(self, stream: DataFrame) -> DataFrame:
        return deduplicate_versions(stream.filter(is_type("payout")), self.stamp)

    def prepare(self, df: DataFrame) -> DataFrame:
        length, slide = (
            f"{to_micros(span)} microseconds" for span in (self.length, self.slide)
        )
        return (
            df.groupBy("seller_id", F.window("event_ts", length, slide))
            .agg(count("*").alias("payouts"), (-total("signed_amount")).alias("paid"))
            .select(
                "seller_id",
                col("window.start").alias("window_start"),
                "payouts",
                "paid",
            )
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self.windows.accumulate(df, batch_id)
        updated_windows = self.windows.written_by(batch_id)
        self.alerts.upsert(
            updated_windows.filter(col("payouts") >= self.min_payouts), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class RefundBursts(StreamJob):
    """Sessionizes each seller's refunds and reports sessions with at least ``min_refunds``.

    Consecutive refunds in a session are at most ``gap`` apart. Smaller sessions are stored too,
    since a late refund can extend one or merge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_refunds: int = 3,
        gap: timedelta = 30 * MINUTE,
    ):
        super().__init__(spark, root)
        self.min_refunds, self.gap = min_refunds, gap
        schema = build_schema(
            seller_id=StringType(),
            first_ts=TimestampType(),
            last_ts=TimestampType(),
            refunds=LongType(),
            refunded=TOTAL_TYPE,
        )
        key = ["seller_id", "first_ts"]
        self.runs = KeyedTable(
            spark, f"{root}/runs", schema, key=key, month_of="last_ts"
        )
        self.bursts = KeyedTable(spark, f"{root}/bursts", schema, key=key)

    def track(self, stream: DataFrame) -> DataFrame:
        return deduplicate_versions(stream.filter(is_type("refund")), self.stamp)

    def prepare(self, df: DataFrame) -> DataFrame:
        refunds = df.select(
            "seller_id",
            col("event_ts").alias("first_ts"),
            col("event_ts").alias("last_ts"),
            lit(1).alias("refunds"),
            (-col("signed_amount")).alias("refunded"),
        )
        # Refunds in the same gap-sized time bucket always share a session. Pre-aggregating them
        # limits the window function to a few rows per seller and hour, regardless of volume.
        return _merged(refunds.withColumn("run", time_bucket("first_ts", self.gap)))

    def apply(self, df: DataFrame, batch_id: int) -> None:
        since = timestamp_micros(unix_micros(F.min("first_ts")) - to_micros(self.gap))
        sellers = df.groupBy("seller_id").agg(since.alias("since"))
        # Safe across row versions: sessions only grow, and tombstones have a null last_ts.
        in_range = coalesce(col("last_ts") >= col("since"), lit(True))
        stored = self.runs.lookup(
            sellers, batch_id, in_range, parts=build_lookback_filters(sellers)
        )
        stored = materialize(stored, "stored-runs")
        merged = self._joined(stored.unionByName(df))
        changes = materialize(difference(stored, merged, self.runs.key), "changed-runs")
        is_below_threshold = coalesce(col("refunds") < self.min_refunds, lit(False))
        self.bursts.upsert(changes.filter(~is_below_threshold), batch_id)
        self.runs.upsert(changes, batch_id)

    def _joined(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy("seller_id").orderBy("first_ts")
        prev_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        df = df.withColumn(
            "starts_run", micros_between(prev_end, "first_ts") > to_micros(self.gap)
        )
        return _merged(df.withColumn("run", count_if("starts_run").over(window)))

    def result(self) -> DataFrame:
        return self.bursts.read()


def _merged(sessions: DataFrame) -> DataFrame:
    return (
        sessions.groupBy("seller_id", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("refunds").alias("refunds"),
            total("refunded").alias("refunded"),
        )
        .drop("run")
    )
