"""Streaming job that reconciles the source's change log against the live topic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, StringType, TimestampType

from tallyhouse.frames import explode_structs, union_all
from tallyhouse.functions.dates import HOUR, to_micros, time_bucket
from tallyhouse.functions.event_text import json_cells
from tallyhouse.operators.changes import CREATE
from tallyhouse.operators.ordered import last_non_null, running_sum, apply_window_scans
from tallyhouse.schema import build_schema
from tallyhouse.sources.exports import with_parsed_events
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import KeyedTable
from tallyhouse.streaming.job import StreamJob

_SLOT_KEY = ["event_id", "slot"]
_CHANGE_COLUMNS = [*_SLOT_KEY, "change_id", "changed_at"]


class DeliveryAudit(StreamJob):
    """Counts the parseable messages received within ``tolerance`` of each event's creation.

    Either stream may lag arbitrarily far behind, which rules out a watermarked stream-stream join.
    Instead, both sides are stored by event id and ``tolerance``-sized time slot, and each batch
    looks up only its own slots and the adjacent ones.
    """

    def __init__(self, spark: SparkSession, root: str, tolerance: timedelta = HOUR):
        super().__init__(spark, root)
        self.tolerance = tolerance

        def build_table(name: str, id_col: str, **columns) -> KeyedTable:
            schema = build_schema(
                **{id_col: LongType()}, event_id=StringType(), **columns
            )
            schema = build_schema(schema, slot=TimestampType())
            key = [*_SLOT_KEY, id_col]
            return KeyedTable(spark, f"{root}/{name}", schema, key=key, month_of="slot")

        self.messages = build_table(
            "messages", "message_id", received_at=TimestampType()
        )
        self.audit = build_table(
            "audit",
            "change_id",
            changed_at=TimestampType(),
            messages=LongType(),
            first_received_at=TimestampType(),
            status=StringType(),
        )

    @staticmethod
    def merged(changes: DataFrame, messages: DataFrame) -> DataFrame:
        """Union create operations and parseable messages into the job's input stream."""
        created = changes.filter(col("op") == CREATE).select(
            "event_id", "change_id", "changed_at"
        )
        parsed = with_parsed_events(messages, json_cells(col("payload"))).filter(
            "fault IS NULL"
        )
        delivered = parsed.select("event.event_id", "message_id", "received_at")
        return union_all([created, delivered.dropna(subset="event_id")])

    def track(self, stream: DataFrame) -> DataFrame:
        slot_index = time_bucket(coalesce("changed_at", "received_at"), self.tolerance)
        return stream.withColumn(
            "slot", timestamp_micros(slot_index * to_micros(self.tolerance))
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def apply(self, df: DataFrame, batch_id: int) -> None:
        new_messages = df.dropna(subset="message_id")
        self.messages.upsert(new_messages, batch_id)
        affected = self.audit.lookup(self._around(new_messages), batch_id).select(
            _CHANGE_COLUMNS
        )
        changes = affected.union(
            df.dropna(subset="change_id").select(_CHANGE_COLUMNS)
        ).distinct()
        changes = materialize(changes, "changes")
        messages = materialize(
            self.messages.lookup(self._around(changes), batch_id + 1), "messages"
        )
        self.audit.upsert(self._matched(changes, messages), batch_id)

    def _around(self, df: DataFrame) -> DataFrame:
        starts = [
            unix_micros("slot") + step * to_micros(self.tolerance)
            for step in (-1, 0, 1)
        ]
        slot = explode(array(*map(timestamp_micros, starts))).alias("slot")
        return df.select("event_id", slot).distinct()

    def _matched(self, changes: DataFrame, messages: DataFrame) -> DataFrame:
        """Count the messages in each change's window, scanning each event id newest first.

        The count is the difference between the running counts at the two window bounds, which
        avoids a range join.
        """

        def build_bound(side: int) -> Column:
            age = side * to_micros(self.tolerance) - unix_micros("changed_at")
            return struct(age.alias("age"), lit(side).alias("side"))

        bounds = explode_structs(
            changes, [build_bound(-1), build_bound(1)], keep=_CHANGE_COLUMNS
        )
        arrivals = messages.withColumns(
            {"age": -unix_micros("received_at"), "side": lit(0)}
        )
        running_counts = apply_window_scans(
            union_all([bounds, arrivals]),
            keys=["event_id"],
            order=["age", "side", "change_id", "message_id"],
            passed=running_sum((col("side") == 0).cast("long")),
            oldest=last_non_null(col("received_at")),
        )
        count = F.sum(col("side") * col("passed"))
        status = (
            when(count == 0, "missing")
            .when(count == 1, "delivered")
            .otherwise("repeated")
        )
        by_change = running_counts.dropna(subset="change_id").groupBy(_CHANGE_COLUMNS)
        return by_change.agg(
            count.alias("messages"),
            when(count > 0, F.min("oldest")).alias("first_received_at"),
            status.alias("status"),
        )

    def result(self) -> DataFrame:
        return self.audit.read().drop("slot")
