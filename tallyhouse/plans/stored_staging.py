"""Incrementally merged staging table, for when restaging the full history is too expensive."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when
from pyspark.sql.types import LongType, StringType

from tallyhouse.functions.dates import to_micros
from tallyhouse.operators.changes import get_latest_states
from tallyhouse.operators.staging import stage_events
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import (
    EVENT_BODY_COLUMNS,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    build_schema,
)
from tallyhouse.sources.tables import KeyedTable

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class StoredStaging:
    """Staging table with one row per event and a load-time watermark for merged raw rows.

    The table is bucketed by ``event_id``, so a merge shuffles only the incoming rows.
    Merges only insert and update. Use ``apply_changes`` to propagate deletes from the source.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            EVENT_SCHEMA, merge_action=StringType(), merge_no=LongType()
        )
        self.table = KeyedTable(spark, path, schema, key=["event_id"], bucketed=True)

    @classmethod
    def of(cls, warehouse: Warehouse) -> "StoredStaging":
        return cls(warehouse.spark, warehouse.path("staging/stored_events"))

    def read(self) -> DataFrame:
        return self.table.read().select(*EVENT_COLUMNS)

    def read_with_actions(self) -> DataFrame:
        """Return each event with the ``merge_action`` applied to it by the latest merge."""
        in_latest_merge = col("merge_no") == self.table.next_number() - 1
        action = when(in_latest_merge, col("merge_action")).otherwise("kept")
        return self.table.read().select(*EVENT_COLUMNS, action.alias("merge_action"))

    def cutoff(self) -> datetime | None:
        """Return the watermark, if any. Raw rows loaded before it have been merged."""
        latest = self.table.latest()
        cutoff_micros = latest and latest.note["cutoff_micros"]
        return (
            None
            if cutoff_micros is None
            else _EPOCH + timedelta(microseconds=cutoff_micros)
        )

    def merge_arrivals(self, raw: DataFrame, until: datetime | None = None) -> None:
        """Merge raw rows loaded since the last merge and, if given, before ``until``.

        The new watermark is committed with the rows, so a restart resumes exactly from it.
        """
        watermark = self.cutoff()
        if watermark:
            raw = raw.filter(col("loaded_at") >= lit(watermark))
        until = until or _get_next_load_cutoff(raw) or watermark
        if until is None:
            return
        incoming = stage_events(raw.filter(col("loaded_at") < lit(until)))
        self._commit(self._improvements(incoming), max(until, watermark or until))

    def apply_changes(self, changes: DataFrame) -> None:
        """Apply a change log atomically and idempotently."""
        states = get_latest_states(changes).withColumn("merge_action", lit("changed"))
        self._commit(states, self.cutoff())

    def _improvements(self, incoming: DataFrame) -> DataFrame:
        """Return incoming events that are new or sort before the stored row with the same ID."""
        if self.table.latest() is None:
            return incoming.withColumn("merge_action", lit("inserted"))
        incoming = self.table.buckets().materialize(incoming, "arrivals")
        body = struct(*EVENT_BODY_COLUMNS)
        existing_body = col("rival")
        stored = self.table.lookup(incoming.select("event_id"))
        existing = stored.select("event_id", body.alias("rival"))
        action = when(existing_body.isNull(), "inserted").when(
            body < existing_body, "replaced"
        )
        joined = incoming.join(existing, "event_id", "left").withColumn(
            "merge_action", action
        )
        return joined.filter(col("merge_action").isNotNull())

    def _commit(self, df: DataFrame, watermark: datetime | None) -> None:
        versioned = df.withColumn(
            "merge_no", lit(self.table.next_number()).cast("long")
        )
        self.table.upsert(
            versioned, cutoff_micros=watermark and to_micros(watermark - _EPOCH)
        )


def _get_next_load_cutoff(raw: DataFrame) -> datetime | None:
    max_micros = raw.agg(unix_micros(F.max("loaded_at"))).first()[0]
    return (
        None if max_micros is None else _EPOCH + timedelta(microseconds=max_micros + 1)
    )
