"""Base classes for streaming jobs: query startup and exactly-once micro-batch writes."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import default_settings, get_fixed_partition_count
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import KeyedTable

# Use RocksDB because state can hold every id ever seen, which is too large for the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job emits output on a timeout, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Enough bits for epoch milliseconds until the year 2109.
_TIME_BITS = 42


class _JobRun:
    """A single run of a job, whose batch stamps are greater than those of all earlier runs.

    A stamp holds the run number in its high bits and the batch timestamp in its low bits. A retried
    batch inherits its timestamp from the previous run, possibly on another machine, so it uses 0
    instead. Timestamps from different clocks are therefore never compared. If the clock moves
    backwards, the run fails before writing and the next run resumes from there.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark, self._checkpoint = spark, checkpoint
        self._number = self._highest_in("starts") + 1
        files.make_folder(spark, f"{checkpoint}/starts/{self._number}")
        last_planned_id = self._highest_in("offsets")
        self._inherited_time = (
            self._time_of(last_planned_id) if last_planned_id >= 0 else 0
        )
        self._last_time = -1

    def stamp(self) -> Column:
        batch_time_ms = unix_millis(current_timestamp())
        stamp_time_ms = when(
            batch_time_ms != self._inherited_time, batch_time_ms
        ).otherwise(0)
        return stamp_time_ms + (self._number << _TIME_BITS)

    def begin(self, batch_id: int) -> None:
        batch_time_ms = self._time_of(batch_id)
        batch_time_ms = 0 if batch_time_ms == self._inherited_time else batch_time_ms
        if batch_time_ms <= self._last_time:
            raise RuntimeError(
                f"the clock went back before batch {batch_id}; start the job again"
            )
        self._last_time = batch_time_ms

    def _highest_in(self, subdir: str) -> int:
        names = files.list_names(self._spark, f"{self._checkpoint}/{subdir}")
        return max(map(int, filter(str.isdigit, names)), default=-1)

    def _time_of(self, batch_id: int) -> int:
        offsets = files.read_note(self._spark, f"{self._checkpoint}/offsets/{batch_id}")
        return json.loads(offsets.splitlines()[1])["batchTimestampMs"]


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``.

    After an interruption, Spark retries the last batch with the same rows and batch id. To be
    idempotent, ``apply`` reads its tables as they were before that batch and commits under its id,
    so a retry completes any missing writes and skips the rest.
    """

    unread_columns: Sequence[str] = ()
    """Input columns that the job does not need."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._checkpoint = f"{root}/checkpoint"
        self._run: _JobRun | None = None

    @property
    def stamp(self) -> Column:
        """A sequence number for ``track``, constant within a batch and increasing across them."""
        return self._run.stamp()

    @abstractmethod
    def track(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation, which runs in update mode and may be stateful."""

    def prepare(self, df: DataFrame) -> DataFrame:
        """Reduce one batch of ``track``'s output to what ``apply`` needs."""
        return df

    @abstractmethod
    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Write one prepared batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``.

        The first start fixes the number of state partitions at ``spark.sql.shuffle.partitions``, or
        at one per core if the session does not set that.
        """
        self._run = _JobRun(self.spark, self._checkpoint)
        writer = (
            self.track(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        writer = writer.option("checkpointLocation", self._checkpoint)
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_fixed_partition_count(self.spark))
        }
        with default_settings(self.spark, STATE_SETTINGS | shuffle_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run_available(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _on_batch(self, df: DataFrame, batch_id: int) -> None:
        self._run.begin(batch_id)
        with scratch_scope(self.spark):
            self._consume(df, batch_id)

    def _consume(self, df: DataFrame, batch_id: int) -> None:
        self.apply(self._prepared(df), batch_id)

    def _prepared(self, df: DataFrame) -> DataFrame:
        # State advances only if the batch is fully evaluated. Materializing evaluates it exactly
        # once, whether ``apply`` then reads it several times or, on a retry, not at all.
        return materialize(self.prepare(df), "batch", self.spark)


class OrderedJob(StreamJob):
    """A streaming job that expects rows in ``loaded_at`` order and can detect out-of-order rows.

    ``prepare`` receives the ``loaded_at`` high-water mark of earlier batches in the ``reached``
    column, initially null. Its output must have a ``loaded_at`` that preserves the batch's maximum.
    """

    def _consume(self, df: DataFrame, batch_id: int) -> None:
        previous_path, current_path = (
            f"{self.root}/reached/{n}" for n in (batch_id - 1, batch_id)
        )
        previous_max = lit(
            json.loads(files.read_note(self.spark, previous_path) or "null")
        ).cast("long")
        df = self._prepared(df.withColumn("reached", timestamp_micros(previous_max)))
        self.apply(df, batch_id)
        if not files.exists(self.spark, current_path):
            new_max = df.agg(
                greatest(F.max(unix_micros("loaded_at")), previous_max)
            ).first()[0]
            files.write_note(self.spark, current_path, json.dumps(new_max))


def is_out_of_order() -> Column:
    """Return whether a row's ``loaded_at`` is below the high-water mark of an ``OrderedJob``."""
    return coalesce(col("loaded_at") < col("reached"), lit(False))


class UpsertJob(StreamJob):
    """A streaming job that upserts each batch into a keyed ``table`` without materializing it."""

    table: KeyedTable

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self.table.upsert(df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _consume(self, df: DataFrame, batch_id: int) -> None:
        if self.table.finished(batch_id):
            # The table already has this batch, but it must still be evaluated to update the state.
            df.write.format("noop").mode("append").save()
        self.apply(self.prepare(df), batch_id)
