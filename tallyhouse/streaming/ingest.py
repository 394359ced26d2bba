"""Streaming ingestion jobs for the live JSON topic and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StringType

from tallyhouse.frames import union_all
from tallyhouse.functions.event_text import json_cells
from tallyhouse.operators.quality import Gate
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.warehouse import RAW_ORDER, RAW_TABLE_SCHEMA, to_raw_rows
from tallyhouse.schema import (
    EVENT_COLUMNS,
    EVENT_TEXT_SCHEMA,
    MESSAGE_SCHEMA,
    build_schema,
)
from tallyhouse.sources.exports import with_parsed_events
from tallyhouse.sources.records import with_positions
from tallyhouse.sources.tables import AppendTable
from tallyhouse.sources.uploads import upload_rows
from tallyhouse.streaming.dedup import deduplicate_by_key
from tallyhouse.streaming.job import StreamJob


class MessageIngestion(StreamJob):
    """Loads deduplicated messages into a raw table and malformed ones into a dead-letter table.

    Only message ids are kept in the state store. Payloads bypass it and are matched to the new ids
    within each batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        event_schema = build_schema(RAW_TABLE_SCHEMA, message_id=LongType())
        self.events = AppendTable(
            spark, f"{root}/events", event_schema, "dt", RAW_ORDER
        )
        self.dead_letters = AppendTable(
            spark,
            f"{root}/dead_letters",
            build_schema(MESSAGE_SCHEMA, reason=StringType()),
        )

    def track(self, stream: DataFrame) -> DataFrame:
        new_ids = deduplicate_by_key(stream, self.stamp, ["message_id"])
        return union_all([stream, new_ids.withColumn("is_new", lit(True))])

    def prepare(self, df: DataFrame) -> DataFrame:
        message = when(col("is_new").isNull(), struct("received_at", "payload"))
        per_id = df.groupBy("message_id").agg(
            F.min(message).alias("message"), bool_or("is_new").alias("is_new")
        )
        messages = per_id.filter("is_new").select("message_id", "message.*")
        error = col("fault")
        reason = when(error == "bad_shape", "bad_json").when(
            error.isNotNull(), "bad_value"
        )
        return with_parsed_events(messages, json_cells(col("payload"))).select(
            "message_id",
            "received_at",
            when(error.isNotNull(), col("payload")).alias("payload"),
            reason.alias("reason"),
            "event.*",
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        events = df.filter(is_valid).withColumnRenamed("received_at", "loaded_at")
        self.events.append(to_raw_rows(events), batch_id)
        self.dead_letters.append(df.filter(~is_valid), batch_id)

    def result(self) -> DataFrame:
        """Return each message's ``status``, with its event columns if it was loaded."""
        status = lit("loaded").alias("status")
        loaded = self.events.read().select("message_id", status, *EVENT_COLUMNS)
        rejected = self.dead_letters.read().select(
            "message_id", col("reason").alias("status")
        )
        return union_all([loaded, rejected])


class UploadIngestion(StreamJob):
    """Validates each uploaded file and routes all its rows to the landing or quarantine table."""

    def __init__(self, spark: SparkSession, root: str, gate: Gate = Gate()):
        super().__init__(spark, root)
        self.gate = gate
        landing_schema = build_schema(
            build_schema(file_name=StringType()), EVENT_TEXT_SCHEMA
        )
        quarantine_schema = build_schema(landing_schema, unread_text=StringType())
        verdict_schema = build_schema(
            file_name=StringType(),
            total_rows=LongType(),
            error_rows=LongType(),
            admitted=BooleanType(),
        )
        self.verdicts = AppendTable(spark, f"{root}/verdicts", verdict_schema)
        self.landing = AppendTable(spark, f"{root}/landing", landing_schema)
        self.quarantine = AppendTable(spark, f"{root}/quarantine", quarantine_schema)

    def track(self, stream: DataFrame) -> DataFrame:
        return stream

    def prepare(self, df: DataFrame) -> DataFrame:
        return with_positions(df)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        df = upload_rows(df)
        counts = self.gate.counts(df, ["file_name"])
        self.verdicts.append(counts.withColumn("admitted", ~col("blocking")), batch_id)
        classified = salted_join(
            df.withColumn("input_part", spark_partition_id()),
            self.verdicts.read_batch(batch_id),
            keys=["file_name"],
            size="total_rows",
            spread_by=["event_id", "input_part"],
        )
        self.landing.append(classified.filter("admitted"), batch_id)
        self.quarantine.append(classified.filter("NOT admitted"), batch_id)

    def result(self) -> DataFrame:
        """Return each file's validation result and landing table row count (``stored_rows``)."""
        counts = (
            self.landing.read()
            .groupBy("file_name")
            .agg(count("*").alias("stored_rows"))
        )
        return (
            self.verdicts.read()
            .join(counts, "file_name", "left")
            .fillna(0, ["stored_rows"])
        )
