"""Readers for input tables, each stored as a file or folder at ``<data_dir>/<name>.parquet``.

``data_dir`` can also be a warehouse root, in which case ``raw_events`` resolves to its raw table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.staging import filter_date_range
from tallyhouse.schema import CHANGE_SCHEMA, EVENT_SCHEMA, MESSAGE_SCHEMA, RAW_SCHEMA
from tallyhouse.sources import files

RAW_FOLDER = "raw/events"
# Warehouse channel for rows loaded from CSV exports.
EXPORT_CHANNEL = "export"
# Maximum Parquet input size per micro-batch.
BATCH_BYTES = 64 * 2**30

_TABLE_SCHEMAS = {
    "raw_events": RAW_SCHEMA,
    "legacy_events": EVENT_SCHEMA,
    "event_messages": MESSAGE_SCHEMA,
    "event_changes": CHANGE_SCHEMA,
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if name == "raw_events" and files.exists(spark, f"{data_dir}/{RAW_FOLDER}"):
        return f"{data_dir}/{RAW_FOLDER}"
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(spark, data_dir, name)
    if schema := _TABLE_SCHEMAS.get(name):
        return spark.read.schema(schema).parquet(path).select(schema.names)
    return spark.read.parquet(path)


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def read_raw_days(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None,
    end_date: date,
    channel: str | None = None,
) -> DataFrame:
    """Read raw events in a UTC date range, with partition pruning when reading a warehouse."""
    raw = spark.read.schema(RAW_SCHEMA).parquet(
        table_path(spark, data_dir, "raw_events")
    )
    if channel and "channel" in raw.columns:
        raw = raw.filter(raw["channel"] == channel)
    return filter_date_range(raw, start_date, end_date).select(RAW_SCHEMA.names)


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files in a folder and its subfolders, oldest first."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(folder, recursiveFileLookup=True)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table directly from its existing files."""
    parent, _, basename = table_path(spark, data_dir, name).rpartition("/")
    # The file stream source requires a folder or a glob, and only a glob can match a single file.
    return read_folder_stream(spark, f"{parent}/{{{basename}}}", _TABLE_SCHEMAS[name])
