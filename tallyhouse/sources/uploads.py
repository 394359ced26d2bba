"""Readers for untrusted event files. All columns are strings so bad values reach validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.functions.event_text import empty_as_null
from tallyhouse.schema import EVENT_COLUMNS
from tallyhouse.sources.origins import source_entry_name
from tallyhouse.sources.records import (
    parse_file_headers,
    read_records,
    with_cells,
    with_positions,
)
from tallyhouse.sources.scratch import materialize


def read_uploads(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a file, or each entry of a directory, and parse it with ``upload_rows``.

    An upload too large for one file can be a directory of part files. ``multiline`` allows line
    breaks inside quoted fields, but limits parallelism to one task per file.
    """
    records = read_records(
        spark.read, path, multiline, source_entry_name(spark, path, "file_name")
    )
    return upload_rows(materialize(with_positions(records), "upload-records"))


def read_uploads_stream(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read upload records as a stream. Each upload must appear under ``path`` atomically."""
    file_name = source_entry_name(spark, path, "file_name")
    return read_records(spark.readStream, path, multiline, file_name)


def upload_rows(records: DataFrame) -> DataFrame:
    """Parse records into ``file_name`` and nine string columns, mapped by each file's header.

    ``records`` must be materialized and have positions. Only empty fields become null. A record
    that cannot be mapped to its header has all fields null, so it fails the required-field check,
    and its raw text is preserved in ``unread_text``.
    """
    parsed = with_cells(records, materialize(parse_file_headers(records), "headers"))
    return parsed.filter(col("position") != col("header.position")).select(
        "file_name",
        *[empty_as_null(col("cells")[name]).alias(name) for name in EVENT_COLUMNS],
        when(col("cells").isNull(), col("line_text")).alias("unread_text"),
    )
