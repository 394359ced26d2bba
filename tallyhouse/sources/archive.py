"""Restore export and upload files from rows in the archive tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from tallyhouse.frames import union_all
from tallyhouse.functions.dates import floor_div
from tallyhouse.functions.event_text import CSV_DIALECT, CSV_HEADER
from tallyhouse.schema import EVENT_COLUMNS

LINES_PER_PART = 250_000


def restore_exports(
    lines: DataFrame, root: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines unchanged, with one ``export_name=<name>`` folder per export.

    Large files are split into parts, so that no task has to write an entire file. Every part starts
    with the original file's first line, or with the default header if that line was not archived.
    """
    part_id = xxhash64("file_name", floor_div(col("line_no"), lines_per_part))
    lines = lines.withColumn("part", part_id)
    partition_cols = ["export_name", "part"]
    is_header = col("line_no") == 1
    parts = lines.groupBy(*partition_cols, "file_name").agg(
        F.min(when(is_header, col("line_text"))).alias("first")
    )
    header = F.min("first").over(Window.partitionBy("export_name", "file_name"))
    headers = parts.select(
        *partition_cols, coalesce(header, lit(CSV_HEADER)).alias("line_text")
    )
    output_lines = union_all(
        [
            headers,
            lines.filter(~is_header).select(*partition_cols, "line_text", "line_no"),
        ]
    )
    sorted_lines = output_lines.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_no"
    )
    sorted_lines.drop("line_no").write.partitionBy(*partition_cols).text(root)


def restore_uploads(df: DataFrame, root: str) -> None:
    """Append archived uploads to ``root``, each as a ``file_name=<name>`` folder of CSV parts."""
    uploads = df.select("file_name", *EVENT_COLUMNS).hint("rebalance", "file_name")
    writer = uploads.write.partitionBy("file_name").options(**CSV_DIALECT)
    writer.csv(root, mode="append", header=True, lineSep="\n")
