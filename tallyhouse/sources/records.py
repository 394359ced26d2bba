"""Read CSV records and map their cells to the event columns using each file's header.

Spark's CSV reader maps by position, truncates long records and pads short ones, so it is only used
to find record boundaries. A file's first line is always its only header, regardless of content.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.frames import prevent_inlining
from tallyhouse.functions.event_text import CSV_DIALECT, split_record
from tallyhouse.functions.predicates import matching_condition_names
from tallyhouse.operators.skew import salted_join
from tallyhouse.schema import EVENT_COLUMNS, OPTIONAL_COLUMNS


def read_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    multiline: bool,
    *extra_cols: Column
) -> DataFrame:
    """Read each record under ``path`` as ``line_text``, with its ``file_path`` and ``split_start``.

    By default a record is one line, terminated by LF or CRLF. This lets Spark split large files and
    keeps a corrupt record from affecting others. ``multiline`` allows line breaks inside quotes,
    but limits parallelism to one task per file.
    """
    if multiline:
        # Almost no record parses as a single int, so Spark puts the raw text in _corrupt_record.
        reader = reader.schema("number int, _corrupt_record string").options(
            **CSV_DIALECT
        )
        df = reader.csv(path, multiLine=True, recursiveFileLookup=True)
        text = coalesce("_corrupt_record", col("number").cast("string"), lit('""'))
    else:
        df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
        line = col("value")
        text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    split_start = col("_metadata.file_block_start").alias("split_start")
    return df.select(
        *extra_cols, "_metadata.file_path", split_start, text.alias("line_text")
    )


def with_positions(records: DataFrame) -> DataFrame:
    """Add a ``position`` that increases within each file. Values are not stable across reads."""
    position = struct("split_start", monotonically_increasing_id().alias("line_id"))
    return records.withColumn("position", position).drop("split_start")


def parse_file_headers(records: DataFrame, *group_cols: str) -> DataFrame:
    """Return each file's ``header``, its column ``names`` and any ``header_fault``.

    Also includes ``lines``, the number of lines in the file's first split.
    """
    first_line = F.min(struct("position", "line_text")).alias("header")
    by_file = records.filter(col("position.split_start") == 0).groupBy(
        *group_cols, "file_path"
    )
    headers = by_file.agg(first_line, count("*").alias("lines"))
    cells = split_record(regexp_replace("header.line_text", "\\A\ufeff", ""))
    headers = headers.withColumn("names", coalesce(cells, array()))

    def count_occurrences(name: str) -> Column:
        return size("names") - size(array_remove("names", name))

    required = [name for name in EVENT_COLUMNS if name not in OPTIONAL_COLUMNS]
    missing = matching_condition_names(
        {name: count_occurrences(name) == 0 for name in required}
    )
    duplicates = matching_condition_names(
        {name: count_occurrences(name) > 1 for name in EVENT_COLUMNS}
    )
    fault = when(missing != "", concat(lit("the header lacks "), missing))
    fault = fault.when(duplicates != "", concat(lit("the header repeats "), duplicates))
    return headers.withColumn("header_fault", fault)


def with_cells(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return non-empty records with their file's ``header`` and a ``cells`` struct of nine strings.

    ``cells`` is null if the header is invalid, or if the record has invalid quoting or a different
    cell count than the header. Unknown columns are ignored, and missing optional columns are null.
    """
    col_positions = [
        nullif(array_position("names", name), lit(0)) for name in EVENT_COLUMNS
    ]
    layouts = headers.select(
        "file_path",
        "lines",
        "header",
        array(*col_positions).cast("array<int>").alias("places"),
        when(col("header_fault").isNull(), size("names")).alias("width"),
    )
    non_empty = records.filter(col("line_text") != "")
    df = salted_join(non_empty, layouts, ["file_path"], "lines", ["line_text"])
    df = df.withColumn("values", prevent_inlining(split_record(col("line_text"))))
    cells = [
        get("values", col("places")[index] - 1).alias(name)
        for index, name in enumerate(EVENT_COLUMNS)
    ]
    cells_struct = when(size("values") == col("width"), struct(*cells))
    return df.select(*records.columns, "header", cells_struct.alias("cells"))
