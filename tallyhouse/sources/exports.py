"""Read and write CSV exports: one or more files, each with a header and one record per event."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    lower,
    spark_partition_id,
    transform,
    trim,
    unix_seconds,
    when,
)

from tallyhouse.frames import prevent_inlining, union_all
from tallyhouse.functions.event_text import (
    CSV_DIALECT,
    format_cell,
    is_unparseable,
    parse_event_cells,
)
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.predicates import all_of
from tallyhouse.schema import EVENT_COLUMNS
from tallyhouse.session import get_fixed_partition_count
from tallyhouse.sources import files
from tallyhouse.sources.origins import source_entry_name
from tallyhouse.sources.records import (
    parse_file_headers,
    read_records,
    with_cells,
    with_positions,
)
from tallyhouse.sources.scratch import materialize

# Spark pads part file numbers to five digits. Beyond that, file names no longer sort in order.
MAX_EXPORT_FILES = 100_000
_LINEAGE_COLUMNS = ("export_name", "file_path")


class MalformedExportError(ValueError):
    """Raised when an export contains malformed records. The entire export is rejected."""


@dataclass(frozen=True)
class ParsedExport:
    """Result of parsing export files. Both DataFrames include ``export_name`` and ``file_path``."""

    records: DataFrame
    """The well-formed records, as typed events."""
    file_faults: DataFrame
    """Each file's ``malformed_records`` count and the ``header_fault`` that caused them, if any."""

    def malformed_records(self) -> int:
        return self.file_faults.agg(F.sum("malformed_records")).first()[0] or 0

    def well_formed_or_raise(self) -> DataFrame:
        malformed_files = self.file_faults.filter(col("malformed_records") > 0)
        count, example_path = malformed_files.agg(
            F.sum("malformed_records"), F.min("file_path")
        ).first()
        if count:
            raise MalformedExportError(
                f"{count} malformed records, for example in {example_path}"
            )
        return self.records.select(*EVENT_COLUMNS)


def with_parsed_events(df: DataFrame, cells: Column) -> DataFrame:
    """Add the ``cells`` struct, the typed ``event`` and a ``fault`` code for malformed records."""
    df = df.withColumn("cells", prevent_inlining(cells))
    df = df.withColumn("event", prevent_inlining(parse_event_cells(col("cells"))))

    def has_parse_error(name: str) -> Column:
        return is_unparseable(col("cells"), col("event"), name)

    fault = (
        when(col("cells").isNull(), "bad_shape")
        .when(has_parse_error("event_ts"), "bad_time")
        .when(
            has_parse_error("amount") | has_parse_error("signed_amount"), "bad_amount"
        )
    )
    return df.withColumn("fault", fault)


def parse_export(
    spark: SparkSession, path: str, keep: Column | None = None, multiline: bool = False
) -> ParsedExport:
    """Validate every record under ``path`` and retain the well-formed ones that match ``keep``.

    Cells are mapped to columns by each file's header. An invalid header falls back to schema order,
    unless it lists a known column in a different position. ``multiline`` allows line breaks inside
    quotes, but limits parallelism to one task per file.
    """
    return _parse(spark, path, lit(path).alias("export_name"), keep, multiline)


def parse_by_header(
    spark: SparkSession, path: str, multiline: bool = False
) -> ParsedExport:
    """Parse files of unknown column order like ``parse_export``, but require valid headers."""
    export_name = lit(path).alias("export_name")
    return _parse(spark, path, export_name, None, multiline, assume_order=False)


def parse_exports(
    spark: SparkSession, root: str, keep: Column | None = None, multiline: bool = False
) -> ParsedExport:
    """Parse each entry under ``root`` as a separate export. See ``parse_export``."""
    return _parse(
        spark, root, source_entry_name(spark, root, "export_name"), keep, multiline
    )


def _parse(
    spark: SparkSession,
    path: str,
    export_name: Column,
    keep: Column | None,
    multiline: bool,
    assume_order: bool = True,
) -> ParsedExport:
    records = read_records(spark.read, path, multiline, export_name)
    headers = parse_file_headers(with_positions(records), "export_name")
    headers = materialize(
        _apply_default_column_order(headers) if assume_order else headers, "headers"
    )

    # If several lines match a file's first line, one is the header and the rest are data records.
    is_malformed = col("fault").isNotNull()
    is_like_header = col("is_like_header")
    parsed = with_parsed_events(with_cells(records, headers), col("cells")).select(
        *_LINEAGE_COLUMNS,
        "fault",
        (col("line_text") == col("header.line_text")).alias("is_like_header"),
        "event.*",
    )
    # Materialize once so that validation and loading see the same data.
    parsed = parsed if keep is None else parsed.filter(is_malformed | keep)
    parsed = materialize(parsed, "export")

    malformed = parsed.filter(is_malformed).select(*_LINEAGE_COLUMNS, "is_like_header")
    by_file = union_all(
        [malformed, headers.select(*_LINEAGE_COLUMNS, "header_fault")]
    ).groupBy(*_LINEAGE_COLUMNS)
    malformed_count = F.count(is_like_header) - coalesce_zero(
        F.max(is_like_header).cast("long")
    )
    return ParsedExport(
        records=_drop_header_rows(parsed.filter(~is_malformed)).select(
            *_LINEAGE_COLUMNS, *EVENT_COLUMNS
        ),
        file_faults=by_file.agg(
            malformed_count.alias("malformed_records"),
            F.max("header_fault").alias("header_fault"),
        ),
    )


def _apply_default_column_order(headers: DataFrame) -> DataFrame:
    normalized_names = transform("names", lambda name: lower(trim(name)))
    use_default = col("header_fault").isNotNull() & all_of(
        array_position(normalized_names, name).isin(0, position)
        for position, name in enumerate(EVENT_COLUMNS, 1)
    )
    return headers.withColumns(
        {
            "names": when(use_default, lit(list(EVENT_COLUMNS))).otherwise(
                col("names")
            ),
            "header_fault": when(~use_default, col("header_fault")),
        }
    )


def _drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop each file's first line, even if it parses as a valid event."""
    row_number = F.row_number().over(Window.partitionBy("file_path").orderBy("fault"))
    header_duplicates = (
        df.filter("is_like_header")
        .withColumn("number", row_number)
        .filter(col("number") > 1)
    )
    return df.filter("NOT is_like_header").unionByName(header_duplicates.drop("number"))


def write_export(events: DataFrame, folder: str) -> None:
    """Write events as CSV files, sorted by time and then seller when read in file name order.

    Overwrites an existing export. Raises ``FileExistsError`` if ``folder`` contains anything else.
    """
    names = files.list_names(events.sparkSession, folder)
    unexpected = [name for name in names if not _is_export_entry(name)]
    if unexpected:
        raise FileExistsError(
            f"{folder} holds {unexpected[0]}, which is not part of an export"
        )

    formatted_cols = {name: format_cell(name) for name in EVENT_COLUMNS}
    # The last two sort keys limit skew by letting even identical rows be split across files.
    df = events.select(*EVENT_COLUMNS, spark_partition_id().alias("input_part"))
    sort_keys = [
        unix_seconds("event_ts"),
        formatted_cols["seller_id"],
        "event_id",
        "input_part",
    ]
    if get_fixed_partition_count(events.sparkSession) > MAX_EXPORT_FILES:
        df = df.repartitionByRange(MAX_EXPORT_FILES, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    else:
        df = df.orderBy(*sort_keys)
    records = df.select(
        *[column.alias(name) for name, column in formatted_cols.items()]
    )
    records.write.options(**CSV_DIALECT).csv(
        folder, mode="overwrite", header=True, lineSep="\n"
    )


def _is_export_entry(name: str) -> bool:
    name = name.removeprefix(".").removesuffix(".crc")
    return (
        name in ("_SUCCESS", "_temporary")
        or name.startswith("part-")
        and name.endswith(".csv")
    )
