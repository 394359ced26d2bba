"""Load CSV exports into the raw layer. Loads overwrite partitions, so reruns are idempotent."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, when
from pyspark.sql.types import LongType, StringType

from tallyhouse.frames import calendar_frame, union_all
from tallyhouse.functions.dates import date_range, utc_day, in_date_range
from tallyhouse.functions.event_text import csv_cells
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.functions.predicates import any_of
from tallyhouse.operators.ordered import row_number, apply_window_scans
from tallyhouse.operators.quality import Gate
from tallyhouse.plans.warehouse import (
    RAW_ORDER,
    RAW_TABLE_SCHEMA,
    Warehouse,
    to_raw_rows,
)
from tallyhouse.schema import EVENT_COLUMNS, REQUIRED_COLUMNS, build_schema
from tallyhouse.sources.exports import parse_by_header, parse_export, with_parsed_events
from tallyhouse.sources.records import read_records, with_positions
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import PartitionedTable, SnapshotTable

LOADED = "loaded"


def load_day(
    warehouse: Warehouse, export_path: str, day: date, multiline: bool = False
) -> int:
    """Overwrite one UTC day of the raw table from the export and return the loaded row count.

    Raises ``MalformedExportError`` before making any changes if any export record is malformed.
    """
    return load_days(warehouse, export_path, [day], multiline)[day]


def load_days(
    warehouse: Warehouse,
    export_path: str,
    days: Sequence[date],
    multiline: bool = False,
) -> dict[date, int]:
    """Load each day in turn like ``load_day``, reading and validating the export only once."""
    day_filter = utc_day("event_ts").isin(list(days))
    records = parse_export(
        warehouse.spark, export_path, day_filter, multiline
    ).well_formed_or_raise()
    return {day: warehouse.replace_raw_days(records, [day]) for day in days}


def load_all(warehouse: Warehouse, export_path: str, multiline: bool = False) -> int:
    """Overwrite the entire raw table from the export and return the loaded row count.

    Raises ``MalformedExportError`` before making any changes if any export record is malformed.
    """
    records = parse_export(
        warehouse.spark, export_path, multiline=multiline
    ).well_formed_or_raise()
    warehouse.replace_raw(records)
    return records.count()


@dataclass(frozen=True)
class FileLoadResult:
    loaded_rows: int
    refused_files: DataFrame
    """The ``file_path`` and ``reason`` of each rejected file."""


def load_by_header(
    warehouse: Warehouse, input_dir: str, name: str = "main", multiline: bool = False
) -> FileLoadResult:
    """Load CSV files of any layout into the raw table, mapping columns by each file's header.

    A file with a missing required column or a malformed record is rejected in full; the others
    still load. Overwrites the rows of the previous load with this ``name``, so it is idempotent.
    """
    parsed = parse_by_header(warehouse.spark, input_dir, multiline)
    count = col("malformed_records")
    parse_error = when(count > 0, format_string("%d malformed records", count))
    quarantine = SnapshotTable(
        warehouse.spark,
        warehouse.path(f"quarantine/files/{name}"),
        build_schema(file_path=StringType(), reason=StringType()),
    )
    reasons = parsed.file_faults.withColumn(
        "reason", coalesce("header_fault", parse_error)
    )
    quarantine.publish(reasons.dropna(subset="reason"))
    accepted = parsed.records.join(quarantine.read(), "file_path", "left_anti")
    return FileLoadResult(
        warehouse.replace_channel(accepted, f"files-{name}"), quarantine.read()
    )


def get_blocked_days_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table of records blocked by each day's latest backfill."""
    path = warehouse.path("quarantine/blocked_days")
    return PartitionedTable(warehouse.spark, path, RAW_TABLE_SCHEMA, "dt", RAW_ORDER)


def backfill(
    warehouse: Warehouse,
    export_path: str,
    start: date,
    end: date,
    gate: Gate = Gate(),
    multiline: bool = False,
) -> DataFrame:
    """Reload the days in a range that pass the quality gate and return one audit row per day.

    All days are validated in one pass and written in one job. A malformed export blocks every day.
    """
    spark = warehouse.spark
    days = date_range(start, end)
    export = parse_export(
        spark, export_path, in_date_range("event_ts", start, end), multiline
    )
    is_well_formed = export.malformed_records() == 0
    audit = (
        union_all(
            [gate.daily_counts(export.records), calendar_frame(spark, days, "ds")]
        )
        .groupBy("ds")
        .agg(
            coalesce_zero(F.sum("total_rows")).alias("export_rows"),
            coalesce_zero(F.sum("error_rows")).alias("error_rows"),
        )
        .withColumn("published", (col("error_rows") == 0) & lit(is_well_formed))
    )
    audit = materialize(audit, "backfill-audit")

    audit_rows = audit.collect()
    blocked_days = [
        row.ds for row in audit_rows if not row.published and row.export_rows
    ]
    quarantine = get_blocked_days_table(warehouse)
    quarantine.replace_partitions(
        to_raw_rows(export.records).filter(col("dt").isin(blocked_days))
    )
    quarantine.clear_partitions(set(days) - set(blocked_days))
    warehouse.replace_raw_days(
        export.records, [row.ds for row in audit_rows if row.published]
    )

    stored_totals = (
        warehouse.raw.read_partitions(days)
        .groupBy(col("dt").alias("ds"))
        .agg(
            F.count("*").alias("rows_after"), total("signed_amount").alias("net_after")
        )
    )
    return audit.join(stored_totals, "ds", "left").fillna(
        0, ["rows_after", "net_after"]
    )


def read_numbered_lines(spark: SparkSession, export_path: str) -> DataFrame:
    """Read each export line with its file name and line number, independent of input splits."""
    lines = with_positions(
        read_records(spark.read, export_path, multiline=False)
    ).select(
        "position.*",
        lit(export_path).alias("export_name"),
        col("file_path").alias("file_name"),
        "line_text",
    )
    order_by = ["split_start", "line_id"]
    return apply_window_scans(
        lines, ["file_name"], order_by, line_no=row_number()
    ).drop("split_start")


class SalvageLoader:
    """Recovers the valid lines of malformed exports that a strict load would reject entirely.

    Each named salvage load has its own tables and channel, which are overwritten on rerun.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse, self.name = warehouse, name
        self.events = PartitionedTable(
            warehouse.spark,
            warehouse.path(f"raw/salvaged/{name}"),
            build_schema(RAW_TABLE_SCHEMA, line_id=LongType()),
            "dt",
            RAW_ORDER,
        )
        self.quarantine = PartitionedTable(
            warehouse.spark,
            warehouse.path(f"quarantine/lines/{name}"),
            build_schema(
                line_id=LongType(),
                export_name=StringType(),
                file_name=StringType(),
                line_no=LongType(),
                line_text=StringType(),
                status=StringType(),
            ),
            "status",
        )

    def load_files(self, export_path: str) -> None:
        """Recover valid records from the CSV files under a path."""
        self.load(read_numbered_lines(self.events.spark, export_path))

    def load(self, lines: DataFrame) -> None:
        """Parse numbered lines into events, quarantining each invalid line with its first error."""
        records = lines.filter((col("line_no") != 1) & (col("line_text") != ""))
        missing_key = any_of(col("event")[name].isNull() for name in REQUIRED_COLUMNS)
        status = coalesce("fault", when(missing_key, "missing_key"), lit(LOADED))
        validated = with_parsed_events(records, csv_cells(col("line_text"))).select(
            "line_id",
            "export_name",
            "file_name",
            "line_no",
            when(status != LOADED, col("line_text")).alias("line_text"),
            status.alias("status"),
            "event.*",
        )
        validated = materialize(validated, "judged-lines")
        self.events.overwrite(to_raw_rows(validated.filter(col("status") == LOADED)))
        self.quarantine.overwrite(validated.filter(col("status") != LOADED))

    def publish(self) -> int:
        """Write recovered events to the raw table and return their count. Reloads preserve them."""
        return self.warehouse.replace_channel(
            self.events.read(), f"salvage-{self.name}"
        )

    def outcome(self) -> DataFrame:
        """Return each line's ``status``, with its event columns if it was loaded."""
        loaded = self.events.read().select(
            "line_id", lit(LOADED).alias("status"), *EVENT_COLUMNS
        )
        return union_all([loaded, self.quarantine.read().select("line_id", "status")])
