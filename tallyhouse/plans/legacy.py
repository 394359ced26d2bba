"""Jobs with legacy warehouse semantics: constraint checks instead of staging, and upserts."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when
from pyspark.sql.types import StringType

from tallyhouse.frames import empty_frame, union_all
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.predicates import any_of
from tallyhouse.operators.balances import daily_balances
from tallyhouse.plans.warehouse import DailyMart, Warehouse
from tallyhouse.schema import EVENT_COLUMNS, EVENT_SCHEMA, MART_KEY, build_schema
from tallyhouse.sources.exports import ParsedExport, parse_export, parse_exports
from tallyhouse.sources.scratch import materialize, scratch_path
from tallyhouse.sources.tables import AppendTable

VIOLATION_COLUMNS = ("malformed_records", "null_violations", "key_violations")


class ConstraintViolation(ValueError):
    """Raised when an export violates the table's format, primary key or not-null constraints."""

    def __init__(self, result: Row):
        super().__init__(
            ", ".join(f"{result[name]} {name}" for name in VIOLATION_COLUMNS)
        )
        self.verdict = result


class ConstrainedEventTable:
    """An event table that checks primary key (``event_id``) and not-null constraints before writes.

    ``legacy_events`` are existing rows from the legacy warehouse. They are read in place, never copied.
    """

    def __init__(
        self, spark: SparkSession, path: str, legacy_events: DataFrame | None = None
    ):
        self.spark = spark
        self.inherited = (
            empty_frame(spark, EVENT_SCHEMA) if legacy_events is None else legacy_events
        )
        self.loads = AppendTable(
            spark, path, build_schema(EVENT_SCHEMA, export_name=StringType())
        )

    def read(self) -> DataFrame:
        return self.inherited.unionByName(self.loads.read().select(*EVENT_COLUMNS))

    def bulk_load(self, export_path: str, multiline: bool = False) -> int:
        """Append an entire export and return its row count, or raise ``ConstraintViolation``."""
        export = parse_export(self.spark, export_path, multiline=multiline)
        result = self._append_accepted(export, self.loads).first()
        if result and not result.accepted:
            raise ConstraintViolation(result)
        return result.records if result else 0

    def rehearse(self, exports_root: str) -> DataFrame:
        """Dry-run each export under ``exports_root`` independently, without modifying the table.

        Returns each export's validation result and the table's projected row count, ``rows_after``.
        """
        scratch_table = AppendTable(
            self.spark, scratch_path(self.spark, "trial"), self.loads.schema
        )
        results = self._append_accepted(
            parse_exports(self.spark, exports_root), scratch_table
        )
        added_counts = scratch_table.read().groupBy("export_name").count()
        rows_after = coalesce_zero("count") + self.read().count()
        return results.join(added_counts, "export_name", "left").select(
            *results.columns, rows_after.alias("rows_after")
        )

    def _append_accepted(self, exports: ParsedExport, table: AppendTable) -> DataFrame:
        results = materialize(_verdicts(exports, self.read()), "verdicts")
        table.append(
            exports.records.join(results.filter("accepted"), "export_name", "left_semi")
        )
        return results


def _verdicts(exports: ParsedExport, stored: DataFrame) -> DataFrame:
    has_null = any_of(col(name).isNull() for name in EVENT_COLUMNS)
    id_counts = exports.records.groupBy("export_name", "event_id").agg(
        count("*").alias("records"), count_if(has_null).alias("null_violations")
    )
    existing_ids = stored.select("event_id", lit(True).alias("is_taken"))
    existing_ids = existing_ids.join(
        id_counts.select("event_id"), "event_id", "left_semi"
    )
    is_duplicate_key = col("event_id").isNotNull() & (
        (col("records") > 1) | col("is_taken")
    )
    well_formed = id_counts.join(existing_ids, "event_id", "left").withColumn(
        "key_violations", when(is_duplicate_key, col("records"))
    )
    malformed = exports.file_faults.withColumn("records", col("malformed_records"))
    return (
        union_all([well_formed, malformed])
        .groupBy("export_name")
        .agg(
            *[
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("records", *VIOLATION_COLUMNS)
            ]
        )
        .withColumn("accepted", greatest(*VIOLATION_COLUMNS) == 0)
    )


def get_legacy_events_table(warehouse: Warehouse) -> ConstrainedEventTable:
    return ConstrainedEventTable(warehouse.spark, warehouse.path("legacy/events"))


def get_legacy_mart(warehouse: Warehouse) -> DailyMart:
    return DailyMart(warehouse.spark, warehouse.path("legacy/seller_balance_daily"))


def upsert_balances(mart: DailyMart, events: DataFrame) -> None:
    """Upsert balances from unstaged ``events`` by seller and day, preserving unmatched stored rows."""
    updates = materialize(daily_balances(events), "fresh-balances")
    mart.replace(
        mart.read().join(updates, list(MART_KEY), "left_anti").unionByName(updates)
    )
