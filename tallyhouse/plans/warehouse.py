"""Storage layout and catalog registration for the warehouse layers."""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import DateType, LongType, StringType, StructType

from tallyhouse.frames import sql_string_literal
from tallyhouse.functions.dates import month_start, utc_day
from tallyhouse.operators.staging import staging_view_sql
from tallyhouse.schema import (
    MART_COLUMNS,
    MART_KEY,
    MART_SCHEMA,
    RAW_SCHEMA,
    build_schema,
)
from tallyhouse.sources import files
from tallyhouse.sources.inputs import EXPORT_CHANNEL, RAW_FOLDER
from tallyhouse.sources.tables import COMMIT, PartitionedTable, SnapshotTable

LAYERS = ("raw", "staging", "dwh")
RAW_TABLE_SCHEMA = build_schema(RAW_SCHEMA, dt=DateType())
RAW_ORDER = ("seller_id", "event_ts")

_RAW_DESCRIPTION = (
    "Every delivery of a seller's financial operation, unchecked and with repeats."
)
_RAW_COLUMN_DESCRIPTIONS = {
    "event_id": "Id of the operation. Deliveries repeat it.",
    "event_ts": "When the operation happened.",
    "seller_id": "The seller whose account it moves.",
    "event_type": "order, payout, refund or fee.",
    "currency": "Currency code. Balances add all currencies up.",
    "amount": "Size of the operation, without a sign.",
    "signed_amount": "Positive for money in, negative for money out.",
    "direction": "in or out, as the source says. Flows follow the sign instead.",
    "source_system": "The system that produced the operation.",
    "loaded_at": "When the row arrived.",
    "dt": "UTC day of event_ts.",
    "channel": "How the row came in. A load replaces only the rows of its own channel.",
}


def to_raw_rows(events: DataFrame) -> DataFrame:
    """Add the ``dt`` partition column and, if absent, ``loaded_at`` set to the current time."""
    if "loaded_at" not in events.columns:
        events = events.withColumn("loaded_at", current_timestamp())
    return events.withColumn("dt", utc_day("event_ts"))


class DailyMart:
    """A table at seller-day grain, partitioned by month and overwritten atomically."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = MART_SCHEMA
    ):
        self.table = SnapshotTable(
            spark, path, build_schema(schema, month=DateType()), "month", MART_KEY
        )

    def read(self, first: date | None = None, before: date | None = None) -> DataFrame:
        """Read days in ``[first, before)``, pruning month partitions. Both bounds are optional."""
        df = self.table.read()
        month = col("month")
        day = col("dt")
        if first:
            df = df.filter((month >= lit(first.replace(day=1))) & (day >= lit(first)))
        if before:
            df = df.filter((month < lit(before)) & (day < lit(before)))
        return df.drop("month")

    def replace(
        self, df: DataFrame, first: date | None = None, **metadata: object
    ) -> None:
        """Overwrite all rows, or those from ``first`` onward. Earlier months are not rewritten."""
        month = first and first.replace(day=1)
        if first:
            df = df.unionByName(self.read(month, before=first))
        self.table.publish(
            df.withColumn("month", month_start("dt")), since=month, **metadata
        )


class Warehouse:
    """Raw events, staging view and balance mart under one root directory.

    Files are the source of truth. The catalog entries ``raw.events``, ``staging.stg_events`` and
    ``dwh.seller_balance_daily`` are derived from them, so no metastore is required.
    ``prefix`` is prepended to the three namespaces so that warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(f"not a valid namespace prefix: {prefix!r}")
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        schema = build_schema(RAW_TABLE_SCHEMA, channel=StringType())
        self.raw = PartitionedTable(
            spark, self.path(RAW_FOLDER), schema, "dt", RAW_ORDER, "channel"
        )
        self.mart = DailyMart(spark, self.path("dwh/seller_balance_daily"))
        self.raw_name = f"{prefix}raw.events"
        self.staging_name = f"{prefix}staging.stg_events"
        self.mart_name = f"{prefix}dwh.seller_balance_daily"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def replace_raw(self, events: DataFrame) -> None:
        """Overwrite the raw table with exported ``events``, discarding rows from all channels."""
        self._mark_changed(date.min)
        self.raw.overwrite(
            to_raw_rows(events).withColumn("channel", lit(EXPORT_CHANNEL))
        )
        self._update_catalog(None)

    def replace_raw_days(
        self, events: DataFrame, days: Sequence[date], channel: str = EXPORT_CHANNEL
    ) -> int:
        """Overwrite a channel's ``days``, clearing any without events, and return the row count."""
        if not days:
            return 0
        df = to_raw_rows(events).filter(col("dt").isin(list(days)))
        return self._replace_share(df, channel, days)

    def replace_channel(self, events: DataFrame, channel: str) -> int:
        """Overwrite all rows of one channel with ``events`` and return the row count."""
        return self._replace_share(to_raw_rows(events), channel, self.raw.days(channel))

    def _replace_share(self, df: DataFrame, channel: str, days: Sequence[date]) -> int:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", channel):
            raise ValueError(f"not a valid channel name: {channel!r}")
        rows_per_day = dict(df.groupBy("dt").count().collect())
        if changed_days := list(filter(None, [*days, *rows_per_day])):
            self._mark_changed(min(changed_days))
        if rows_per_day:
            self.raw.replace_partitions(df.withColumn("channel", lit(channel)))
        self.raw.clear_partitions(
            (day for day in days if day not in rows_per_day), channel
        )
        partition_specs = [
            f"dt = '{day}', channel = '{channel}'" for day in rows_per_day
        ]
        self._update_catalog(None if None in rows_per_day else partition_specs)
        return sum(rows_per_day.values())

    def exported(self, days: Sequence[date]) -> DataFrame:
        """Return the export channel's raw rows for ``days``, which a reload would overwrite."""
        return self.raw.read_partitions(days).filter(col("channel") == EXPORT_CHANNEL)

    def changed_since(self) -> date | None:
        """Return the earliest day whose raw rows were replaced since the last mart build, if any."""
        days = files.list_names(self.spark, self._changed_days_folder())
        return date.fromisoformat(min(days)) if days else None

    def register(self) -> None:
        """Create missing catalog objects and point the mart view at the current files."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} "
                f"LOCATION {sql_string_literal(self.path(layer))}"
            )
        self._register_raw()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.staging_name} AS {staging_view_sql(self.raw_name)}"
        )
        self._register_mart()

    def _changed_days_folder(self) -> str:
        # Keyed by the next mart version, so publishing it atomically marks the changes as processed.
        return self.path(
            f"ops/changed_days/for_version={self.mart.table.next_number()}"
        )

    def _mark_changed(self, day: date) -> None:
        """Mark a day as changed. Call before writing, so a crash cannot leave it untracked."""
        files.make_folder(self.spark, f"{self._changed_days_folder()}/{day}")

    def _register_raw(self) -> None:
        clauses = {
            name: f"COMMENT {sql_string_literal(text)}"
            for name, text in _RAW_COLUMN_DESCRIPTIONS.items()
        }
        clauses["loaded_at"] += " DEFAULT current_timestamp()"
        name = self.raw_name
        table = self.raw
        partition_by = ["dt", "channel"]
        if self._create_table(
            name, table.path, table.schema, partition_by, _RAW_DESCRIPTION, clauses
        ):
            self.spark.catalog.recoverPartitions(name)

    def _register_mart(self) -> None:
        table = self.mart.table
        versions_table = f"{self.mart_name}_versions"
        schema = build_schema(table.schema, **{COMMIT: LongType()})
        comment = (
            f"Every version of the mart. The current one is the view {self.mart_name}."
        )
        self._create_table(
            versions_table,
            table.path,
            schema,
            [COMMIT, table.partition_by],
            comment,
            {},
        )
        visible_commits = table.shown()
        self._add_partitions(
            versions_table,
            [
                f"`{COMMIT}` = {commit_no}, {table.partition_by} = '{month}'"
                for commit_no in visible_commits
                for month in table.partition_values(commit_no)
            ],
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.mart_name} AS "
            f"SELECT {', '.join(MART_COLUMNS)} FROM {versions_table} WHERE {table.visibility(visible_commits)}"
        )

    def _create_table(
        self,
        name: str,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        description: str,
        column_clauses: Mapping[str, str],
    ) -> bool:
        if self._is_registered(name, path):
            return False
        files.make_folder(self.spark, path)
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()} {column_clauses.get(field.name, '')}"
            for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet COMMENT {sql_string_literal(description)} "
            f"PARTITIONED BY ({', '.join(f'`{column}`' for column in partition_by)}) "
            f"LOCATION {sql_string_literal(path)} TBLPROPERTIES ('ledger.folder' = {sql_string_literal(path)})"
        )
        return True

    def _is_registered(self, name: str, path: str) -> bool:
        if not self.spark.catalog.tableExists(name):
            return False
        location = self.spark.sql(
            f"SHOW TBLPROPERTIES {name} ('ledger.folder')"
        ).first()["value"]
        if location != path:
            raise ValueError(
                f"{name} belongs to another warehouse; choose a different prefix"
            )
        return True

    def _add_partitions(self, name: str, partition_specs: Sequence[str]) -> None:
        if partition_specs:
            clauses = " ".join(f"PARTITION ({spec})" for spec in partition_specs)
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(name)

    def _update_catalog(self, partition_specs: Sequence[str] | None) -> None:
        """Register the written partitions in the catalog, or sync all partitions if given None."""
        if not self._is_registered(self.raw_name, self.raw.path):
            return
        if partition_specs is None:
            self.spark.sql(f"REPAIR TABLE {self.raw_name} SYNC PARTITIONS")
        else:
            self._add_partitions(self.raw_name, partition_specs)
