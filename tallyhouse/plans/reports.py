"""Reporting tables for finance, risk and audit, and the jobs that populate them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.frames import empty_frame
from tallyhouse.functions.dates import DAY, month_range, next_month
from tallyhouse.operators.changes import HISTORY_SCHEMA, build_change_history
from tallyhouse.operators.features import compute_rolling_features
from tallyhouse.operators.sketches import active_sellers, build_daily_seller_sketches
from tallyhouse.operators.staging import stage_bookings
from tallyhouse.operators.statements import STATEMENT_SCHEMA, monthly_statements
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import RAW_SCHEMA
from tallyhouse.sources.tables import KeyedTable, PartitionedTable, SnapshotTable


class StatementMart:
    """Monthly statements per seller, partitioned by month."""

    def __init__(self, warehouse: Warehouse):
        path = warehouse.path("dwh/monthly_statements")
        self.table = PartitionedTable(
            warehouse.spark, path, STATEMENT_SCHEMA, "month_start", ["seller_id"]
        )

    def issue(self, raw: DataFrame, start: date, end: date) -> None:
        """Write or overwrite full-month statements for the months of ``start`` through ``end``."""
        events = stage_bookings(raw, through=next_month(end) - DAY)
        statements = monthly_statements(events, start, end)
        self.table.replace_partitions(statements, clear=month_range(start, end))


class FeatureMart:
    """Rolling-window features per seller and day, with one table per window configuration."""

    def __init__(self, warehouse: Warehouse, window_days: Sequence[int] = (7, 30)):
        self.window_days = window_days
        schema = compute_rolling_features(
            empty_frame(warehouse.spark, RAW_SCHEMA), window_days
        ).schema
        name = "_".join(f"{days}d" for days in window_days)
        self.table = SnapshotTable(
            warehouse.spark, warehouse.path(f"dwh/features_{name}"), schema
        )

    def rebuild(self, raw: DataFrame) -> None:
        self.table.publish(
            compute_rolling_features(stage_bookings(raw), self.window_days)
        )


class AuditTrail:
    """Full version history of each event, built from the source change log."""

    def __init__(self, warehouse: Warehouse):
        path = warehouse.path("dwh/event_history")
        self.table = SnapshotTable(warehouse.spark, path, HISTORY_SCHEMA)

    def rebuild(self, changes: DataFrame) -> None:
        self.table.publish(build_change_history(changes))


class SellerActivitySketches:
    """Compact daily sketches of distinct sellers that can be merged over any longer period."""

    def __init__(self, warehouse: Warehouse):
        schema = build_daily_seller_sketches(
            empty_frame(warehouse.spark, RAW_SCHEMA)
        ).schema
        path = warehouse.path("dwh/seller_sketches")
        self.table = KeyedTable(warehouse.spark, path, schema, key=["dt"])

    def record(self, raw: DataFrame, days: Sequence[date] | None = None) -> None:
        """Rebuild sketches for ``days`` (default: all). ``raw`` must be complete for those days."""
        day_filter = lit(True) if days is None else col("dt").isin(list(days))
        self.table.replace(build_daily_seller_sketches(raw), day_filter)

    def active_sellers(self, period_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
        return active_sellers(self.table.read(), period_days)
