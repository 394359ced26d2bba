"""Persist the history of data quality metrics for dashboards and alerts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType

from tallyhouse.operators.quality import CHECK_NAMES, Gate, QualityReport
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import build_schema
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import KeyedTable

METRICS_SCHEMA = build_schema(
    ds=DateType(),
    total_rows=LongType(),
    **dict.fromkeys(CHECK_NAMES, LongType()),
    error_rate=DoubleType(),
    blocking=BooleanType(),
)


def get_metrics_table(warehouse: Warehouse) -> KeyedTable:
    """Return the metrics table, keyed by event date. Revalidating a day overwrites its row."""
    return KeyedTable(
        warehouse.spark, warehouse.path("dq/results"), METRICS_SCHEMA, key=["ds"]
    )


def record_quality_metrics(
    warehouse: Warehouse,
    raw: DataFrame,
    gate: Gate = Gate(),
    days: Sequence[date] | None = None,
) -> None:
    """Store metrics for ``days`` (default: all). ``raw`` must contain all rows for those days.

    Metrics are deleted for days that no longer have any rows.
    """
    day_filter = lit(True) if days is None else col("ds").isin(list(days))
    get_metrics_table(warehouse).replace(gate.daily_counts(raw), day_filter)


def validate_day(warehouse: Warehouse, day: date, gate: Gate = Gate()) -> QualityReport:
    """Validate one loaded day, reading only its partition, and store its metrics.

    Rows from non-export channels are excluded, since a corrected export could not fix them.
    """
    counts = materialize(gate.counts(warehouse.exported([day])), "gate-counts")
    get_metrics_table(warehouse).upsert(counts.withColumn("ds", lit(day)))
    return gate.report_from(counts)
