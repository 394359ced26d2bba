"""Processes a backlog of requests to reload and quality-check individual days.

Processing a long queue one request at a time would parse each export and rewrite each day many
times. Since a request overwrites its whole daily partition, every outcome can be derived from
per-day counts, and only the last accepted request for each day has to be written.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, max_by, struct, when
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from tallyhouse.frames import union_all
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.quality import Gate
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import build_schema
from tallyhouse.sources.exports import ParsedExport, parse_exports
from tallyhouse.sources.tables import AppendTable

REFUSED = "refused"
BLOCKED = "blocked"
PASSED = "passed"
_REQUEST_ORDER = ("requested_at", "request_id")

RUN_LOG_SCHEMA = build_schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    ds=DateType(),
    export_name=StringType(),
    status=StringType(),
    rows_before=LongType(),
    rows_after=LongType(),
)


class CatchUpRunner:
    """Processes reload requests using the exports under ``exports_root`` and records them in ``log``.

    ``intents`` is a write-ahead log: outcomes are written there before the raw table changes and to
    ``log`` afterwards. An interrupted run is recovered from its intent, whose counts were computed
    against the table before the change.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        exports_root: str,
        gate: Gate = Gate(),
        multiline: bool = False,
    ):
        self.warehouse = warehouse
        self.exports_root = exports_root
        self.gate = gate
        self.multiline = multiline
        self.intents = AppendTable(
            warehouse.spark, warehouse.path("ops/run_intents"), RUN_LOG_SCHEMA
        )
        self.log = AppendTable(
            warehouse.spark, warehouse.path("ops/run_log"), RUN_LOG_SCHEMA
        )

    def serve(self, requests: DataFrame) -> None:
        """Process requests not yet in the log, ordered by ``requested_at`` and ``request_id``."""
        batch_id = self.log.next_number()
        if self.intents.next_number() > batch_id:
            uncommitted = self.intents.read_batch(batch_id)
            self._carry_out(batch_id, self._parse(_collect_requested_days(uncommitted)))
            batch_id += 1

        pending = requests.join(self.log.read(), "request_id", "left_anti")
        if days := _collect_requested_days(pending):
            exports = self._parse(days)
            self.intents.append(self._outcomes(pending, days, exports), batch_id)
            self._carry_out(batch_id, exports)

    def _parse(self, days: list[date]) -> ParsedExport:
        is_requested_day = utc_day("event_ts").isin(days)
        return parse_exports(
            self.warehouse.spark, self.exports_root, is_requested_day, self.multiline
        )

    def _outcomes(
        self, requests: DataFrame, days: list[date], exports: ParsedExport
    ) -> DataFrame:
        export_validity = (
            union_all([exports.file_faults, exports.records.select("export_name")])
            .groupBy("export_name")
            .agg((coalesce_zero(F.sum("malformed_records")) == 0).alias("is_sound"))
        )
        dated_records = exports.records.withColumn("ds", utc_day("event_ts"))
        incoming_counts = self.gate.counts(dated_records, ["export_name", "ds"])
        stored_counts = (
            self.warehouse.exported(days).groupBy(col("dt").alias("ds")).count()
        )

        rows_loaded = when(col("is_sound"), coalesce_zero("total_rows"))
        day_window = Window.partitionBy("ds").orderBy(*_REQUEST_ORDER)
        preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
        rows_before = coalesce(
            last(rows_loaded, ignorenulls=True).over(preceding_window),
            coalesce_zero("count"),
        )
        status = (
            when(rows_loaded.isNull(), REFUSED)
            .when(col("blocking"), BLOCKED)
            .otherwise(PASSED)
        )
        return (
            requests.join(export_validity, "export_name", "left")
            .join(incoming_counts, ["export_name", "ds"], "left")
            .join(stored_counts, "ds", "left")
            .withColumns({"status": status, "rows_before": rows_before})
            .withColumn("rows_after", coalesce(rows_loaded, "rows_before"))
        )

    def _carry_out(self, batch_id: int, exports: ParsedExport) -> None:
        outcomes = self.intents.read_batch(batch_id)
        latest_accepted = (
            outcomes.filter(col("status") != REFUSED)
            .groupBy("ds")
            .agg(max_by("export_name", struct(*_REQUEST_ORDER)).alias("export_name"))
        )
        dated_records = exports.records.withColumn("ds", utc_day("event_ts"))
        records = dated_records.join(
            latest_accepted, ["export_name", "ds"], "left_semi"
        )
        self.warehouse.replace_raw_days(
            records, _collect_requested_days(latest_accepted)
        )
        self.log.append(outcomes, batch_id)


def _collect_requested_days(requests: DataFrame) -> list[date]:
    """Collect the distinct requested days: at most one value per partition of the raw table."""
    return [row.ds for row in requests.select("ds").distinct().collect()]
