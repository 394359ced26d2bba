"""Streaming jobs that maintain hourly and daily metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from tallyhouse.frames import union_all
from tallyhouse.functions.dates import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    utc_day,
    utc_hour,
)
from tallyhouse.functions.money import credit, debit, flow_totals, share, total
from tallyhouse.functions.predicates import is_above_rate, is_stageable
from tallyhouse.operators.quality import Gate
from tallyhouse.plans.warehouse import RAW_TABLE_SCHEMA, to_raw_rows
from tallyhouse.schema import (
    EVENT_COLUMNS,
    MART_KEY,
    RAW_SCHEMA,
    TOTAL_TYPE,
    build_schema,
)
from tallyhouse.sources.tables import AppendTable, KeyedTable
from tallyhouse.streaming.dedup import deduplicate_by_key, deduplicate_versions
from tallyhouse.streaming.job import OrderedJob, StreamJob, UpsertJob, is_out_of_order

# The watermark starts at the Unix epoch, so shift event time forward to keep pre-1970 events.
_WATERMARK_OFFSET = 2000 * 365 * DAY


class HourlyFlows(StreamJob):
    """Aggregates flows by event hour and type, counting and saving late events for the day reload.

    Lateness is based on the event's own first ``loaded_at``. A watermark would make it depend on
    how rows are batched, and would silently drop late events.
    """

    def __init__(
        self, spark: SparkSession, root: str, allowed_lateness: timedelta = DAY
    ):
        super().__init__(spark, root)
        self.allowed_lateness = allowed_lateness
        schema = build_schema(
            hour_start=TimestampType(),
            event_type=StringType(),
            on_time_events=LongType(),
            late_events=LongType(),
            inflow=TOTAL_TYPE,
            outflow=TOTAL_TYPE,
        )
        self.hours = KeyedTable(
            spark, f"{root}/hours", schema, key=["hour_start", "event_type"]
        )
        self.late_events = AppendTable(spark, f"{root}/late_events", RAW_TABLE_SCHEMA)

    def track(self, stream: DataFrame) -> DataFrame:
        return deduplicate_versions(stream, self.stamp, loaded_at=col("loaded_at"))

    def prepare(self, df: DataFrame) -> DataFrame:
        is_late = micros_between("event_ts", "loaded_at") > to_micros(
            self.allowed_lateness
        )
        hour = utc_hour("event_ts").alias("hour_start")
        return df.groupBy(hour, "event_type", _passthrough_key(is_late)).agg(
            count_if(~is_late).alias("on_time_events"),
            count_if(is_late).alias("late_events"),
            total(credit(), where=~is_late).alias("inflow"),
            total(debit(), where=~is_late).alias("outflow"),
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self.late_events.append(_extract_passthrough_rows(df), batch_id)
        self.hours.accumulate(df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class ProvisionalFlows(OrderedJob):
    """Aggregates on-time rows into flows per seller and day, using bounded state.

    A row is on time if it was loaded within ``horizon`` before or after its event time. Exact
    duplicates among these count once. All other rows are counted, and each distinct one is written
    to ``deferred`` for the day reload.

    In ``loaded_at`` order, no on-time row lags another by more than twice the horizon, so the
    watermark evicts state without dropping any of them. Out-of-order rows are also deferred.
    """

    def __init__(self, spark: SparkSession, root: str, horizon: timedelta = DAY):
        super().__init__(spark, root)
        self.horizon = horizon
        schema = build_schema(
            seller_id=StringType(),
            dt=DateType(),
            events=LongType(),
            inflow=TOTAL_TYPE,
            outflow=TOTAL_TYPE,
            net_change=TOTAL_TYPE,
            deferred_rows=LongType(),
        )
        self.days = KeyedTable(
            spark, f"{root}/days", schema, key=MART_KEY, month_of="dt"
        )
        self.deferred = AppendTable(spark, f"{root}/deferred", RAW_TABLE_SCHEMA)

    def track(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(is_stageable())
        watermark_delay = f"{to_micros(2 * self.horizon + MINUTE)} microseconds"
        shifted_ts = timestamp_micros(
            unix_micros("event_ts") + to_micros(_WATERMARK_OFFSET)
        )
        on_time_df = valid_df.filter(self._is_prompt()).withColumn("clock", shifted_ts)
        deduped_df = deduplicate_by_key(
            on_time_df.withWatermark("clock", watermark_delay),
            self.stamp,
            ["clock", *EVENT_COLUMNS],
            loaded_at=col("loaded_at"),
        )
        # Also route all valid rows around the stateful operator so the watermark cannot drop them.
        return union_all(
            [valid_df, deduped_df.drop("clock").withColumn("is_unseen", lit(True))]
        )

    def _is_prompt(self) -> Column:
        return F.abs(micros_between("event_ts", "loaded_at")) <= to_micros(self.horizon)

    def prepare(self, df: DataFrame) -> DataFrame:
        is_deferred = ~self._is_prompt() | is_out_of_order()
        df = df.filter(is_deferred == col("is_unseen").isNull())
        day = utc_day("event_ts").alias("dt")
        return df.groupBy("seller_id", day, _passthrough_key(is_deferred)).agg(
            F.max("loaded_at").alias("loaded_at"),
            count_if(~is_deferred).alias("events"),
            *flow_totals(when(~is_deferred, col("signed_amount"))),
            count_if(is_deferred).alias("deferred_rows"),
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self.deferred.append(_extract_passthrough_rows(df), batch_id)
        self.days.accumulate(df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class QualityMetrics(UpsertJob):
    """Counts row check failures per load hour, with an ``alert`` above the gate's error rate."""

    def __init__(self, spark: SparkSession, root: str, gate: Gate = Gate()):
        super().__init__(spark, root)
        self.gate = gate
        self.checks = gate.row_checks(RAW_SCHEMA)
        schema = build_schema(
            hour_start=TimestampType(),
            total_rows=LongType(),
            **{check.flag: LongType() for check in self.checks},
            error_rate=DoubleType(),
            alert=BooleanType(),
        )
        self.table = KeyedTable(spark, f"{root}/metrics", schema, key=["hour_start"])

    def track(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(utc_hour("loaded_at").alias("hour_start")).agg(
            count("*").alias("total_rows"),
            *[count_if(check.violation).alias(check.flag) for check in self.checks],
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        error_count = sum(
            col(check.flag) for check in self.checks if check.severity == "error"
        )
        rate_columns = {
            "error_rate": share(error_count, "total_rows"),
            "alert": is_above_rate(
                error_count, col("total_rows"), self.gate.max_error_rate
            ),
        }
        return df.withColumns(rate_columns)


def _passthrough_key(condition: Column) -> Column:
    """Build a grouping key that preserves the few rows matching ``condition`` in an aggregation."""
    return when(condition, struct(*RAW_SCHEMA.names)).alias("whole_row")


def _extract_passthrough_rows(aggregated_df: DataFrame) -> DataFrame:
    """Return the rows preserved by ``_passthrough_key``, in the raw table's schema."""
    return to_raw_rows(aggregated_df.dropna(subset="whole_row").select("whole_row.*"))
