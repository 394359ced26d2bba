"""Data profiling for the raw layer, to surface problems that row-level checks cannot detect."""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    lag,
    length,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, StringType

from tallyhouse.frames import explode_structs, literal_frame, union_all
from tallyhouse.functions.dates import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    utc_midnight,
    seconds_between,
    time_bucket,
    utc_day,
)
from tallyhouse.functions.event_text import empty_as_null
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.functions.predicates import is_not_in
from tallyhouse.operators.ordered import key_total, running_sum, apply_window_scans
from tallyhouse.schema import (
    DIRECTIONS,
    EVENT_COLUMNS,
    EVENT_TYPES,
    LEGACY_MAX_AMOUNT,
    REQUIRED_COLUMNS,
    build_schema,
)

VALUE_COUNT_SCHEMA = build_schema(
    column_name=StringType(), value=StringType(), rows=LongType()
)


def to_lossless_string(df: DataFrame, column: str) -> Column:
    """Cast a column to string, keeping distinct values distinct even across a DST fall-back."""
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    return (unix_micros(column) if is_timestamp else col(column)).cast("string")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``value``, including nulls, in a single scan."""
    value_structs = [
        struct(
            lit(name).alias("column_name"), to_lossless_string(df, name).alias("value")
        )
        for name in columns
    ]
    return (
        explode_structs(df, value_structs)
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )


def column_profile(df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Compute each column's null count, distinct count and top value frequency.

    String columns also get an empty string count and a maximum length.
    """
    zero_counts = literal_frame(
        df.sparkSession, VALUE_COUNT_SCHEMA, [(c, None, 0) for c in columns]
    )
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    value = col("value")

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("rows")).otherwise(0)

    return (
        union_all([value_counts(df, columns), zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(row_count_if(value.isNull())).alias("null_rows"),
            count(value).alias("distinct_values"),
            F.max(row_count_if(value.isNotNull())).alias("top_value_rows"),
            when(is_string, F.sum(row_count_if(value == ""))).alias("empty_rows"),
            when(is_string, coalesce_zero(F.max(length(value))))
            .cast("long")
            .alias("max_length"),
        )
    )


def repeated_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate event ids with their row count in ``copies``. Null ids form one group."""
    return (
        raw.groupBy("event_id")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def count_nulls(raw: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return one row with each column's null count. Empty strings do not count as null."""
    return raw.agg(
        *[count_if(col(name).isNull()).alias(f"null_{name}") for name in columns]
    )


def find_amounts_over_limit(
    raw: DataFrame, limit: Decimal = LEGACY_MAX_AMOUNT
) -> DataFrame:
    """Return rows whose ``amount`` (not its absolute value) exceeds ``limit``."""
    return raw.filter(col("amount") > lit(limit)).select(*EVENT_COLUMNS)


def category_drift(raw: DataFrame) -> DataFrame:
    """Summarize unknown event types and directions per source, with their impact and load times."""

    def extract_unknown_value(column: str, allowed: Sequence[str]) -> Column:
        value_struct = struct(
            lit(column).alias("column_name"), col(column).alias("found_value")
        )
        return when(is_not_in(column, allowed), value_struct)

    unknown_values = explode_structs(
        raw,
        [
            extract_unknown_value("event_type", EVENT_TYPES),
            extract_unknown_value("direction", DIRECTIONS),
        ],
        keep=["source_system", "seller_id", "loaded_at", "signed_amount"],
    )
    return unknown_values.groupBy("column_name", "found_value", "source_system").agg(
        count("*").alias("row_count"),
        count_distinct(empty_as_null(col("seller_id"))).alias("sellers"),
        F.min("loaded_at").alias("first_seen"),
        F.max("loaded_at").alias("last_seen"),
        total("signed_amount").alias("net_amount"),
    )


def arrival_lateness(
    raw: DataFrame,
    late_after: timedelta = DAY,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute exact percentiles of each source's delivery delay in seconds.

    Spark's exact percentile would collect all of a source's values in one task, so this builds a
    histogram of delays and derives the percentiles from its cumulative counts.
    """
    delay, row_count = col("delay"), col("rows")
    histogram = (
        raw.filter(col("event_ts").isNotNull())
        .groupBy(
            "source_system", seconds_between("event_ts", "loaded_at").alias("delay")
        )
        .agg(count("*").alias("rows"))
    )
    cumulative = apply_window_scans(
        histogram,
        ["source_system"],
        ["delay"],
        so_far=running_sum(row_count),
        in_all=key_total(row_count),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("so_far") * 100 >= col("in_all") * percent
        return F.min(when(reaches_percentile, delay)).alias(f"p{percent}_seconds")

    return cumulative.groupBy("source_system").agg(
        F.sum(row_count).alias("deliveries"),
        coalesce_zero(F.sum(when(delay < 0, row_count))).alias("early_rows"),
        coalesce_zero(
            F.sum(when(delay > int(late_after.total_seconds()), row_count))
        ).alias("late_rows"),
        *map(percentile, percentiles),
        F.max(delay).alias("max_seconds"),
    )


def find_source_outages(raw: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a source's consecutive events.

    No such gap fits inside a time bucket of that length, so only the first and last event of each
    bucket need to be sorted.
    """
    buckets = (
        raw.filter(col("event_ts").isNotNull() & (col("source_system") != ""))
        .groupBy("source_system", time_bucket("event_ts", max_gap).alias("slot"))
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    source_window = Window.partitionBy("source_system").orderBy("slot")
    gaps = buckets.select(
        "source_system",
        lag("last_ts").over(source_window).alias("silent_from"),
        col("first_ts").alias("silent_until"),
    )
    outages = gaps.filter(
        micros_between("silent_from", "silent_until") > to_micros(max_gap)
    )
    return outages.withColumn(
        "silent_seconds", seconds_between("silent_from", "silent_until")
    )


def check_source_volumes(
    raw: DataFrame, through: date, weeks: int = 4, tolerance_pct: int = 25
) -> DataFrame:
    """Compare each source's daily row count with its same-weekday median over the last ``weeks``.

    An event day is evaluated if the source was active in most of those weeks, even if the day has
    no rows itself. Its ``verdict`` is ``low`` or ``high`` if it deviates by more than both
    ``tolerance_pct`` and three standard deviations of a Poisson count of that size.
    """
    week_offset = col("age")
    baseline = col("usual_rows")
    daily = (
        raw.filter(col("event_ts") < lit(utc_midnight(through + DAY)))
        .groupBy("source_system", utc_day("event_ts").alias("ds"))
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(weeks))))
        .groupBy("source_system", date_add("ds", week_offset * 7).alias("ds"))
        .agg(
            coalesce_zero(F.max(when(week_offset == 0, col("count")))).alias(
                "row_count"
            ),
            sort_array(collect_list(when(week_offset > 0, col("count"))), False).alias(
                "earlier"
            ),
        )
        .withColumn("usual_rows", get("earlier", weeks // 2))
        .drop("earlier")
    )
    deviation = col("row_count") - baseline
    is_anomalous = (F.abs(deviation) * 100 > baseline * tolerance_pct) & (
        F.abs(deviation) > 3 * sqrt(baseline)
    )
    verdict = when(~is_anomalous, "usual").when(deviation < 0, "low").otherwise("high")
    eligible_days = daily.filter(baseline.isNotNull() & (col("ds") <= lit(through)))
    return eligible_days.withColumn("verdict", verdict)
