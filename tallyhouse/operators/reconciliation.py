"""Reconciliation checks across layers, across duplicate events, and between stored and incoming rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.frames import calendar_frame, union_all
from tallyhouse.functions.dates import (
    DAY,
    date_range,
    utc_midnight,
    utc_day,
    in_date_range,
)
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.functions.predicates import (
    any_of,
    is_stageable,
    matching_condition_names,
)
from tallyhouse.operators.profiling import repeated_ids
from tallyhouse.operators.skew import salted_join
from tallyhouse.operators.staging import stage_bookings, stage_events
from tallyhouse.schema import (
    EVENT_BODY_COLUMNS,
    EVENT_COLUMNS,
    MART_COLUMNS,
    MART_KEY,
    TOTAL_TYPE,
)
from tallyhouse.sources.scratch import materialize


def compute_control_totals(raw: DataFrame) -> DataFrame:
    """Break down raw row counts and net amounts per event day into invalid, duplicate and staged."""

    def aggregate_by_day(df: DataFrame, kind: Column) -> DataFrame:
        return df.groupBy(utc_day("event_ts").alias("ds"), kind.alias("kind")).agg(
            count("*").alias("rows"), total("signed_amount").alias("net")
        )

    def build_breakdown(measure: str) -> Sequence[Column]:
        invalid, valid, staged = (
            coalesce_zero(F.sum(when(col("kind") == kind, col(measure))))
            for kind in ("invalid", "valid", "staged")
        )
        return [
            (invalid + valid).alias(f"raw_{measure}"),
            invalid.alias(f"invalid_{measure}"),
            (valid - staged).alias(f"duplicate_{measure}"),
            staged.alias(f"staged_{measure}"),
        ]

    raw_totals = aggregate_by_day(
        raw, when(is_stageable(), "valid").otherwise("invalid")
    )
    staged_totals = aggregate_by_day(stage_bookings(raw), lit("staged"))
    return (
        union_all([raw_totals, staged_totals])
        .groupBy("ds")
        .agg(*build_breakdown("rows"), *build_breakdown("net"))
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return event IDs with conflicting duplicates, for which staging must choose one version.

    IDs are counted first so that the expensive comparison only runs on the few with duplicates.
    """
    valid = raw.filter(is_stageable()).select(*EVENT_COLUMNS)
    duplicate_ids = materialize(repeated_ids(valid), "repeated-ids")
    rows = valid.withColumn("input_part", spark_partition_id())
    duplicates = salted_join(
        rows, duplicate_ids, ["event_id"], "copies", ["event_ts", "input_part"]
    )
    versions = duplicates.drop("input_part").distinct()

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    signed_amount = coalesce_zero("signed_amount")
    return (
        versions.groupBy("event_id", "copies")
        .agg(
            count("*").alias("versions"),
            count_distinct("seller_id").alias("sellers"),
            count_distinct(utc_day("event_ts")).alias("event_days"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            (F.max(signed_amount) - F.min(signed_amount))
            .cast(TOTAL_TYPE)
            .alias("amount_spread"),
            matching_condition_names(
                {name: has_conflict(name) for name in EVENT_BODY_COLUMNS}
            ).alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )


def compute_migration_diff(
    raw: DataFrame, legacy: DataFrame, first: date, last: date
) -> DataFrame:
    """Diff staged events against the legacy warehouse, where either version is in the date range.

    Deduplication keeps the earliest record, so raw rows after the range only matter for the few
    legacy events that have no match on or before ``last``.
    """

    def nest_event_body(events: DataFrame, name: str) -> DataFrame:
        return events.select("event_id", struct(*EVENT_BODY_COLUMNS).alias(name))

    new, old = col("new"), col("old")
    is_after_period = col("event_ts") >= lit(utc_midnight(last + DAY))
    in_period = in_date_range("new.event_ts", first, last) | in_date_range(
        "old.event_ts", first, last
    )
    staged = nest_event_body(stage_events(raw.filter(~is_after_period)), "new")
    joined = staged.join(nest_event_body(legacy, "old"), "event_id", "full")
    joined = materialize(
        joined.filter(in_period & ~new.eqNullSafe(old)), "disagreements"
    )

    # If the unmatched IDs fit in a broadcast, they filter the later rows at scan time.
    unmatched_ids = materialize(
        joined.filter(new.isNull()).select("event_id"), "unmatched-ids"
    )
    later_matches = stage_events(raw.filter(is_after_period)).join(
        unmatched_ids, "event_id", "left_semi"
    )
    joined = joined.join(nest_event_body(later_matches, "moved"), "event_id", "left")
    joined = joined.withColumn("new", coalesce(new, "moved"))

    status = when(new.isNull(), "only_legacy").when(old.isNull(), "only_staged")
    differing_columns = matching_condition_names(
        {name: ~new[name].eqNullSafe(old[name]) for name in EVENT_BODY_COLUMNS}
    )
    net_difference = coalesce_zero("new.signed_amount") - coalesce_zero(
        "old.signed_amount"
    )
    return joined.select(
        "event_id",
        status.otherwise("changed").alias("status"),
        when(status.isNull(), differing_columns).alias("differing_columns"),
        net_difference.cast(TOTAL_TYPE).alias("net_difference"),
    )


def detect_mart_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the seller-days on which the stored mart differs from the recomputed one.

    ``drift`` is ``missing`` for a day absent from the mart, ``orphaned`` for one without events, and
    otherwise ``stale``. Gap columns are stored minus recomputed, treating missing values as 0.
    """
    measures = [name for name in MART_COLUMNS if name not in MART_KEY]
    joined = stored.select(*MART_KEY, struct(*measures).alias("held")).join(
        recomputed.select(*MART_KEY, struct(*measures).alias("due")),
        list(MART_KEY),
        "full",
    )
    actual, expected = col("held"), col("due")
    has_mismatch = any_of(~actual[name].eqNullSafe(expected[name]) for name in measures)
    drift = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "orphaned")
        .when(has_mismatch, "stale")
    )

    def compute_difference(name: str) -> Column:
        return (coalesce_zero(actual[name]) - coalesce_zero(expected[name])).cast(
            TOTAL_TYPE
        )

    return joined.select(
        *MART_KEY,
        drift.alias("drift"),
        compute_difference("net_change").alias("net_gap"),
        compute_difference("running_balance").alias("balance_gap"),
    ).dropna(subset="drift")


def reload_preview(
    stored: DataFrame, incoming: DataFrame, first: date, last: date
) -> DataFrame:
    """Summarize, per day, what overwriting ``stored`` with ``incoming`` would add and remove."""

    def filter_and_tag(df: DataFrame, is_incoming: bool) -> DataFrame:
        in_period = df.filter(in_date_range("event_ts", first, last))
        return in_period.select(*EVENT_COLUMNS, lit(is_incoming).alias("is_offered"))

    versions = (
        union_all([filter_and_tag(stored, False), filter_and_tag(incoming, True)])
        .groupBy(*EVENT_COLUMNS)
        .agg(
            count_if(~col("is_offered")).alias("held"),
            count_if("is_offered").alias("sent"),
        )
        .withColumn("ds", utc_day("event_ts"))
    )
    row_delta = col("sent") - col("held")
    return (
        union_all(
            [
                versions,
                calendar_frame(stored.sparkSession, date_range(first, last), "ds"),
            ]
        )
        .groupBy("ds")
        .agg(
            coalesce_zero(F.sum(least("held", "sent"))).alias("unchanged_rows"),
            F.sum(greatest(row_delta, lit(0))).alias("added_rows"),
            F.sum(greatest(-row_delta, lit(0))).alias("removed_rows"),
            total(row_delta * col("signed_amount")).alias("net_effect"),
        )
        .withColumn("needs_reload", col("added_rows") + col("removed_rows") > 0)
    )
