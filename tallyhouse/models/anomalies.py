"""Per-seller anomaly scoring for events.

The probability of an event's type, source, hour of day and amount bucket is estimated from the
seller's other events, smoothed with a marketplace-wide prior that dominates for sellers with little
history. The score is the sum of the four surprisals (negative log probabilities), in bits: each
additional bit means the event is half as likely.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    greatest,
    lit,
    log2,
    map_from_entries,
    pmod,
    row_number,
    signum,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from tallyhouse.frames import explode_structs, join_null_safe
from tallyhouse.functions.dates import HOUR, time_bucket
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.predicates import all_of
from tallyhouse.operators.skew import salted_join
from tallyhouse.schema import EVENT_TYPES
from tallyhouse.sources.scratch import materialize

FEATURES = ("amount", "type", "source", "hour")
# Prior strength: the event count at which a seller's history and the marketplace have equal weight.
PRIOR_EVENTS = 20
_CELL_KEYS = ["kind", "value"]
_EVENT_COLUMNS = ["event_id", "seller_id", "event_ts"]
# Free-text features with unbounded cardinality. The rest total at most a few hundred values.
_UNBOUNDED_FEATURES = ("type", "source")
# Number of the marketplace's most frequent types and sources packed into each seller's profile row.
_PACKED_TEXTS = 128


def _values() -> dict[str, Column]:
    """Return the expression for each feature. Amounts are bucketed by sign and power of two, and
    compared only within their family: one per known event type, plus one for all other types.
    """
    family = array_position(lit(list(EVENT_TYPES)), coalesce("event_type", lit("")))
    amount = col("signed_amount")
    amount_bucket = (signum(amount) * ceil(log2(F.abs(amount) + 1))).cast("int")
    expressions = {
        "amount": concat_ws(":", family, amount_bucket),
        "type": col("event_type"),
        "source": col("source_system"),
        "hour": pmod(time_bucket("event_ts", HOUR), lit(24)),
        "family": family,
        "any": lit(""),
    }
    return {feature: expr.cast("string") for feature, expr in expressions.items()}


def _extract_features(events: DataFrame, *keep: Column | str) -> DataFrame:
    return events.select(
        *keep, *[expr.alias(feature) for feature, expr in _values().items()]
    )


def _unpivot_features(features_df: DataFrame, *keep: str) -> DataFrame:
    cells = [
        struct(lit(name).alias("kind"), col(name).alias("value")) for name in _values()
    ]
    return explode_structs(features_df, cells, keep)


def _cells_for_feature(cells: DataFrame, feature: str) -> DataFrame:
    """Filter (``kind``, ``value``) cells to one feature and rename the columns to join to events."""
    renames = {name: f"{feature}_{name}" for name in ("own", "pooled", "number")} | {
        "value": feature
    }
    return cells.filter(col("kind") == feature).drop("kind").withColumnsRenamed(renames)


@dataclass(frozen=True)
class HabitModel:
    profiles: DataFrame
    """Per-seller event counts (``own``) by ``kind`` and ``value``."""
    marketplace: DataFrame
    """Marketplace-wide event counts (``pooled``) by ``kind`` and ``value``."""

    @classmethod
    def fit(cls, events: DataFrame, path: str) -> "HabitModel":
        """Fit on staged events and save the model under ``path``, which must be new."""
        # Colocate each seller's events so that cells are partially aggregated before the shuffle.
        # The groupBy cannot reuse this hash partitioning, so Spark is free to split a skewed seller.
        features_df = _extract_features(
            events, "seller_id", xxhash64("seller_id").alias("place")
        )
        features_df = features_df.hint("rebalance", "place")
        by_seller = _unpivot_features(features_df, "seller_id").groupBy(
            "seller_id", *_CELL_KEYS
        )
        by_seller.agg(F.count("*").alias("own")).write.parquet(f"{path}/profiles")
        by_cell = events.sparkSession.read.parquet(f"{path}/profiles").groupBy(
            _CELL_KEYS
        )
        by_cell.agg(F.sum("own").alias("pooled")).write.parquet(f"{path}/marketplace")
        return cls.load(events.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HabitModel":
        return cls(
            *[
                spark.read.parquet(f"{path}/{table}")
                for table in ("profiles", "marketplace")
            ]
        )

    def score(self, events: DataFrame, were_fitted: bool) -> DataFrame:
        """Return each staged event's four surprisals, their sum and the top feature (``main_reason``).

        Set ``were_fitted`` when scoring training data: leave-one-out counts then keep an event from
        lowering its own score. ``events`` is read twice, so materialize it if it is expensive.
        """
        counts_df = self._with_counts(events)

        def adjusted_count(feature: str, scope: str) -> Column:
            return greatest(
                coalesce_zero(f"{feature}_{scope}") - int(were_fitted), lit(0)
            )

        def surprisal(feature: str) -> Column:
            peer_group = "family" if feature == "amount" else "any"
            prior = (adjusted_count(feature, "pooled") + 0.5) / (
                adjusted_count(peer_group, "pooled") + 1
            )
            smoothed_count = adjusted_count(feature, "own") + PRIOR_EVENTS * prior
            return log2(
                (adjusted_count(peer_group, "own") + PRIOR_EVENTS) / smoothed_count
            )

        scores = {feature: col(f"{feature}_surprise") for feature in FEATURES}
        top_feature = greatest(
            *[
                struct(scores[name].alias("bits"), lit(name).alias("aspect"))
                for name in FEATURES
            ]
        )
        scored = counts_df.select(
            *_EVENT_COLUMNS, *[surprisal(f).alias(f"{f}_surprise") for f in FEATURES]
        )
        summary_columns = {
            "anomaly_score": sum(scores.values()),
            "main_reason": top_feature["aspect"],
        }
        return scored.withColumns(summary_columns)

    def _with_counts(self, events: DataFrame) -> DataFrame:
        """Return each event with its ``<kind>_own`` and ``<kind>_pooled`` counts, null if unseen.

        A seller's counts for the common cells are packed into one row of bounded size, so a single
        join retrieves them all. Only events with a rare type or source need extra joins by value.
        """
        common_cells = self._common_cells()
        df = _extract_features(events, *_EVENT_COLUMNS)
        for feature in _values():
            cell_indices = _cells_for_feature(common_cells.drop("pooled"), feature)
            df = join_null_safe(df, broadcast(cell_indices), [feature], "left")

        is_packed = all_of(
            [col(f"{feature}_number").isNotNull() for feature in _UNBOUNDED_FEATURES]
        )
        rare_df = df.filter(~is_packed)
        for feature in _UNBOUNDED_FEATURES:
            own = _cells_for_feature(self.profiles, feature)
            pooled = _cells_for_feature(self.marketplace, feature)
            rare_df = salted_join(
                rare_df,
                own,
                ["seller_id", feature],
                f"{feature}_own",
                _EVENT_COLUMNS,
                "left",
            )
            rare_df = salted_join(
                rare_df, pooled, [feature], f"{feature}_pooled", _EVENT_COLUMNS, "left"
            )
        df = df.filter(is_packed).unionByName(rare_df, allowMissingColumns=True)
        df = salted_join(
            df,
            self._packed(common_cells),
            ["seller_id"],
            "events",
            _EVENT_COLUMNS,
            "left",
        )

        pooled = transform(
            sort_array(collect_list(struct("number", "pooled"))),
            lambda cell: cell["pooled"],
        )
        df = df.crossJoin(broadcast(common_cells.agg(pooled.alias("pooled"))))
        counts = []
        for feature, scope in product(_values(), ("own", "pooled")):
            name = f"{feature}_{scope}"
            count = try_element_at(scope, col(f"{feature}_number"))
            counts.append(
                (
                    coalesce(count, name) if feature in _UNBOUNDED_FEATURES else count
                ).alias(name)
            )
        return df.select(*_EVENT_COLUMNS, *counts)

    def _common_cells(self) -> DataFrame:
        """Return marketplace cells, excluding rare types and sources, with a 1-based ``number``."""
        is_unbounded = col("kind").isin(*_UNBOUNDED_FEATURES)
        order = [desc("pooled"), *_CELL_KEYS]
        top_text_cells = (
            self.marketplace.filter(is_unbounded).orderBy(*order).limit(_PACKED_TEXTS)
        )
        cells = self.marketplace.filter(~is_unbounded).unionByName(top_text_cells)
        cell_index = row_number().over(Window.orderBy(*order))
        return materialize(cells.withColumn("number", cell_index), "common-cells")

    def _packed(self, common_cells: DataFrame) -> DataFrame:
        """Return each seller's ``events`` count and a map from cell number to ``own`` count."""
        cells = join_null_safe(
            self.profiles, broadcast(common_cells), _CELL_KEYS, "inner"
        )
        count_map = map_from_entries(sort_array(collect_list(struct("number", "own"))))
        packed = cells.groupBy("seller_id").agg(
            F.max("own").alias("events"), count_map.alias("own")
        )
        return materialize(packed, "packed-profiles")
