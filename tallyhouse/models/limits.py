"""Amount limits per event type, calibrated from the data by iterative sigma clipping."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, log, try_element_at
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tallyhouse.frames import literal_frame
from tallyhouse.schema import EVENT_TYPES, build_schema
from tallyhouse.sources.scratch import materialize

# Prevents floating-point error from trimming values that fall exactly on a limit.
EPSILON = 1e-9

LIMITS_SCHEMA = build_schema(
    event_type=StringType(),
    rounds=IntegerType(),
    kept_events=LongType(),
    dropped_events=LongType(),
    lower_limit=DoubleType(),
    upper_limit=DoubleType(),
)


@dataclass
class _TrimState:
    """Trimming state for one event type. Only tails are cut, so retained values form an interval."""

    low: float = -math.inf
    high: float = math.inf
    mean: float = 0.0
    reach: float = 0.0
    events: int = 0
    kept: int = 0
    trims: int = -1
    settled: bool = False

    def observe(
        self, count: int, mean_offset: float, mean_sq_offset: float, num_stddevs: float
    ) -> None:
        """Update the state from the retained values' count and first two moments about ``mean``."""
        self.settled = count == self.kept
        self.trims += not self.settled
        self.events, self.kept = max(self.events, count), count
        self.mean += mean_offset
        self.reach = num_stddevs * math.sqrt(
            max(mean_sq_offset - mean_offset * mean_offset, 0.0)
        )
        self.low = max(self.low, self.mean - self.reach - EPSILON)
        self.high = min(self.high, self.mean + self.reach + EPSILON)

    def limits(self) -> tuple[float, float]:
        """Return the lower and upper limits, converted from log scale to amounts."""
        return math.exp(self.mean - self.reach), math.exp(self.mean + self.reach)


def calibrate_limits(events: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Trim log amounts beyond ``num_stddevs`` standard deviations until the limits converge.

    Events are scanned once to build a histogram of distinct amounts. Each iteration aggregates the
    histogram and collects one row per event type.
    """
    if num_stddevs < 1:
        raise ValueError(
            "trimming at less than one standard deviation could drop every value"
        )
    valid_events = events.filter(
        col("event_type").isin(*EVENT_TYPES) & (col("amount") > 0)
    )
    histogram = materialize(
        valid_events.groupBy("event_type", "amount").count(), "amount-counts"
    )
    log_amount = log("amount")
    weight = col("count")

    # Centre values near the mean to avoid catastrophic cancellation in the variance.
    initial_means = (
        histogram.groupBy("event_type")
        .agg(F.sum(weight * log_amount) / F.sum(weight))
        .collect()
    )
    states = {
        event_type: _TrimState(mean=initial_mean)
        for event_type, initial_mean in initial_means
    }
    while unconverged := {
        event_type: state for event_type, state in states.items() if not state.settled
    }:
        low, high, mean = (
            _lookup_by_event_type(unconverged, field)
            for field in ("low", "high", "mean")
        )
        moments = (
            histogram.filter(log_amount.between(low, high))
            .groupBy("event_type")
            .agg(
                *[F.sum(weight * (log_amount - mean) ** power) for power in (1, 2)],
                F.sum(weight),
            )
        )
        for event_type, offset_sum, sq_offset_sum, count in moments.collect():
            states[event_type].observe(
                count, offset_sum / count, sq_offset_sum / count, num_stddevs
            )

    limits = [
        (
            event_type,
            state.trims,
            state.kept,
            state.events - state.kept,
            *state.limits(),
        )
        for event_type, state in states.items()
    ]
    return literal_frame(events.sparkSession, LIMITS_SCHEMA, limits)


def _lookup_by_event_type(states: dict[str, _TrimState], field: str) -> Column:
    pairs = [
        lit(item)
        for key, state in states.items()
        for item in (key, getattr(state, field))
    ]
    return try_element_at(create_map(*pairs), col("event_type"))
