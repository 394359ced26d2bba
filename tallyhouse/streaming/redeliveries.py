"""Redelivery suppression for consumers that cannot apply corrections and should not see retries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import DAY, to_micros, micros_between
from tallyhouse.functions.predicates import is_stageable
from tallyhouse.operators.throttle import find_throttled_timestamps
from tallyhouse.schema import EVENT_BODY_COLUMNS, RAW_SCHEMA
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import AppendTable, SnapshotTable
from tallyhouse.streaming.job import OrderedJob, is_out_of_order

_DELIVERY_KEY = ["event_id", "loaded_at"]


class RedeliveryFilter(OrderedJob):
    """Emits an event's first delivery, then suppresses its id for ``quiet_period``.

    ``dropDuplicatesWithinWatermark`` evicts ids only between batches, so its output depends on
    batch boundaries. This job's output does not, and its ``memory`` table holds only ids whose
    quiet period has not expired. That is not enough state to deduplicate rows that arrive out of
    ``loaded_at`` order, so they are written to ``out_of_order``.
    """

    def __init__(self, spark: SparkSession, root: str, quiet_period: timedelta = DAY):
        super().__init__(spark, root)
        self.quiet_period = quiet_period
        self.emitted = AppendTable(spark, f"{root}/emitted", RAW_SCHEMA)
        self.out_of_order = AppendTable(spark, f"{root}/out_of_order", RAW_SCHEMA)
        self.memory = SnapshotTable(
            spark,
            f"{root}/memory",
            StructType([RAW_SCHEMA[name] for name in _DELIVERY_KEY]),
        )

    def track(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_stageable())

    def prepare(self, df: DataFrame) -> DataFrame:
        first_version = F.min(struct(*EVENT_BODY_COLUMNS)).alias("copy")
        keys = [*_DELIVERY_KEY, "reached"]
        return df.groupBy(keys).agg(first_version).select(*keys, "copy.*")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self.out_of_order.append(df.filter(is_out_of_order()), batch_id)
        # A delivery in state precedes all others for its id, so it starts the first quiet period.
        state_df = self.memory.read(batch_id)
        df = df.filter(~is_out_of_order()).join(state_df, _DELIVERY_KEY, "left_anti")
        deliveries = df.select(_DELIVERY_KEY).unionByName(state_df)
        suppressed = find_throttled_timestamps(
            deliveries, "event_id", "loaded_at", self.quiet_period
        )
        suppressed = materialize(suppressed, "suppressed-deliveries")
        self.emitted.append(df.join(suppressed, _DELIVERY_KEY, "left_anti"), batch_id)

        emitted_keys = (
            self.emitted.read_batch(batch_id)
            .select(_DELIVERY_KEY)
            .unionByName(state_df)
        )
        max_loaded_at = deliveries.agg(F.max("loaded_at")).scalar()
        in_quiet_period = micros_between("loaded_at", max_loaded_at) < to_micros(
            self.quiet_period
        )
        self.memory.publish(emitted_keys.filter(in_quiet_period), batch=batch_id)

    def result(self) -> DataFrame:
        return self.emitted.read()
