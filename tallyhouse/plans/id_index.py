"""Index of event IDs and their earliest dates, so that a refresh need not restage history."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StringType

from tallyhouse.functions.dates import utc_day
from tallyhouse.schema import build_schema
from tallyhouse.sources.buckets import Buckets

_SCHEMA = build_schema(event_id=StringType(), dt=DateType(), write_id=StringType())


@dataclass(frozen=True)
class IdIndex:
    """The ID and date of every staged event, bucketed by ID so that joins do not shuffle the index.

    Storage is append-only. This object defines which rows are valid and is published together
    with the mart, so an interrupted write has no visible effect.
    """

    path: str
    buckets: int
    valid_before: Mapping[str, str]
    """Maps each active write ID to the first day superseded by a later write."""

    @classmethod
    def of(cls, events: DataFrame, base_dir: str) -> "IdIndex":
        """Build a new index of staged events under ``base_dir``."""
        num_buckets = Buckets.lasting(events.sparkSession, "event_id").count
        return cls(f"{base_dir}/{uuid.uuid4().hex}", num_buckets, {}).replaced_from(
            date.min, events
        )

    def replaced_from(self, day: date, events: DataFrame) -> "IdIndex":
        """Write ``events`` and return an index in which they replace all entries from ``day`` on."""
        write_id = uuid.uuid4().hex
        entries = events.select("event_id", utc_day("event_ts"), lit(write_id)).toDF(
            *_SCHEMA.names
        )
        Buckets(["event_id"], self.buckets).append(entries, self.path)
        cutoffs = {
            prior_id: min(cutoff, day.isoformat())
            for prior_id, cutoff in self.valid_before.items()
        }
        return replace(self, valid_before=cutoffs | {write_id: date.max.isoformat()})

    def not_taken_before(self, day: date, events: DataFrame) -> DataFrame:
        """Return events whose ID has no entry before ``day``. Only ``events`` is shuffled."""
        cutoffs_sql = ", ".join(
            f"'{write_id}', DATE'{cutoff}'"
            for write_id, cutoff in self.valid_before.items()
        )
        entries = Buckets(["event_id"], self.buckets).read(
            events.sparkSession, self.path, _SCHEMA
        )
        existing_ids = entries.filter(col("dt") < lit(day)).filter(
            f"dt < map({cutoffs_sql})[write_id]"
        )
        return events.repartition(self.buckets, "event_id").join(
            existing_ids, "event_id", "left_anti"
        )
