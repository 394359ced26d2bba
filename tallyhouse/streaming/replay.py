"""Replays historical data through a streaming job in arrival order to bootstrap its state.

Jobs that accept rows in any order can use ``inputs.read_table_stream`` instead.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from tallyhouse.frames import with_range_index
from tallyhouse.sources import files
from tallyhouse.streaming.job import StreamJob


class ReplayBacklog:
    """Rows range-partitioned by ``arrival_col`` into similarly sized deliveries under ``root``.

    Rows with the same timestamp stay in the same delivery. Deliveries are rebalanced before
    writing, so the file count depends on their size rather than on the number of input tasks.
    """

    def __init__(self, rows: DataFrame, arrival_col: str, deliveries: int, root: str):
        self._spark = rows.sparkSession
        self._waiting = f"{root}/backlog"
        self._inbox = f"{root}/inbox"
        arrival_micros = unix_micros(arrival_col)
        self._cuts = _compute_split_points(rows, arrival_micros, deliveries)
        bounds = lit(self._cuts).cast("array<bigint>")
        indexed = with_range_index(
            rows, "delivery", arrival_micros, bounds, len(self._cuts)
        )
        indexed.hint("rebalance", "delivery").write.parquet(
            self._waiting, partitionBy="delivery"
        )
        files.make_folder(self._spark, self._inbox)
        reader = self._spark.readStream.schema(rows.schema)
        self.stream = reader.parquet(self._inbox, recursiveFileLookup=True)

    def deliver(self) -> Iterator[int]:
        """Move each delivery in turn into the source directory of ``stream`` and yield its id."""
        for delivery_id in range(len(self._cuts) + 1):
            if files.exists(
                self._spark, pending_path := f"{self._waiting}/delivery={delivery_id}"
            ):
                files.move(
                    self._spark, pending_path, f"{self._inbox}/delivery-{delivery_id}"
                )
                yield delivery_id


def replay(
    job: StreamJob, rows: DataFrame, arrival_col: str, deliveries: int
) -> DataFrame:
    """Replay ``rows`` in a single run of a new job, one batch per delivery, and return its result.

    The job can then continue streaming from ``<root>/inbox``.
    """
    backlog = ReplayBacklog(
        rows.drop(*job.unread_columns), arrival_col, deliveries, job.root
    )
    query = job.start(backlog.stream)
    try:
        for _ in backlog.deliver():
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()


def _compute_split_points(df: DataFrame, column: Column, num_ranges: int) -> list[int]:
    """Return sorted, distinct quantiles of ``column`` that split ``df`` roughly evenly."""
    fractions = [i / num_ranges for i in range(1, num_ranges)]
    split_points = (
        fractions
        and df.agg(percentile_approx(column, fractions, 20 * num_ranges)).first()[0]
    )
    return sorted(set(split_points or []))
