"""Parquet datasets bucketed by a key, so that joins on that key avoid shuffling them.

Spark stores bucketing metadata in the catalog, not in the files. Each read and write therefore
registers the folder as a temporary external table. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tallyhouse.frames import sql_string_literal
from tallyhouse.session import get_fixed_partition_count
from tallyhouse.sources import files
from tallyhouse.sources.scratch import scratch_path

# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000
# Candidate keys to try per bucket, enough that at least one almost certainly hashes to each bucket.
_MAX_ATTEMPTS = 32


@dataclass(frozen=True)
class Buckets:
    key: Sequence[str]
    count: int

    @classmethod
    def lasting(cls, spark: SparkSession, *key: str, at_least: int = 1) -> "Buckets":
        """Create a spec with one bucket per shuffle partition, so each partition writes one."""
        return cls(
            key, min(max(get_fixed_partition_count(spark), at_least), _MAX_BUCKETS)
        )

    def key_of_partition(self, spark: SparkSession) -> Column:
        """Return a key that increases with the partition id and maps partitions evenly to buckets.

        Hashing the partition ids directly would cause collisions and leave some buckets empty.
        """
        block_size = _MAX_ATTEMPTS * self.count
        num_candidates = block_size * ceil(
            int(spark.conf.get("spark.sql.shuffle.partitions")) / self.count
        )
        key = col("id").cast("int")
        partition_id = spark_partition_id()
        block_id = floor(key / block_size)
        bucket_id = pmod(F.hash(key), lit(self.count))
        keys = (
            spark.range(num_candidates, numPartitions=1)
            .groupBy(block_id, bucket_id)
            .agg(F.min(key).alias("key"))
        )
        keys = keys.agg(sort_array(collect_list("key"))).scalar()
        return coalesce(get(keys, partition_id), partition_id + num_candidates)

    def write(self, df: DataFrame, path: str, gather: bool = True) -> None:
        """Write one file per bucket, or one per task and bucket if ``gather`` is False."""
        df = df.repartition(self.count, *self.key) if gather else df
        with _temporary_table(df.sparkSession) as name:
            writer = df.write.bucketBy(self.count, *self.key)
            writer.saveAsTable(name, format="parquet", mode="overwrite", path=path)

    def append(self, df: DataFrame, path: str) -> None:
        """Append one file per bucket."""
        files.make_folder(df.sparkSession, path)
        with self._registered(df.sparkSession, path, df.schema) as name:
            df.repartition(self.count, *self.key).write.insertInto(name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        with self._registered(spark, path, schema) as name:
            return spark.table(name)

    def materialize(self, df: DataFrame, label: str, gather: bool = True) -> DataFrame:
        """Materialize ``df`` like ``scratch.materialize``, using this bucket spec."""
        path = files.qualify_path(df.sparkSession, scratch_path(df.sparkSession, label))
        self.write(df, path, gather)
        return self.read(df.sparkSession, path, df.schema)

    @contextmanager
    def _registered(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> Iterator[str]:
        with _temporary_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {sql_string_literal(path)} "
                f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
            )
            yield name


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
