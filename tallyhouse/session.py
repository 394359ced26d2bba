"""SparkSession creation and configuration for the ledger jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression takes several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single run or micro-batch generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    # Spark runs one listing task per date partition. In local mode, one task per core is faster.
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        _LISTING_PARALLELISM_KEY, None
    ):
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for streaming state and buckets, which AQE cannot coalesce.

    Uses ``spark.sql.shuffle.partitions`` if explicitly set, otherwise one partition per core.
    """
    configured_count = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured_count or spark.sparkContext.defaultParallelism)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
