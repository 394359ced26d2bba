"""Store intermediate results on shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import OwnedFolder

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing has used yet, under ``spark.checkpoint.dir``."""
    return (
        f"{_current_scope.get() or _get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    )


def app_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for application data that must outlive the current scope."""
    return f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new folder that is deleted on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    folder = OwnedFolder(spark, scratch_path(spark, "scope"))
    token = _current_scope.set(folder.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``spark`` session if given.

    This truncates the lineage like a reliable checkpoint, and also enables column pruning,
    predicate pushdown and join planning based on the actual data size.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
