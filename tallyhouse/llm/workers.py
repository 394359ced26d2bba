"""Helpers for running the package's vectorized code in the executors' Python workers."""

import gc
import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import tallyhouse
from tallyhouse.llm.batches import slice_by_bytes, iter_with_memory_release
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.sources import files
from tallyhouse.sources.scratch import app_scratch_path

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip, so executors can import it without installing it."""
    package_dir = Path(tallyhouse.__file__).parent
    with _ship_lock:
        # If the library was imported from an archive, it was already submitted with the job.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{app_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


@cache
def freeze_imports() -> None:
    """Exclude loaded modules from the garbage collection after each task. Runs once per worker."""
    gc.collect()
    gc.freeze()


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    batch_bytes: int = 2**21,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, treating nulls as empty strings.

    Each call receives about ``batch_bytes`` of text, regardless of row length.
    """
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            yield from map(func, slice_by_bytes(batch, batch_bytes))

    return arrow_udf(process_batches, return_type)(text_or_empty(text))
