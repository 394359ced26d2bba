"""Identify the source delivery of each row. A delivery is a single file or a folder of files."""

from urllib.parse import urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_extract, replace, substr, url_decode, when

from tallyhouse.sources import files

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def source_entry_name(spark: SparkSession, root: str, column: str) -> Column:
    """Return the name of each row's source entry directly under ``root``, aliased as ``column``.

    A partition folder ``<column>=<name>``, as written by ``partitionBy``, resolves to ``<name>``.
    If ``root`` is itself a file, its file name is used.
    """
    depth = urlsplit(files.qualify_path(spark, root)).path.rstrip("/").count("/")
    entry_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{0,{depth}}}/([^/]++)"
    entry = _unescape(regexp_extract("_metadata.file_path", entry_pattern, 1))
    prefix = f"{column}="
    return (
        when(entry == prefix + _HIVE_DEFAULT_PARTITION, "")
        .when(entry.startswith(prefix), _unescape(substr(entry, lit(len(prefix) + 1))))
        .otherwise(entry)
        .alias(column)
    )
