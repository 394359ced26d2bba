"""Jobs exposed as functions of ``(spark, data_dir)``, with inputs at ``data_dir/<table>.parquet``.

Jobs that persist data write to a new directory under ``spark.checkpoint.dir`` and return the data
read back from it. Where a result can be expressed in SQL, a constant next to the function holds the
equivalent DuckDB query; the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Any parameters after ``(spark, data_dir)`` have defaults."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__) if info.name != "common"
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{module_name}")
            for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
