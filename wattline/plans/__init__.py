"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the tables defined in ``sources.datasets`` and is read-only: queries that write data use a new
directory under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant provides
a DuckDB reference implementation, written for clarity rather than scale. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_HELPER_MODULES = ("inputs", "sql_parts")


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries by name, discovered from the public functions of this package's query modules."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name not in _HELPER_MODULES
    )
    return {
        name: query
        for module in (
            importlib.import_module(f"{__name__}.{module_name}")
            for module_name in module_names
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
