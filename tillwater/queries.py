"""Registry of built-in shop event queries, discovered by their `(spark, data_dir)` signature.

Each query runs one job or report end to end on an archive and returns the result.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "analytics ingest layers models monitoring plans quality streaming".split()


def archive_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name, in module order."""
    packages = [import_module(f"tillwater.{name}") for name in _PACKAGES]
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    return list(inspect.signature(function).parameters) == ["spark", "data_dir"]
