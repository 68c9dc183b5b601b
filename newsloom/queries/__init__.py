"""Predefined queries over a data directory that contains the standard tables.

Each query takes a SparkSession and the directory and returns a DataFrame. Queries that run a job write
its output to a new subdirectory of the session's shared directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module_info.ispkg:
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    queries[name] = function
    return queries
