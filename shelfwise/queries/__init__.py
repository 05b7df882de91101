"""Built-in reports: functions that take a SparkSession and a shop data directory and return a DataFrame.

Reports that train models or publish tables use a fresh warehouse under the shared checkpoint
directory. Where a report can be expressed in plain SQL, an equivalent DuckDB query is defined
next to the function as ``<NAME>_SQL``, and the tests compare their results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
