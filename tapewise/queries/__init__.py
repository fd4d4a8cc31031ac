"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

They run the library's operators and jobs with default settings on the tables in ``tapewise.sources.logs``. Jobs
that publish tables write to a new working directory. Each module has a matching ``*_sql.py`` with an independent
DuckDB SQL reference implementation that the tests compare against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "bars",
    "indicators",
    "datasets",
    "direction",
    "evaluation",
    "estimates",
    "news",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in the ``AREAS`` modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}") for module_name in AREAS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
