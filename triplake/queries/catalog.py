"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triplake.queries import (
    audits,
    csv_files,
    daily_report,
    loads,
    models,
    questions,
    reports,
    rides,
    star_schema,
)

QueryFunction = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    star_schema,
    daily_report,
    csv_files,
    loads,
    rides,
    questions,
    reports,
    audits,
    models,
)


def discover_queries() -> dict[str, QueryFunction]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
