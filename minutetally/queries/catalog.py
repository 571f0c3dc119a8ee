"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from minutetally.queries import (
    cells,
    counting,
    estimates,
    parsing,
    publishing,
    quality,
    reports,
    streams,
    tables,
)

_MODULES = (
    counting,
    publishing,
    parsing,
    streams,
    tables,
    cells,
    quality,
    reports,
    estimates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
