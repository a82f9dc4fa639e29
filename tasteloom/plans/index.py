"""Registry of named queries."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tasteloom.plans import (
    audience,
    catalog,
    clusters,
    models,
    preparation,
    raw_files,
    requests,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    preparation,
    raw_files,
    catalog,
    clusters,
    requests,
    serving,
    audience,
    models,
    streams,
)


def discover_queries(modules: Sequence[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
