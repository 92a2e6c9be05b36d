"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statmart.queries import (
    charts,
    ingest,
    insights,
    lake,
    loads,
    marts,
    reports,
    streams,
    trees,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            lake,
            loads,
            marts,
            insights,
            reports,
            charts,
            trees,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
