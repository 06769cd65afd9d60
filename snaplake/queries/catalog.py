"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snaplake.queries import (
    estimates,
    extraction,
    history,
    layers,
    places,
    quality,
    raw,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    extraction,
    raw,
    layers,
    quality,
    history,
    reports,
    places,
    estimates,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
