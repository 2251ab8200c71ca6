"""Registry of named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loglantern.queries import (
    callers,
    endpoints,
    estimates,
    reporting,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (reporting, storage, streams, endpoints, callers, estimates)
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
