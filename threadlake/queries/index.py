"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadlake.queries import (
    activity,
    audits,
    charts,
    datasets,
    loads,
    models,
    networks,
    streams,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (
        loads,
        datasets,
        audits,
        charts,
        topics,
        activity,
        networks,
        streams,
        models,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
