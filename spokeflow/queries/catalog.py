"""Query registry used by the CLI and other callers to list and look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeflow.queries import (
    deliveries,
    features,
    flows,
    forecasts,
    landing,
    monthly,
    rebalancing,
    silver,
    stations,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    monthly,
    landing,
    silver,
    deliveries,
    stations,
    flows,
    rebalancing,
    features,
    forecasts,
    streams,
    warehouse,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
