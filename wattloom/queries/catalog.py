"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattloom.queries import (
    anomalies,
    forecasts,
    late_data,
    layers,
    models,
    planning,
    quality,
    streams,
)

QUERY_MODULES = (
    layers,
    late_data,
    quality,
    anomalies,
    planning,
    forecasts,
    streams,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
