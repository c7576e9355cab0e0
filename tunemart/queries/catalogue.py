"""Registry of all predefined queries by name, for use from the CLI and notebooks."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunemart.queries import (
    behaviour,
    cleaning,
    dashboard,
    marts,
    models,
    profiles,
    quality,
    state,
    storage,
    streams,
    updates,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    profiles,
    quality,
    cleaning,
    state,
    marts,
    dashboard,
    validation,
    storage,
    behaviour,
    models,
    updates,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
