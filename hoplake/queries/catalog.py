"""Look up queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from hoplake.queries import (
    gold,
    history,
    ingestion,
    layers,
    listings,
    monitoring,
    quality,
    silver,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    layers,
    ingestion,
    silver,
    gold,
    quality,
    monitoring,
    history,
    listings,
    upkeep,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
