"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwatch.queries import (
    catalogue,
    dashboards,
    estimates,
    feed_quality,
    ingest,
    layers,
    lifecycle,
    live,
    maintenance,
    predictions,
    readings,
    reliability,
    sensors,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    layers,
    lifecycle,
    catalogue,
    readings,
    feed_quality,
    dashboards,
    reliability,
    maintenance,
    sensors,
    live,
    estimates,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
