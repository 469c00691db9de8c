"""Discover this package's queries and index them by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans import (
    alerts,
    archive,
    dashboard,
    fleet,
    hosts,
    live,
    loading,
    models,
    quality,
    steps,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    dashboard,
    archive,
    upkeep,
    quality,
    fleet,
    hosts,
    alerts,
    live,
    models,
    steps,
)


def discover_queries(modules: Iterable[ModuleType] = TOPICS) -> dict[str, Query]:
    """Return every public function defined in ``modules`` as a query, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
