"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loglantern.plans import (
    attributes,
    evaluation,
    features,
    loading,
    models,
    parsing,
    profiles,
    spikes,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    parsing,
    profiles,
    attributes,
    text,
    features,
    spikes,
    evaluation,
    models,
    streams,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_sql_definition(name: str) -> str | None:
    """Return the query's reference DuckDB SQL, or None for models and estimates."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
