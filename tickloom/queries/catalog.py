"""Discover the predefined queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    backtests,
    costs,
    downloads,
    evaluation,
    features,
    prices,
    risk,
    runs,
    streams,
    training,
)
from tickloom.sources.tables import overwrite_parquet

_QUERY_MODULES = (
    downloads,
    prices,
    features,
    training,
    evaluation,
    backtests,
    risk,
    runs,
    costs,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory of raw tables, writing Parquet to ``output`` if given."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"Unknown query {name!r}; use one of {', '.join(queries)}")
    result = queries[name](spark, tables)
    return overwrite_parquet(result, output) if output else result
