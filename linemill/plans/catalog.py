"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linemill.plans import (
    comments,
    feeds,
    links,
    pageviews,
    steps,
    text,
    weather,
    weblogs,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (text, comments, pageviews, weather, weblogs, links, feeds, steps)


def get_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
