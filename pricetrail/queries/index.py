"""Look up a query or its reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

_TOPICS = (
    "reports",
    "histories",
    "daily_prices",
    "past_prices",
    "ingestion",
    "sales",
    "low_prices",
    "trends",
    "names",
    "estimates",
    "streams",
)

# Queries that compute the same result as another query and share its reference SQL.
_RESULT_ALIASES = {"stream_price_history": "price_history"}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name and ordered by topic."""
    modules = (import_module(f"{__package__}.{topic}") for topic in _TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def result_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over views named after the tables, or None if SQL cannot express it."""
    sql_file = (
        resources.files(__package__) / "sql" / f"{_RESULT_ALIASES.get(name, name)}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
