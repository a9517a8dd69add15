"""Registry of built-in queries and their equivalent DuckDB SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_AREAS = ("sources", "operators", "plans", "reports", "quality", "streaming", "models")


def all_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` modules by name. Each takes a session and a dataset directory."""
    modules = [import_module(f"cabstand.{subpackage}.queries") for subpackage in _AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent SQL, written against views named after the datasets.

    Returns None if the result is approximate, comes from a model or is only partially specified.
    """
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
