"""Discovery of built-in queries and their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rookwatch import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions that take `(spark, folder)`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_candidate = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(function).parameters) == [
                "spark",
                "folder",
            ]:
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def get_reference_sql(query: Query) -> str | None:
    """Return the query's `<NAME>_SQL` constant, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
