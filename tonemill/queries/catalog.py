"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonemill import queries

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def find_queries() -> dict[str, Query]:
    """Find this package's public functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(
        queries.__path__, prefix=f"{queries.__name__}."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if (
                function.__module__ == module_info.name
                and not name.startswith("_")
                and _is_query(function)
            ):
                queries_by_name[name] = function
    return queries_by_name
