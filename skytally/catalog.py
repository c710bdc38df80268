"""The named queries: every function of a session and a data folder in the packages' `queries` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "reports",
    "ingest",
    "replication",
    "warehouse",
    "plans",
    "monitoring",
    "analysis",
    "streaming",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a `queries` module defines."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_registry() -> dict[str, Query]:
    """Each query by its name."""
    modules = (import_module(f"skytally.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
