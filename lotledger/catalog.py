"""Discovery of named queries that run against a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "ingest",
    "models",
    "quality",
    "analytics",
    "matching",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"lotledger.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
