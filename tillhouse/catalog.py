"""Query registry. A query is a public function in a ``queries`` module that takes a snapshot folder."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = ("plans", "quality", "analytics", "identity", "models", "streaming")

Query = Callable[[SparkSession, str], DataFrame]


def queries(*packages: str) -> dict[str, Query]:
    """Return the queries in the given packages (all by default), keyed by name."""
    modules = [
        import_module(f"tillhouse.{package}.queries")
        for package in packages or QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
