"""Registry of named queries: the ``(spark, data_dir)`` functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "marts",
    "analytics",
    "quality",
    "identity",
    "streaming",
    "learning",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in package order."""
    modules = [import_module(f"chairside.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }
