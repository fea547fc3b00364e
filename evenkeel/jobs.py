"""Discovery of the built-in jobs."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "feed",
    "streaming",
    "reconcile",
    "verify",
    "replay",
    "conversion",
    "logs",
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in each package's ``queries`` module, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in inspect.getmembers(
            import_module(f"evenkeel.{package}.queries"), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    }
