"""Discovery of the jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "warehouse",
    "plans",
    "ingest",
    "quality",
    "reports",
    "incremental",
    "streaming",
    "analytics",
    "estimates",
    "matching",
    "learning",
)


def discover_jobs() -> dict[str, Job]:
    """Return every `queries` module's public functions by name. Each takes a SparkSession and a data directory."""
    modules = [import_module(f"tillhouse.{package}.queries") for package in PACKAGES]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
