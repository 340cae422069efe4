"""Discover the job entry points that run on a dataset directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("plans", "audits", "marts", "reports", "models", "streaming")


def discover_jobs() -> dict[str, Job]:
    """Return public functions whose signature starts with ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"tillhouse.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs
