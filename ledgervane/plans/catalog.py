"""Job registration and discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes a SparkSession and an input directory as a job runnable by name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    package = importlib.import_module(__package__)
    for module in pkgutil.walk_packages(package.__path__, f"{__package__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def get_job_description(function: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(function).splitlines()[0]
