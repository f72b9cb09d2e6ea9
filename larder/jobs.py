"""Registry of jobs that run on a directory of tables: the public functions of the ``queries`` modules, by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "feed",
    "quality",
    "search",
    "catalog",
    "recipes",
    "diary",
    "changes",
    "streaming",
    "models",
)


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    module = import_module(f"larder.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
