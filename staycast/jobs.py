"""Discover jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from staycast import plans, streaming
from staycast.plans import inputs

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in `plans` and `streaming` that take `spark` and `data_dir`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            if module is not inputs:
                jobs |= get_module_jobs(module)
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, excluding imported ones."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: f
        for name, f in functions
        if f.__module__ == module.__name__ and _is_job(f)
    }


def _is_job(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
