"""Discover the library's jobs and index them by name.

A job is a public function whose first parameters are ``spark`` and ``data_dir``, excluding the
``read_`` helpers. It returns a DataFrame, takes ``out_dir`` if it writes output, and accepts its
settings as keyword arguments.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "models",
    "quality",
    "metrics",
    "reports",
    "ml",
    "incremental",
    "streaming",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    packages = (importlib.import_module(f"shipgauge.{name}") for name in PACKAGES)
    modules = (
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    is_helper = function.__name__.startswith(("_", "read_"))
    return parameters[:2] == ["spark", "data_dir"] and not is_helper
