"""Discover jobs that can be run by name: functions that take a session and a data directory and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("ingest", "lake", "plans", "streaming", "models")


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    leading_params = list(signature.parameters)[:2]
    return (
        leading_params in (["spark", "data_dir"], ["spark", "source"])
        and signature.return_annotation is DataFrame
    )


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order. Jobs are discovered by signature and need no registration."""
    packages = [importlib.import_module(f"{__package__}.{name}") for name in _PACKAGES]
    modules = [
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }
