"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

import tabmill.plans

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return all jobs defined in this package, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(tabmill.plans.__path__)
        if info.name != "inputs"
    ]
    return collect_module_jobs(
        *(importlib.import_module(f"tabmill.plans.{name}") for name in module_names)
    )


def collect_module_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    parameters = list(inspect.signature(func).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not func.__name__.startswith("_")
