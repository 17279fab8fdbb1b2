"""Registry of the reports that run on a directory of raw tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans

Report = Callable[[SparkSession, str], DataFrame]


def reports() -> dict[str, Report]:
    """Return the public functions defined in each domain's ``queries`` module, keyed by name."""
    reports_by_name = {}
    for domain in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{domain.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                reports_by_name[name] = function
    return reports_by_name
