"""Discovery of named queries: public functions that require only ``spark`` and ``sources``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ["consort.plans", "consort.jobs", "consort.streaming", "consort.models"]


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by function name, in module order."""
    queries = {}
    for package in map(import_module, _PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                if _is_query(member) and member.__module__ == module.name:
                    queries[name] = member
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "sources"]
