"""The ready-made queries: functions that take a session and a data folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "reports.queries",
    "browse.listings",
    "browse.figures",
    "browse.previews",
    "browse.extracts",
    "integrity.queries",
    "changes.queries",
    "audit.queries",
    "upkeep.queries",
    "insights.queries",
    "trading.queries",
    "network.queries",
    "estimates.queries",
    "learning.queries",
    "streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Every query under the name ``package.function``."""
    queries = {}
    for module_name in _QUERY_MODULES:
        module = import_module(f"waxledger.{module_name}")
        package = module_name.partition(".")[0]
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{package}.{name}"] = function
    return queries
