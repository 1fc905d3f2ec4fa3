"""Registry of built-in query plans, keyed by name for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wickmill.plans import audits, bars, ingest, loading, models, research, streams

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans(*modules: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


PLANS = discover_plans(loading, bars, ingest, streams, audits, research, models)
