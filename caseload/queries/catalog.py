"""Registry of queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caseload.queries import (
    analysis,
    dashboard,
    ingest,
    labels,
    marts,
    models,
    monitoring,
    predictions,
    profiles,
    quality,
    summaries,
    updates,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    profiles,
    summaries,
    models,
    marts,
    analysis,
    quality,
    warehouse,
    dashboard,
    monitoring,
    labels,
    updates,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
