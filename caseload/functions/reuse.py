"""Helpers to avoid rebuilding or re-evaluating expensive column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

P = ParamSpec("P")
T = TypeVar("T")


def built_once(build: Callable[P, T]) -> Callable[P, T]:
    """Memoize an expression builder per SparkContext and argument list.

    Every ``Column`` operation makes several JVM calls, so building a wide projection takes longer than
    running a small query. Columns are immutable and not bound to a DataFrame, so they are safe to reuse.
    """

    @lru_cache(maxsize=256)
    def cached_build(_context: SparkContext, *args, **kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expression to block filter pushdown. Use it once per projection, as a top-level expression.

    Spark pushes a filter below a projection by inlining the projected expression at every reference in the
    predicate, which multiplies the cost of a parser. It does not push filters through a generator.
    """
    return F.explode(F.array(expr))
