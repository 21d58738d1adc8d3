"""Helpers that prevent Catalyst from re-evaluating expensive expressions or exposing secrets in query plans."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse `value` instead of recomputing it.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which would parse a
    JSON record once per rule. It does not push through a generator, so this explodes a single-element array.
    Use it as the top-level expression of a `withColumn`.
    """
    return F.explode(F.array(value))


def concealed(secret: str) -> Column:
    """Return `secret` as a scalar subquery. A literal would appear in query plans and leak into the event logs."""
    return (
        SparkSession.active()
        .createDataFrame(pa.table({"concealed": [secret]}))
        .scalar()
    )
