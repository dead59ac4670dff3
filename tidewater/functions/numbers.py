"""Numeric column helpers: exact money, integer arithmetic that tolerates zero, bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_total(price: Column, count: Column) -> Column:
    """Exact ``price * count`` for a decimal price (NULL if either is NULL)."""
    return price * count


def safe_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero; NULL instead of an error when ``b`` is zero."""
    x = a.cast("long")
    y = b.cast("long")
    return F.when(y == 0, F.lit(None).cast("long")).otherwise(((x - x % y) / y).cast("long"))


def band(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the band holding ``value``: ``labels[i]`` for ``edges[i-1] <= value < edges[i]``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    out = F.lit(labels[-1])
    for edge, label in reversed(list(zip(edges, labels[:-1]))):
        out = F.when(value < edge, F.lit(label)).otherwise(out)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(out)
