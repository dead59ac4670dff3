"""Top-N per group.

``row_number`` over a window partitioned by the group with ``rank <= n`` lets Catalyst insert a
partial ``WindowGroupLimit`` before the shuffle, so each map task ships at most n rows per group:
a group with millions of candidates does not move them all to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` (which must break every tie)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """Global top ``n``: a distributed take-ordered (per-partition top-n, then merge), then ranked.

    Only the n surviving rows are numbered, so the single-partition window at the end is bounded.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
