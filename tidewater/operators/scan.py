"""Running (prefix) aggregates that stay parallel when one key holds most of the rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task; a key with a
third of the data then runs in one task. ``running_aggregate`` splits such hot keys into slices of
consecutive order values and scans them in parallel:

1. Count rows per key (map-side pre-aggregated). The ``max_hot_keys`` largest keys above
   ``rows_per_slice`` are *hot*; the hot list is bounded by ``max_hot_keys`` rows. Every other key
   is still computed exactly, in one window partition of its own (none of them is larger than the
   smallest hot key); the bound only limits which keys are split.
2. For hot keys only, approximate quantiles of the first order column give slice boundaries
   (``percentile_approx`` is partially aggregated, so no key is gathered in one task). A key of n
   rows keeps about ``n / rows_per_slice`` of them (at most ``slices``), so the broadcast boundary
   table is bounded by ``total rows / rows_per_slice`` values, and by ``max_hot_keys * slices``.
3. Every row gets its slice; rows with equal first order value share a slice. A window partitioned
   by ``(key, slice)`` gives the running value inside the slice.
4. Per-slice totals (one row per key and slice) are prefix-combined over earlier slices and joined
   back as the carry-in. The local side is already partitioned by ``(key, slice)``, so only the small
   carry table moves.

Supported kinds are ``sum``, ``max`` and ``min``. ``max``/``min`` work on structs, so
"the whole row with the highest value, earliest on ties" is ``max(struct(value, -seq, ...))``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


def _merge(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def in_slices(
    work: DataFrame, keys: Sequence[str], lead: str, rows_per_slice: int = 1_000_000, slices: int = 1024, max_hot_keys: int = 10_000
) -> DataFrame:
    """Add ``_slice``: rows of a key in a later slice have a later ``lead``; keys that are not hot have slice 0 only."""
    key_counts = work.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = (
        key_counts.orderBy(F.col("_n").desc())
        .limit(max_hot_keys)
        .where(F.col("_n") > rows_per_slice)
    )
    fractions = [i / slices for i in range(1, slices)]
    # A hot key of n rows needs about n / rows_per_slice slices: keep every step-th quantile of the
    # fine grid, so the broadcast boundary table holds about (all rows / rows_per_slice) values.
    needed = F.least(F.lit(slices), F.ceil(F.max("_n") / F.lit(rows_per_slice)))
    step = F.ceil(F.lit(slices) / needed)
    fine = F.percentile_approx(F.col(lead), fractions, 10_000)
    bounds = (
        work.join(F.broadcast(hot), keys)
        .groupBy(*keys)
        .agg(F.array_distinct(F.filter(fine, lambda b, i: (i + 1) % step == 0)).alias("_bounds"))
    )
    return work.join(F.broadcast(bounds), keys, "left").withColumn(
        "_slice",
        F.coalesce(F.size(F.filter("_bounds", lambda b: b <= F.col(lead))), F.lit(0)),
    ).drop("_bounds")


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, tuple[str, Column]],
    *,
    inclusive: bool = True,
    rows_per_slice: int = 1_000_000,
    slices: int = 1024,
    max_hot_keys: int = 10_000,
) -> DataFrame:
    """Add one column per entry of ``aggs``: the aggregate over this row's key, up to this row.

    ``order`` must order each key's rows totally, or tie only between interchangeable rows.
    With ``inclusive=False`` the current row is left out (the value over strictly earlier rows).
    For ``sum`` an empty prefix gives 0; for ``max``/``min`` it gives NULL.
    """
    for name, (kind, _) in aggs.items():
        if kind not in _COMBINE:
            raise ValueError(f"unsupported running aggregate {kind!r} for {name}")
    keys = list(keys)
    work = df
    if not keys:
        work = work.withColumn("_all", F.lit(0))
        keys = ["_all"]
    work = work.select("*", *[expr.alias(f"_v_{name}") for name, (_, expr) in aggs.items()])
    sliced = in_slices(work, keys, order[0], rows_per_slice, slices, max_hot_keys)

    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = sliced.select(
        "*",
        *[_COMBINE[kind](F.col(f"_v_{name}")).over(local_w).alias(f"_l_{name}") for name, (kind, _) in aggs.items()],
    )

    # Slice totals are aggregated from the sliced input with map-side partial aggregation over
    # just the key, slice and value columns (cheaper than re-deriving them from the windowed rows,
    # whose exchange carries every column and could not be shared after column pruning).
    totals = sliced.groupBy(*keys, "_slice").agg(
        *[_COMBINE[kind](F.col(f"_v_{name}")).alias(f"_t_{name}") for name, (kind, _) in aggs.items()]
    )
    carry_w = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        "_slice",
        *[_COMBINE[kind](F.col(f"_t_{name}")).over(carry_w).alias(f"_c_{name}") for name, (kind, _) in aggs.items()],
    )

    joined = local.join(carry, [*keys, "_slice"], "left")
    out = joined.select(
        *[c for c in df.columns],
        *[_merge(kind, F.col(f"_c_{name}"), F.col(f"_l_{name}")).alias(name) for name, (kind, _) in aggs.items()],
    )
    return out


def with_neighbour(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, Column], *, following: bool = False, rows_per_slice: int = 1_000_000
) -> DataFrame:
    """Add values of the row before each row of its key in ``order``, or with ``following`` of the row after it.

    They are NULL where there is no such row. ``order`` must order each key's rows totally, or tie only between
    interchangeable rows. Each slice of a hot key takes its outermost value from the nearest slice that has rows.
    """
    keys = list(keys)
    sliced = in_slices(df.withColumn("_near", F.struct(*[v.alias(n) for n, v in values.items()])), keys, order[0], rows_per_slice)
    step, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    within = Window.partitionBy(*keys, "_slice").orderBy(*order)
    edges = sliced.groupBy(*keys, "_slice").agg(edge("_near", F.struct(*order)).alias("_edge"))
    edges = edges.select(*keys, "_slice", step("_edge").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_edge"))
    # Equal keys match even where one is NULL, as they do in a window.
    same = [F.col(f"a.`{k}`").eqNullSafe(F.col(f"b.`{k}`")) for k in (*keys, "_slice")]
    joined = sliced.withColumn("_near", step("_near").over(within)).alias("a").join(edges.alias("b"), reduce(and_, same), "left")
    near = F.coalesce("a._near", "b._edge")
    return joined.select(*[f"a.`{c}`" for c in df.columns], *[near[n].alias(n) for n in values])
