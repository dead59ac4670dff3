"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a target number of words. All its documents are taken as often as the target holds
the whole source; the rest of the budget is fitted exactly where it can be. Documents are counted
by exact length. Every length first gives its proportional share of documents; what is left of
the budget is filled by a bounded-knapsack dynamic program over the remaining documents of each length.
Which documents of a length are taken follows a seeded random order.

Null and blank texts have no words: they are taken as often as their whole source, and count nothing.
Null is a source like any other and comes last. Equal rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.sources import seeded, slice_of, source_order
from tidewater.llm.store import free_name

PROGRAM_WORDS = 1 << 16


def count_words(text: Column) -> Column:
    """The number of runs of characters other than space and the control characters 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weights_in_turn(sources: Sequence[Any]) -> list[float]:
    """Weights 1, 2, 3, repeating over the ordered sources."""
    return [1.0 + i % 3 for i in range(len(sources))]


def share_targets(sizes: Sequence[int], weights: Sequence[float], most: int) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds ``most`` times its source, the excess goes to the others."""
    targets, open_, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_:
        whole = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / whole >= most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / whole
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as near to ``budget`` as can be."""
    total = int((sizes * counts).sum())
    if not total or budget <= 0:
        return np.zeros(len(sizes), np.int64)
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if left <= PROGRAM_WORDS:
            break
        if sizes[i] <= left and taken[i] < counts[i]:
            taken[i] += 1
            left -= int(sizes[i])
    reached, steps = 1, []
    for i in np.flatnonzero((sizes > 0) & (sizes <= left) & (taken < counts)):
        spare, times = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while spare and not reached >> left & 1:
            times = min(times, spare)
            new = (reached << int(sizes[i]) * times) & ~reached & ((1 << left + 1) - 1)
            reached |= new
            steps.append((i, times, new))
            spare, times = spare - times, times * 2
    at = reached.bit_length() - 1
    for i, times, new in reversed(steps):
        if new >> at & 1:
            taken[i] += times
            at -= int(sizes[i]) * times
    return taken


def mix(docs: DataFrame, size: Column, source: str = "source", most: int = 3, seed: int = 0,
        weigh: Callable[[Sequence[Any]], Sequence[float]] = weights_in_turn) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most``) to the documents.

    ``weigh`` gives the weights of the sources in order. Per source only its size and number of
    rows reach the driver. A source's lengths and counts are fitted in one task; its documents are ranked in slices.
    """
    names = {n: free_name(docs, f"mix_{n}") for n in ("order", "slice", "place", "quota", "source", "rows", "whole", "rest")}
    if clash := {c.lower() for c in docs.columns} & {"size", "source_size", "target", "copies"}:
        docs = docs.drop(*clash)
    sized = docs.withColumn(names["order"], seeded(docs, seed)).withColumn("size", size)
    totals = sorted(sized.groupBy(source).agg(F.sum("size"), F.count("*")).collect(), key=lambda r: source_order(r[0]))
    targets = share_targets([r[1] for r in totals], weigh([r[0] for r in totals]), most)
    plan = [(r[0], r[1], r[2], t, w := min(most, int(t // r[1])) if r[1] else 0, round(t - w * r[1]) if w < most else 0)
            for r, t in zip(totals, targets)]
    kind = docs.schema[source].dataType
    schema = StructType([StructField(names["source"], kind)]).add("source_size", "long").add(names["rows"], "long").add(
        "target", "double").add(names["whole"], "integer").add(names["rest"], "long")
    sources = docs.sparkSession.createDataFrame(plan, schema)
    sized = sized.join(sources, sized[source].eqNullSafe(sources[names["source"]])).withColumn(
        names["slice"], slice_of(F.col(names["order"]), F.col(names["rows"])))

    fitted = StructType([StructField("fit_source", kind), StructField("fit_size", LongType()), StructField("take", LongType())])

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ignore_index=True)
        take = fit_budget(cells["size"].to_numpy(), cells["n"].to_numpy(), int(cells["rest"].iloc[0]))
        return pd.DataFrame({"fit_source": cells["own"], "fit_size": cells["size"], "take": take})

    cells = sized.groupBy(F.col(source).alias("own"), "size", F.col(names["slice"]).alias("slice"), F.col(names["rest"]).alias("rest")).agg(F.count("*").alias("n"))
    takes = cells.groupBy("own", "size", "rest").agg(F.sum("n").alias("n")).groupBy("own").applyInPandas(fit, fitted).filter("take > 0")
    before = F.sum("n").over(Window.partitionBy("own", "size").orderBy("slice")) - F.col("n")
    quotas = cells.join(takes, cells["own"].eqNullSafe(takes["fit_source"]) & (cells["size"] == takes["fit_size"])).select(
        "own", F.col("size").alias("fit_size"), "slice", F.greatest(F.lit(0), F.least("n", F.col("take") - before)).alias(names["quota"]))
    ranked = sized.join(quotas, sized[source].eqNullSafe(quotas["own"]) & (sized["size"] == quotas["fit_size"])
                        & (sized[names["slice"]] == quotas["slice"]), "left").drop("own", "fit_size", "slice")
    place = F.row_number().over(Window.partitionBy(source, "size", names["slice"]).orderBy(names["order"]))
    extra = (F.col(names["place"]) <= F.coalesce(names["quota"], F.lit(0))).cast("int")
    return ranked.withColumn(names["place"], place).select(
        *docs.columns, "size", "source_size", "target", (F.col(names["whole"]) + extra).alias("copies"))


def mixed(docs: DataFrame, text: str = "text", source: str = "source", most: int = 3, seed: int = 0) -> DataFrame:
    """The mixture itself: each document as often as it is taken, with the columns it came with."""
    taken = mix(docs, count_words(F.col(text)), source, most, seed).filter("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
