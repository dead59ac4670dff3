"""Sharding by proportional stratified interleaving.

The rows of each source are put into a seeded random order and ranked. A row's fractional rank is its
place within its source as a share of the source. Sorted by fractional rank, every stretch of the
corpus has the mixture of the whole, and equal cuts give shards whose row counts differ by one at most.

A row's place in that sorted order follows by arithmetic from its rank and the sizes of all sources, so
there is no global sort: rows move once, in slices that no hot source can overfill. Null is a source
like any other. Equal rows are separate rows; they and only they may trade places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewater.llm.sources import seeded, slice_of, source_order
from tidewater.llm.store import free_name


def rows_before(twice: Column, rows: Column, at: Column, counts: list[int]) -> Column:
    """How many rows of the corpus come before a row, in whole numbers of any size.

    The row is in source number ``at``, which has ``rows`` rows; ``twice`` is 2 * rank - 1 (a decimal), with ranks
    from 1. ``counts`` has the rows of every source.
    """
    # Of each source, those of a smaller fractional rank come first, and equal ones of earlier sources.
    sizes = F.array(*(F.struct(F.lit(n).cast("decimal(18,0)").alias("n"), F.lit(i).alias("i")) for i, n in enumerate(counts)))
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda sum_, s: sum_ + F.call_function(
        "div", twice * s["n"] + rows - F.when(s["i"] < at, 0).otherwise(1), 2 * rows)) if counts else F.lit(0).cast("long")


def interleave(docs: DataFrame, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the gapless position within the shard, to every row.

    An existing ``shard`` or ``slot`` is replaced. One row per source (its number of rows) passes
    through the driver; there may be thousands of sources, not millions.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("shard", "slot")])
    order, own, rows, at, part, before, place = (free_name(docs, f"shard_{n}") for n in ("order", "source", "rows", "at", "slice", "before", "place"))
    counts = sorted(docs.groupBy(source).count().collect(), key=lambda r: source_order(r[0]))
    total = sum(r[1] for r in counts)
    schema = StructType([StructField(own, docs.schema[source].dataType)]).add(rows, "long").add(at, "integer")
    sources = docs.sparkSession.createDataFrame([(r[0], r[1], i) for i, r in enumerate(counts)], schema)
    cut = docs.withColumn(order, seeded(docs, seed))
    cut = cut.join(sources, cut[source].eqNullSafe(sources[own])).withColumn(part, slice_of(F.col(order), F.col(rows)))
    slices = cut.groupBy(F.col(at).alias("slice_source"), F.col(part).alias("slice_part")).count()
    earlier = F.sum("count").over(Window.partitionBy("slice_source").orderBy("slice_part")) - F.col("count")
    slices = slices.select("slice_source", "slice_part", earlier.alias(before))
    ranked = cut.join(slices, (cut[at] == slices["slice_source"]) & (cut[part] == slices["slice_part"]))
    in_slice = F.row_number().over(Window.partitionBy(at, part).orderBy(order))
    twice = (F.lit(2) * (F.col(before) + in_slice) - 1).cast("decimal(20,0)")
    placed = ranked.withColumn(place, twice).withColumn(place, rows_before(F.col(place), F.col(rows), F.col(at), [r[1] for r in counts]))
    placed = placed.withColumn("shard", F.expr(f"cast(`{place}` * {shards} div {max(1, total)} as int)"))
    start = F.expr(f"(cast(shard as long) * {total} + {shards - 1}) div {shards}")
    return placed.select(*docs.columns, "shard", (F.col(place) - start).alias("slot"))
