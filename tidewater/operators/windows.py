"""Event-time window counting.

Sliding windows multiply rows: with size/slide = n every event belongs to n windows. Instead of
expanding raw events (what ``F.window`` with a slide does), events are first counted per key and
*slot* (one slide long), which Spark pre-aggregates map-side, and only the much smaller slot counts
are expanded into their n windows, after they have been clustered by key. A hot key therefore costs
one row per slot, not one per event, and the n-fold expanded rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle width. Used as an explicit count where a shuffle feeds an expansion:
    adaptive execution would otherwise merge the (small) pre-expansion partitions into a few tasks
    and run the n-fold larger expanded data on too few cores."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def epoch_slot(event_seconds: Column, slide_seconds: int) -> Column:
    """Index of the slide-long slot holding a time given in epoch seconds (floor, so negative too)."""
    return F.floor(event_seconds / F.lit(slide_seconds)).cast("long")


def sliding_window_counts(
    df: DataFrame,
    event_seconds: Column,
    keys: Sequence[str],
    size_seconds: int,
    slide_seconds: int,
    count_name: str = "count",
    weight: Column | None = None,
) -> DataFrame:
    """Count rows per key in epoch-aligned windows ``[start, start + size)`` starting every slide.

    Returns ``keys..., window_end (timestamp, exclusive), <count_name>`` with one row per key and
    window holding at least one row. ``weight`` (default 1 per row) lets callers pass
    pre-aggregated rows.
    """
    if size_seconds <= 0 or slide_seconds <= 0 or size_seconds % slide_seconds:
        raise ValueError("window size must be a positive multiple of the slide")
    per_window = size_seconds // slide_seconds
    weight = F.lit(1).cast("long") if weight is None else weight
    # Slot counts (small: one row per key and slot) are moved by key once; expanding them into
    # windows and summing per (key, window) then needs no further exchange, because data clustered
    # by key is also clustered by (key, window). Only compact slot rows cross the network, never
    # the size/slide-times larger expanded rows. The count is explicit so that adaptive execution
    # keeps the full width for the expansion.
    slots = (
        df.where(event_seconds.isNotNull())
        .groupBy(*keys, epoch_slot(event_seconds, slide_seconds).alias("_slot"))
        .agg(F.sum(weight).alias("_n"))
    )
    slots = slots.repartition(shuffle_partitions(slots), *keys)
    ends = slots.select(
        *keys,
        F.explode(F.sequence(F.col("_slot") + 1, F.col("_slot") + per_window)).alias("_end_slot"),
        "_n",
    )
    counted = ends.groupBy(*keys, "_end_slot").agg(F.sum("_n").alias(count_name))
    return counted.select(
        *keys,
        F.timestamp_seconds(F.col("_end_slot") * slide_seconds).alias("window_end"),
        F.col(count_name),
    )


def tumbling_window_end(ts: Column, size_seconds: int) -> Column:
    """Exclusive end of the epoch-aligned tumbling window holding timestamp ``ts`` (microsecond exact)."""
    size_us = size_seconds * 1_000_000
    start = F.floor(F.unix_micros(ts) / F.lit(size_us)).cast("long") * size_us
    return F.timestamp_micros(start + size_us)
