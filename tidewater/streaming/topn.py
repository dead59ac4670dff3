"""Streaming top-N per sliding window, emitted once per window when the watermark closes it.

Three chained stateful aggregations in append mode:

1. counts per (window, key), kept until the window closes;
2. per (window, salt) the ``n`` best keys, where ``salt`` is a hash of the key: a window with
   very many keys is ranked in ``salts`` independent groups, none holding all of the window's keys;
3. per window the ``n`` best of the salted winners.

Ties go to the smaller key. The last windows of a finite input are emitted only once later event
time moves the watermark past them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _best(entries, n: int):
    return F.slice(F.sort_array(entries), 1, n)


def windowed_top_n_stream(
    events: DataFrame,
    key: str,
    event_time: str,
    size: str,
    slide: str,
    n: int,
    delay: str,
    salts: int = 16,
) -> DataFrame:
    """``window_end, rank, <key>, count`` for the ``n`` most frequent keys of every window."""
    counts = (
        events.withWatermark(event_time, delay)
        .groupBy(F.window(event_time, size, slide).alias("window"), F.col(key))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    entry = F.struct((-F.col("count")).alias("neg_count"), F.col(key).alias("key"))
    per_salt = counts.groupBy("window", F.pmod(F.xxhash64(F.col(key)), F.lit(salts)).alias("salt")).agg(
        _best(F.collect_list(entry), n).alias("best")
    )
    per_window = per_salt.groupBy("window").agg(_best(F.flatten(F.collect_list("best")), n).alias("best"))
    ranked = per_window.select(F.col("window.end").alias("window_end"), F.posexplode("best").alias("pos", "e"))
    return ranked.select(
        "window_end",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.key").alias(key),
        (-F.col("e.neg_count")).alias("count"),
    )
