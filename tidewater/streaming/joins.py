"""Stream-stream joins of order items and goods announcements with event-time watermarks.

Both inputs carry a watermark whose delay covers their late rows, so no late row is dropped, and
the join conditions bound how long each row must wait in state (window equality, or the
one-second interval), so state is evicted as the watermark passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_DELAY = "30 minutes"


def window_join_stream(orders: DataFrame, goods: DataFrame, seconds: int = 5, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Orders and announcements of the same goods in the same tumbling window, priced."""
    size = f"{seconds} seconds"
    o = orders.withWatermark("ts", delay).select("item_id", "goods_id", "count", F.window("ts", size).alias("w"))
    g = goods.withWatermark("ts", delay).select("goods_id", "goods_name", "price", F.window("ts", size).alias("w"))
    return o.join(g, ["goods_id", "w"]).select(
        F.col("w.end").alias("window_end"), "item_id", "goods_id", "goods_name", "count", "price",
        (F.col("price") * F.col("count")).alias("total_money"),
    )


def interval_join_stream(orders: DataFrame, goods: DataFrame, seconds: int = 1, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Each order with the announcements of its goods in ``[order ts - seconds, order ts)``.

    Time is cut into buckets of ``seconds``. An announcement enters its own bucket and the next, the only
    ones in which such an order can lie, so the orders of a much-sold item spread over tasks by time.
    """
    bucket = F.floor(F.unix_micros("ts") / F.lit(seconds * 1_000_000))
    o = orders.withWatermark("ts", delay).select(
        "item_id", F.col("goods_id").alias("o_goods_id"), "count", F.col("ts").alias("order_ts"), bucket.alias("o_bucket")
    )
    g = goods.withWatermark("ts", delay).select(
        "goods_id", "goods_name", "price", F.col("ts").alias("goods_ts"), F.explode(F.array(bucket, bucket + 1)).alias("bucket")
    )
    cond = (
        (F.col("o_goods_id") == F.col("goods_id"))
        & (F.col("o_bucket") == F.col("bucket"))
        & (F.col("goods_ts") >= F.col("order_ts") - F.make_interval(secs=F.lit(seconds)))
        & (F.col("goods_ts") < F.col("order_ts"))
    )
    return o.join(g, cond).select(
        "item_id", "order_ts", "goods_id", "goods_name", "goods_ts", "count",
        (F.col("price") * F.col("count")).alias("total_money"),
    )
