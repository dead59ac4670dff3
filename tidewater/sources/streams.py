"""Stream sources: message queues and sockets.

The queue reader needs Spark's Kafka connector on the classpath (it is not bundled with Spark).
Offsets are tracked in the query's checkpoint, so a restarted query continues after the last
committed batch; ``max_per_trigger`` bounds each micro-batch (back-pressure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def queue_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Records of ``topic`` as ``key, value`` text plus ``topic, partition, offset, timestamp``."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines of text from a socket (for demos and tests; it offers no replay on restart)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
