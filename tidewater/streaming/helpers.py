"""Small stream helpers: ingestion time, per-batch counts, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def with_ingestion_time(stream: DataFrame, name: str = "ingest_ts", delay: str = "0 seconds") -> DataFrame:
    """Stamp rows with the processing time and use it as the event time (watermark ``delay``)."""
    return stream.withColumn(name, F.current_timestamp()).withWatermark(name, delay)


def per_batch_counts(stream: DataFrame, keys: Sequence[str], folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Counts that restart every micro-batch (not running totals), one folder per batch id.

    ``every`` sets a processing-time trigger (for example ``"3 seconds"``); without it the query
    takes what is available and stops.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite"
        ).parquet(f"{folder}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def console_preview(stream: DataFrame, rows: int = 20) -> StreamingQuery:
    """Print each micro-batch (development only)."""
    return stream.writeStream.format("console").option("numRows", rows).option("truncate", "false").start()
