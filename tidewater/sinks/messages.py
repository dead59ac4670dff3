"""Outbound messages: tables rendered to keyed UTF-8 records and published to a queue.

Spark's Kafka sink delivers at least once; every message carries a stable key (the record's
identity) so consumers can drop repeats. The Kafka connector must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled_message(parts: Sequence[tuple[str, Column]], sep: str = "\t") -> Column:
    """Labelled parts joined by ``sep``; a NULL value drops its label and separator too."""
    return F.concat_ws(sep, *[F.concat(F.lit(label), value) for label, value in parts])


def as_messages(df: DataFrame, key: Column, value: Column, ts: Column | None = None) -> DataFrame:
    """Binary ``key``/``value`` columns (UTF-8), plus a message ``timestamp`` when given."""
    cols = [F.encode(key, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value")]
    if ts is not None:
        cols.append(ts.alias("timestamp"))
    return df.select(*cols)


def publish_batch(messages: DataFrame, servers: str, topic: str) -> None:
    """Write a batch of messages to ``topic``."""
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Continuously publish a streaming DataFrame of messages to ``topic``."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
