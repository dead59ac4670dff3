"""Jobs over queued sensor messages (``sensor_feed``: partition, offset, receipt time, key, JSON value).

A record is identified by (partition, offset); a redelivered record repeats the whole row and is
counted once. JSON values are checked for exact types on the JVM (``tidewater.functions.json``).
Running per-sensor values follow arrival order (offset within the sensor's partition) and use the
sliced prefix scan, so a sensor with most of the readings still scans in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.dates import utc_day_of
from tidewater.operators.quarantine import ACCEPTED, first_failure, read_outcome, write_split
from tidewater.operators.scan import running_aggregate
from tidewater.session import job_folder
from tidewater.tables import read_table

READING_COLUMNS = ["partition", "offset", "sensor_id", "ts", "temperature"]


def sensor_checks(doc: Column) -> Column:
    """Reason a message is not a valid reading, or NULL."""
    return first_failure(
        [
            ("malformed json", doc.isNotNull()),
            ("id missing or not a string", J.is_string(doc, "$.id")),
            ("timestamp missing or not an integer", J.is_integer(doc, "$.timestamp")),
            ("temperature missing or not a number", J.is_number(doc, "$.temperature")),
        ]
    )


def decoded_columns(doc: Column) -> list[Column]:
    return [
        F.try_variant_get(doc, "$.id", "string").alias("sensor_id"),
        J.epoch_to_timestamp(F.try_variant_get(doc, "$.timestamp", "bigint")).alias("ts"),
        F.try_variant_get(doc, "$.temperature", "double").alias("temperature"),
    ]


def once_per_record(feed: DataFrame) -> DataFrame:
    """One row per (partition, offset): redelivered copies are equal rows, so any one is kept."""
    return feed.dropDuplicates(["partition", "offset"])


def decode_with_reason(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every record decoded, with ``reason`` NULL for valid readings.

    With ``dedupe`` redelivered copies are dropped first; streams pass ``False`` and deduplicate
    with watermarked state instead.
    """
    doc = J.parse(F.col("value"))
    records = once_per_record(feed) if dedupe else feed
    return records.select(
        "partition", "offset", "recv_time", "value", *decoded_columns(doc), sensor_checks(doc).alias("reason")
    )


def decode_readings(feed: DataFrame) -> DataFrame:
    """Valid readings, one per record."""
    return decode_with_reason(feed).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_readings(read_table(spark, data_dir, "sensor_feed"))


def sensor_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the feed once per record; malformed messages go to quarantine with their
    partition, offset, raw value and a reason."""
    decoded = decode_with_reason(read_table(spark, data_dir, "sensor_feed"))
    out = job_folder(spark, "sensor_feed_decode")
    schema = write_split(decoded, F.col("reason"), out)
    return read_outcome(spark, out, schema, ACCEPTED, READING_COLUMNS)


SENSOR_DECODE_SQL = """
WITH d AS (SELECT DISTINCT partition, "offset", value FROM sensor_feed),
j AS (SELECT partition, "offset", CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM d),
ok AS (
  SELECT * FROM j WHERE json_type(j, '$.id') = 'VARCHAR'
    AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT partition, "offset", j ->> '$.id' AS sensor_id,
       CASE WHEN CAST(j ->> '$.timestamp' AS BIGINT) >= 100000000000
            THEN epoch_ms(CAST(j ->> '$.timestamp' AS BIGINT))
            ELSE to_timestamp(CAST(j ->> '$.timestamp' AS BIGINT)) END AS ts,
       CAST(j ->> '$.temperature' AS DOUBLE) AS temperature
FROM ok
"""

SENSOR_FEED_DECODE_SQL = SENSOR_DECODE_SQL


def sensor_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading, the sensor's hottest reading so far in arrival order (earliest on ties)."""
    readings = load_readings(spark, data_dir)
    hottest = F.struct(F.col("temperature").alias("t"), (-F.col("offset")).alias("neg_offset"), F.col("ts").alias("ts"))
    scanned = running_aggregate(readings, ["sensor_id"], ["offset", "partition"], {"best": ("max", hottest)})
    return scanned.select(
        "partition", "offset", "sensor_id", F.col("best.ts").alias("max_ts"), F.col("best.t").alias("max_temperature")
    )


SENSOR_RUNNING_MAX_SQL = f"""
WITH r AS ({SENSOR_DECODE_SQL})
SELECT partition, "offset", sensor_id,
       arg_max(ts, struct_pack(t := temperature, o := -"offset")) OVER w AS max_ts,
       max(temperature) OVER w AS max_temperature
FROM r
WINDOW w AS (PARTITION BY sensor_id ORDER BY "offset", partition ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sensor_running_min_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading, its own time with the sensor's lowest temperature so far."""
    readings = load_readings(spark, data_dir)
    scanned = running_aggregate(
        readings, ["sensor_id"], ["offset", "partition"], {"min_temperature": ("min", F.col("temperature"))}
    )
    return scanned.select("partition", "offset", "sensor_id", "ts", "min_temperature")


SENSOR_RUNNING_MIN_LATEST_SQL = f"""
WITH r AS ({SENSOR_DECODE_SQL})
SELECT partition, "offset", sensor_id, ts,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY "offset", partition
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM r
"""


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, mean, lowest, highest and when the highest first occurred."""
    readings = load_readings(spark, data_dir)
    at_max = F.max_by("ts", F.struct(F.col("temperature"), -F.unix_micros("ts")))
    return readings.groupBy("sensor_id", utc_day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        at_max.alias("max_ts"),
    )


SENSOR_DAILY_STATS_SQL = f"""
WITH r AS ({SENSOR_DECODE_SQL})
SELECT sensor_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
       avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       arg_max(ts, struct_pack(t := temperature, n := -epoch_us(ts))) AS max_ts
FROM r GROUP BY ALL
"""


LATE_AFTER_SECONDS = 600


def sensor_late_readings(spark: SparkSession, data_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per sensor and UTC day of the reading: readings, readings received more than ``late_after``
    seconds after their own time, and the largest receipt delay in seconds."""
    decoded = decode_with_reason(read_table(spark, data_dir, "sensor_feed")).where(F.col("reason").isNull())
    delay = F.unix_micros("recv_time") - F.unix_micros("ts")
    return decoded.groupBy("sensor_id", utc_day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay > late_after * 1_000_000).alias("late_readings"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


SENSOR_LATE_READINGS_SQL = f"""
WITH r AS ({SENSOR_DECODE_SQL}),
t AS (SELECT DISTINCT partition, "offset", recv_time FROM sensor_feed),
j AS (SELECT r.*, epoch_us(t.recv_time) - epoch_us(r.ts) AS delay_us FROM r JOIN t USING (partition, "offset"))
SELECT sensor_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE delay_us > 600000000) AS late_readings,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM j GROUP BY ALL
"""
