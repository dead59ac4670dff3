"""Keyed running state on streams: per-key "best so far" carried across batches and restarts.

``applyInPandasWithState`` hands each key's rows of a micro-batch to a pandas function together
with the key's stored state; the state lives in the checkpointed state store, so a restarted query
resumes with every key's running value. Inside a batch a key's rows are ordered by the arrival
columns and scanned with numpy prefix operations (no per-row Python loop). Timestamps cross the
Python boundary as epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _running_max_by(key, chunks: Iterator[pd.DataFrame], state: GroupState, order: Sequence[str]) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(chunks), ignore_index=True).sort_values(list(order), kind="stable")
    t = pdf["temperature"].to_numpy(dtype="float64")
    ts = pdf["ts_us"].to_numpy(dtype="int64")
    carry_t, carry_ts = (state.get[0], state.get[1]) if state.exists else (-np.inf, 0)
    before = np.maximum.accumulate(np.concatenate([[carry_t], t]))[:-1]
    fresh = t > before
    last_new = np.maximum.accumulate(np.where(fresh, np.arange(len(t)), -1))
    best_t = np.where(last_new >= 0, t[np.maximum(last_new, 0)], carry_t)
    best_ts = np.where(last_new >= 0, ts[np.maximum(last_new, 0)], carry_ts)
    state.update((float(best_t[-1]), int(best_ts[-1])))
    yield pd.DataFrame(
        {
            "partition": pdf["partition"].to_numpy(),
            "offset": pdf["offset"].to_numpy(),
            "sensor_id": key[0],
            "max_ts_us": best_ts,
            "max_temperature": best_t,
        }
    )


def _running_min(key, chunks: Iterator[pd.DataFrame], state: GroupState, order: Sequence[str]) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(chunks), ignore_index=True).sort_values(list(order), kind="stable")
    t = pdf["temperature"].to_numpy(dtype="float64")
    carry = state.get[0] if state.exists else np.inf
    low = np.minimum.accumulate(np.concatenate([[carry], t]))[1:]
    state.update((float(low[-1]),))
    yield pd.DataFrame(
        {
            "partition": pdf["partition"].to_numpy(),
            "offset": pdf["offset"].to_numpy(),
            "sensor_id": key[0],
            "ts_us": pdf["ts_us"].to_numpy(),
            "min_temperature": low,
        }
    )


def running_max_stream(readings: DataFrame, order: Sequence[str] = ("offset", "partition")) -> DataFrame:
    """Per reading, the sensor's hottest reading so far (earliest on ties), kept across batches."""
    staged = readings.select("partition", "offset", "sensor_id", F.unix_micros("ts").alias("ts_us"), "temperature")
    out = staged.groupBy("sensor_id").applyInPandasWithState(
        lambda k, it, s: _running_max_by(k, it, s, order),
        "partition int, offset long, sensor_id string, max_ts_us long, max_temperature double",
        "t double, ts_us long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return out.select(
        "partition", "offset", "sensor_id", F.timestamp_micros("max_ts_us").alias("max_ts"), "max_temperature"
    )


def running_min_stream(readings: DataFrame, order: Sequence[str] = ("offset", "partition")) -> DataFrame:
    """Per reading, its own time with the sensor's lowest temperature so far, kept across batches."""
    staged = readings.select("partition", "offset", "sensor_id", F.unix_micros("ts").alias("ts_us"), "temperature")
    out = staged.groupBy("sensor_id").applyInPandasWithState(
        lambda k, it, s: _running_min(k, it, s, order),
        "partition int, offset long, sensor_id string, ts_us long, min_temperature double",
        "t double",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return out.select("partition", "offset", "sensor_id", F.timestamp_micros("ts_us").alias("ts"), "min_temperature")


def _running_sum(key, chunks: Iterator[pd.DataFrame], state: GroupState, order: Sequence[str], value: str, out: str):
    pdf = pd.concat(list(chunks), ignore_index=True).sort_values(list(order), kind="stable")
    carry = state.get[0] if state.exists else 0
    totals = carry + pdf[value].fillna(0).astype("int64").cumsum().to_numpy()
    state.update((int(totals[-1]),))
    pdf[out] = totals
    yield pdf


def running_sum_stream(
    rows: DataFrame, key: str, order: Sequence[str], value: str, out: str = "running", out_schema: str | None = None
) -> DataFrame:
    """Per row, the sum of ``value`` (NULL as 0) over this and all earlier rows of its key in
    ``order``, carried across batches in the state store. Rows must arrive in ``order`` across
    batches; inside a batch they are sorted."""
    schema = out_schema or ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields] + [f"`{out}` bigint"]
    )
    return rows.groupBy(key).applyInPandasWithState(
        lambda k, it, s: _running_sum(k, it, s, order, value, out),
        schema,
        "total long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
