"""What the operators that treat each source of a corpus share: seeded order, and hot sources cut into slices."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

ROWS_PER_SLICE = 100_000


def seeded(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of the seed and the row: a random order that reruns repeat. Only equal rows tie."""
    return F.xxhash64(F.lit(seed), *(F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, MapType)))


def source_order(value: Any) -> tuple[bool, Any]:
    """Sort key of a source: by code point, null last."""
    return value is None, "" if value is None else value


def slice_of(order: Column, rows: Column, rows_per_slice: int = ROWS_PER_SLICE) -> Column:
    """A source's rows in random slices of about ``rows_per_slice`` rows, so that no task holds a hot source."""
    return F.pmod(order, F.greatest(F.lit(1), F.ceil(rows / rows_per_slice)))
