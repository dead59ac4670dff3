"""Split a table into accepted rows and rejected rows carrying a reason, in one pass.

Both outcomes are written by a single job as one dataset partitioned by ``outcome``
(``accepted`` / ``rejected``), so the input is scanned once; each outcome folder is then an
ordinary table of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCEPTED = "accepted"
REJECTED = "rejected"


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose *pass* condition is not true, else NULL.

    ``checks`` are ``(reason, passes)`` pairs in priority order; a NULL condition counts as failed.
    """
    reason = F.lit(None).cast("string")
    for name, passes in reversed(list(checks)):
        reason = F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def write_split(df: DataFrame, reason: Column, path: str) -> T.StructType:
    """Write ``df`` with its ``reason`` column under ``path/outcome=accepted|rejected``.

    Returns the written schema, which ``read_outcome`` needs when an outcome has no rows.
    """
    out = df.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    )
    out.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return out.schema


def read_outcome(
    spark: SparkSession, path: str, schema: T.StructType, outcome: str, columns: Sequence[str]
) -> DataFrame:
    """Read one outcome of a split written by ``write_split`` (the partition is pruned on read)."""
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == outcome).select(*columns)
