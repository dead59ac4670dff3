"""Samples with replacement that do not depend on partitions, order or the number of executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draws(rows: Column, seed: Column, times: int = 1) -> Column:
    """How often ``rows`` equal rows are drawn in each of ``times`` samples with replacement, as an array.

    In a sample as large as the table every row is drawn a Poisson-distributed number of times with mean 1, so n equal
    rows are drawn with mean n. A fractional mean gives a smaller or larger sample. The same seed gives the same draws.
    """

    @F.pandas_udf("array<bigint>")
    def drawn(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for means, seeds in batches:
            yield pd.Series([np.random.default_rng(s & (2**64 - 1)).poisson(m, times) for m, s in zip(means, map(int, seeds))], dtype=object)

    return drawn(rows.cast("double"), seed.cast("long"))


def sample_with_replacement(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """About ``fraction`` times the rows of ``df``, each drawn any number of times.

    Equal rows are counted first and drawn together, so the same table gives the same sample however it is partitioned.
    """
    names = [f"`{c}`" for c in df.columns]
    counted = df.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"))
    copies = draws(F.col("_rows") * fraction, F.xxhash64(F.lit(seed), *names))[0]
    drawn = counted.withColumn("_copies", copies).where("_copies > 0")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*names)
