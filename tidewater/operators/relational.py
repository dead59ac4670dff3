"""Relational building blocks with the exact semantics of keyed-pair processing.

Each function is a short composition of built-in DataFrame operations; where a classic pair
operation depends on physical layout (per-partition seeds, positions, "partition index"), an
explicit bucket or order column stands in for the layout so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import running_aggregate


def cogroup(key: str, sides: dict[str, DataFrame], value: str = "value") -> DataFrame:
    """Per key, one list of values from each side; a side without the key gives an empty list.

    All sides are tagged and unioned, then grouped once (one shuffle, not a chain of outer joins).
    Lists are sorted so the result does not depend on arrival order.
    """
    tagged = None
    for name, df in sides.items():
        part = df.select(F.col(key).alias("_k"), F.lit(name).alias("_side"), F.col(value).alias("_v"))
        tagged = part if tagged is None else tagged.unionByName(part)
    lists = [
        F.sort_array(F.collect_list(F.when(F.col("_side") == name, F.col("_v")))).alias(name) for name in sides
    ]
    return tagged.groupBy(F.col("_k").alias(key)).agg(*lists)


def subtract_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right`` (NULL equals NULL); other duplicates stay.

    ``[1, 1, 2, 2] - [2]`` is ``[1, 1]``: neither ``EXCEPT`` (deduplicates) nor ``EXCEPT ALL``
    (removes one copy per match) behaves like that, a null-safe anti join does.
    """
    cond = None
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    for c in left.columns:
        eq = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, "left_anti")


def positions(df: DataFrame, order: Sequence[str], name: str = "_pos") -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition window (sliced running count)."""
    return running_aggregate(df, [], list(order), {name: ("sum", F.lit(1))})


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (each in its own order).

    Raises when the sides differ in size, as pairing by position requires.
    """
    n_left, n_right = left.count(), right.count()
    if n_left != n_right:
        raise ValueError(f"cannot zip {n_left} rows with {n_right} rows")
    lp = positions(left, left_order)
    rp = positions(right, right_order)
    rp = rp.select(*[F.col(c).alias(f"right_{c}") for c in right.columns], "_pos")
    return lp.join(rp, "_pos").drop("_pos")


def two_level_aggregate(df: DataFrame, key: str, bucket: str, value: str, seed: int = 0) -> DataFrame:
    """Per key: the maximum inside each bucket (floored at ``seed``), summed over buckets."""
    per_bucket = df.groupBy(key, bucket).agg(F.greatest(F.lit(seed), F.max(value)).alias("_m"))
    return per_bucket.groupBy(key).agg(F.sum("_m").alias(value))


def concat_by_key(df: DataFrame, key: str, value: str, order: str, sep: str = "") -> DataFrame:
    """Per key, values joined into one string in ``order``."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(order), F.col(value).cast("string").alias("v"))))
    return df.groupBy(key).agg(F.array_join(F.transform(entries, lambda e: e["v"]), sep).alias(value))


def mean_by_key(df: DataFrame, key: str, value: str, integral: bool = False) -> DataFrame:
    """True mean per key (``integral``: whole-number division of the sum by the count)."""
    mean = F.floor(F.sum(value) / F.count(value)).cast("long") if integral else F.avg(value)
    return df.groupBy(key).agg(mean.alias(value))


def product_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Product of the values per key (a double, like Spark's ``product``)."""
    return df.groupBy(key).agg(F.product(value).alias(value))


def seeded_total(df: DataFrame, value: str, seed: float = 0) -> DataFrame:
    """Sum of all values plus ``seed`` applied once (not once per partition)."""
    return df.agg((F.coalesce(F.sum(value), F.lit(0)) + F.lit(seed)).alias(value), F.count(F.lit(1)).alias("rows"))


def frequency_counts(df: DataFrame, *cols: str) -> DataFrame:
    """How often each value (combination) occurs."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))


def extreme_rows(df: DataFrame, key: str, value: str, tie: str) -> DataFrame:
    """Per key: smallest and largest value and the whole row at each.

    Ties are broken by ``tie``: the smallest ``tie`` for the minimum row, the largest for the
    maximum row, so both are deterministic.
    """
    row = F.struct(*df.columns)
    return df.groupBy(key).agg(
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.min_by(row, F.struct(F.col(value), F.col(tie))).alias("min_row"),
        F.max_by(row, F.struct(F.col(value), F.col(tie))).alias("max_row"),
    )


def group_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, all its values as a sorted list."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias("values"))


def group_by_expression(df: DataFrame, expr: Column, name: str = "group") -> DataFrame:
    """Rows grouped by a computed value, each group as a sorted list of rows."""
    return df.groupBy(expr.alias(name)).agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias("rows"))


def flat_map(df: DataFrame, values: Column, name: str = "value") -> DataFrame:
    """One row per element; a scalar (non-array) value counts as a one-element list."""
    is_list = df.select(values.alias(name)).schema[name].dataType.typeName() == "array"
    return df.select(F.explode(values if is_list else F.array(values)).alias(name))


def key_hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Repeatable sample keeping whole keys: a key is in when its seeded hash falls below ``fraction``."""
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.where(h < fraction)


def with_bucket(df: DataFrame, key: str, buckets: int, name: str = "bucket") -> DataFrame:
    """Explicit hash bucket of ``key`` (the layout-independent stand-in for a partition index)."""
    return df.withColumn(name, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def sum_of_bucket_maxima(df: DataFrame, bucket: str, value: str) -> DataFrame:
    """Add up the per-bucket maxima (each bucket reduced map-side; no bucket is gathered)."""
    per_bucket = df.groupBy(bucket).agg(F.max(value).alias("_max"))
    return per_bucket.agg(F.sum("_max").alias("total"))


def numeric_text_order(col: str) -> Column:
    """Sort key ordering numeric text by value ("10" after "9")."""
    return F.col(col).try_cast("decimal(38,10)")


def take_ordered(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-n, not a global sort)."""
    return df.orderBy(*order).limit(n)


def semi_join_top_keys(df: DataFrame, key: str, top: DataFrame, top_key: str) -> DataFrame:
    """Rows whose key is in a small top list (broadcast: ``top`` must be bounded, e.g. a top-10)."""
    return df.join(F.broadcast(top.select(F.col(top_key).alias(key))), key, "left_semi")


def running_total(df: DataFrame, key: str, order: Sequence[str], value: str, name: str = "running") -> DataFrame:
    """Per key, the sum of ``value`` over this and all earlier rows (hot keys are sliced)."""
    return running_aggregate(df, [key], order, {name: ("sum", F.col(value))})


def map_batches(df: DataFrame, fn, schema) -> DataFrame:
    """Apply ``fn`` to each Arrow record batch of every partition (a per-partition user hook).

    ``fn`` takes and returns ``pyarrow.RecordBatch``; batches stream through Arrow without per-row
    Python objects.
    """

    def run(batches):
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)


def co_locate(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by ``key`` so later joins and aggregations on it reuse this layout.

    The promise is co-location of equal keys, not a particular partition number per key.
    """
    return df.repartition(partitions, key)
