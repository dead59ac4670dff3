"""File exports and dated, sharded file tables.

Delimited export renders every row to one text line with column expressions (``concat_ws`` over
``coalesce(cast(c as string), null_text)``), so NULLs are printed explicitly instead of silently
skipped, and writes it with Spark's text writer (one line per row, no header, no quoting).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def render_delimited(df: DataFrame, sep: str, null_text: str = "null") -> Column:
    """One text value per row: fields in column order joined by ``sep``, NULL shown as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns])


def delimited_export(
    df: DataFrame, path: str, sep: str = "\t", null_text: str = "null", mode: str = "overwrite",
    line_sep: str = "\n",
) -> None:
    """Write ``df`` as delimited text under ``path``; ``mode`` is honoured (overwrite replaces)."""
    df.select(render_delimited(df, sep, null_text).alias("value")).write.mode(mode).option("lineSep", line_sep).text(path)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t", null_text: str | None = "null",
    line_sep: str = "\n",
) -> DataFrame:
    """Read delimited text back into typed columns; ``null_text`` and (for non-strings) empty fields are NULL."""
    parts = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if null_text is not None:
            raw = F.when(raw == null_text, F.lit(None).cast("string")).otherwise(raw)
        if not isinstance(field.dataType, T.StringType):
            raw = F.when(raw == "", F.lit(None).cast("string")).otherwise(raw)
        cols.append(raw.cast(field.dataType).alias(field.name))
    return spark.read.option("lineSep", line_sep).text(path).select(*cols)


def write_dated_shards(
    df: DataFrame, path: str, shard_col: str, template: T.StructType | None = None
) -> None:
    """Write ``df`` as a dated table split into one folder per shard value (``shard_col=...``).

    With ``template`` the rows are conformed to the template's columns and types first, so every
    shard keeps the template's definition. Existing shards not present in ``df`` are left as they are
    (dynamic partition overwrite), so a rerun replaces exactly the shards it writes.
    """
    out = df.to(template) if template is not None else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(shard_col)
        .parquet(path)
    )


def read_dated_shards(spark: SparkSession, path: str, template: T.StructType, shard_col: str) -> DataFrame:
    """Read a table written by ``write_dated_shards`` back with the template's column order."""
    return spark.read.schema(template).parquet(path).select(*[f.name for f in template.fields])


def typed_export(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> None:
    """Lossless typed export as Parquet; ``files`` sets the number of output files (fewer files
    merge partitions without a shuffle, more files need one)."""
    out = df
    if files is not None:
        current = df.rdd.getNumPartitions()
        out = df.coalesce(files) if files <= current else df.repartition(files)
    out.write.mode(mode).parquet(path)
