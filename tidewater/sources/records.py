"""Typed record sources with schemas fixed in code, never inferred from the data.

Raw feeds arrive either as delimited text (no header, no quoting) or already landed as Parquet;
both are read with the same declared schema so downstream jobs see one typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Shop behaviour log: user, item, category, behaviour word, event time in epoch seconds.
USER_BEHAVIOR_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)


def read_typed_records(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    sep: str = ",",
) -> DataFrame:
    """Read records with a fixed schema.

    ``fmt="csv"`` reads delimited text with separator ``sep``, no header and quoting switched off,
    so a quote character is ordinary data. A value that does not fit its column type becomes NULL
    (left for the caller's validation) rather than dropping the row.
    """
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("sep", sep)
            .option("header", "false")
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    return spark.read.schema(schema).format(fmt).load(path)


def read_user_behavior(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The shop behaviour log with its fixed five-column schema (comma-separated when text)."""
    return read_typed_records(spark, path, USER_BEHAVIOR_SCHEMA, fmt=fmt, sep=",")


def local_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """Literal rows as a table with a declared schema (for small reference lists and tests)."""
    return spark.createDataFrame(rows, schema)


def read_typed_stream(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", files_per_batch: int = 1) -> DataFrame:
    """A folder of delimited record files as a stream with the fixed schema (no header, no quoting)."""
    return (
        spark.readStream.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(path)
    )
