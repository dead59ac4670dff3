"""Loading the named input tables of a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading through this
module keeps column pruning and filter pushdown intact: callers select and filter the
returned DataFrame and Catalyst pushes both into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
