"""Where a table sync loads to: Parquet tables in a shared folder, or tables of a database.

Both targets take a whole new content at a time and show it only when it is complete, so a load that fails
leaves the table as it was.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import path_exists
from tidewater.sinks.jdbc import create_like, load_and_swap
from tidewater.sources.jdbc import Database, jdbc_table_scan


@dataclass(frozen=True)
class FileTables:
    """Tables of Parquet files below ``root``, written and read in parallel.

    Each load writes a new version folder, ``<root>/<table>/<number>-<random>``. The table is the version of
    the highest number that Spark has marked complete. Tasks that run again replace their own files. Earlier
    versions stay, so a reader that has begun keeps its files; removing them is up to the owner of the folder.
    """

    root: str

    def _versions(self, spark: SparkSession, table: str) -> list[str]:
        """Complete versions, oldest first."""
        folder = f"{self.root.rstrip('/')}/{table}"
        if not path_exists(spark, folder):
            return []
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        versions = sorted(f"{folder}/{f.getPath().getName()}" for f in found)
        return [v for v in versions if path_exists(spark, f"{v}/_SUCCESS")]

    def exists(self, spark: SparkSession, table: str) -> bool:
        return bool(self._versions(spark, table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        versions = self._versions(spark, table)
        if not versions:
            raise ValueError(f"table {table} does not exist in {self.root}")
        return spark.read.parquet(versions[-1])

    def create(self, spark: SparkSession, table: str, schema: T.StructType) -> None:
        """An empty table, in place of one that may be there."""
        self._write(spark, spark.createDataFrame([], schema), table)

    def create_like(self, spark: SparkSession, template: str, table: str) -> None:
        self.create(spark, table, self.read(spark, template).schema)

    def replace(self, spark: SparkSession, rows: DataFrame, table: str, template: str | None = None) -> None:
        """Make ``rows`` the table's content, in the columns and types of ``template``, else of the table if it exists."""
        like = template or (table if self.exists(spark, table) else None)
        if like:
            rows = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in self.read(spark, like).schema])
        self._write(spark, rows, table)

    def _write(self, spark: SparkSession, rows: DataFrame, table: str) -> None:
        versions = self._versions(spark, table)
        number = int(versions[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if versions else 0
        rows.write.parquet(f"{self.root.rstrip('/')}/{table}/{number:010d}-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class DatabaseTables:
    """Tables of a database. A load fills a staging table, which then takes the place of the target."""

    db: Database

    def exists(self, spark: SparkSession, table: str) -> bool:
        return self.db.table_exists(spark, table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return jdbc_table_scan(spark, self.db, table, pushdown=False)

    def create_like(self, spark: SparkSession, template: str, table: str) -> None:
        create_like(self.db, spark, template, table)

    def replace(self, spark: SparkSession, rows: DataFrame, table: str, template: str | None = None) -> None:
        load_and_swap(spark, self.db, rows, table, template=template)
