import datetime as dt

import pytest
from tidewater.session import job_folder
from tidewater.sync.targets import FileTables

from .oracle import  rows_of_spark


def _days(spark, rows):
    """Target and source rows made up for the tests."""
    return spark.createDataFrame(rows, "day int, v string")


def test_unfinished_version_is_not_the_table(spark):
    root = job_folder(spark, "sync-test")
    tables = FileTables(root)
    tables.replace(spark, _days(spark, [(1, "a")]), "t")
    _days(spark, [(2, "b")]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/t/0000000001-unfinished")
    assert rows_of_spark(tables.read(spark, "t")) == [(1, "a")]
    tables.replace(spark, _days(spark, [(3, "c"), (3, "c")]), "t")
    assert rows_of_spark(tables.read(spark, "t")) == [(3, "c"), (3, "c")]
