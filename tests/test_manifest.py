"""The sync manifest and parallel range reads, on tasks and tables made up for the tests."""

import datetime as dt
import time

import pytest

from tidewater.session import job_folder
from tidewater.sync.manifest import DONE, INVALID, READ_FAILED, TIMED_OUT, WAITING, WRITE_FAILED, Ledger, run_manifest
from tidewater.sync.targets import FileTables

DAY = dt.date(2025, 6, 8)
TASKS = "task_id long, group_id int, status int, target_table string, day_table boolean, source_day date, source string, delete string"


@pytest.fixture
def folder(spark):
    return job_folder(spark, "manifest-test")


def run(spark, folder, tasks, **options):
    def slow(batches):
        time.sleep(60)
        yield from batches

    def read_source(task):
        rows = spark.createDataFrame([(task.task_id, "x")], "k long, v string")
        if task.source == "unknown":
            raise ValueError("no such source")
        if task.source == "broken":
            return rows.selectExpr("k", "raise_error('gone') AS v")
        if task.source == "slow":
            return rows.mapInArrow(slow, rows.schema)
        return rows.select("k") if task.source == "narrow" else rows

    tables = FileTables(f"{folder}/tables")
    if not tables.exists(spark, "like"):
        tables.replace(spark, spark.createDataFrame([], "k long, v string"), "like")
        tables.replace(spark, spark.createDataFrame([(0, "old")], "k long, v string"), "t")
    ledger = Ledger(f"{folder}/ledger")
    done = run_manifest(spark, spark.createDataFrame(tasks, TASKS), [1], read_source, tables, "like", ledger, lambda t: t.delete, **options)
    return {r.task_id: tuple(r)[1:] for r in done.collect()}, tables, ledger


def test_failed_tasks_leave_their_target_and_say_why(spark, folder):
    tasks = [(i, 1, WAITING, target, False, DAY, source, delete) for i, (target, source, delete) in enumerate(
        [("t", "unknown", None), ("t", "broken", None), ("t", "narrow", None), (None, "good", None), ("new", "good", "k = 7"), ("t", "good", "k = 7")])]
    tasks += [(8, 2, WAITING, "t", False, DAY, "good", None), (9, 1, DONE, "t", False, DAY, "good", None), (10, 1, WAITING, "t", True, DAY, "good", None)]
    status, tables, ledger = run(spark, folder, tasks)
    assert status == {0: (INVALID, None, None), 1: (READ_FAILED, None, None), 2: (WRITE_FAILED, None, None), 3: (INVALID, None, None), 4: (DONE, 1, 1),
                      5: (DONE, 1, 2), 8: (WAITING, None, None), 9: (DONE, None, None), 10: (DONE, 1, 1)}
    assert sorted(r.k for r in tables.read(spark, "t").collect()) == [0, 5]
    assert [r.k for r in tables.read(spark, "t_250608").collect()] == [10]
    entries = ledger.entries(spark).orderBy("at").collect()
    assert [(e.status, e.success) for e in entries if e.task_id == 1] == [(2, None), (READ_FAILED, False)]
    assert "gone" in next(e.reason for e in entries if e.status == READ_FAILED)
    assert run(spark, folder, tasks)[0] == status and ledger.entries(spark).count() == len(entries)


def test_a_task_that_takes_too_long_is_cancelled_alone(spark, folder):
    tasks = [(1, 1, WAITING, "t", False, DAY, "slow", None), (2, 1, WAITING, "u", False, DAY, "good", None)]
    begun = time.monotonic()
    status, tables, _ = run(spark, folder, tasks, time_limit=8)
    assert status == {1: (TIMED_OUT, None, None), 2: (DONE, 1, 1)}
    assert time.monotonic() - begun < 55
    assert [r.v for r in tables.read(spark, "t").collect()] == ["old"]
