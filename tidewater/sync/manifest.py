"""Running a table of sync tasks once, with a ledger of what became of each.

The task table holds one row per sync: its group, its status, which rows of which source to read and which target to
load. One pass takes the waiting tasks of the requested groups in the order of their ids and runs each as one load of
``tidewater.sync.loads.sync_table``, so a failed or cancelled task leaves its target as it was. Task rows are
control records (a short list): the loop runs over tasks, never over data rows.

Before a task runs, the ledger says that it is taken; afterwards, how it ended and why. The latest entry of a task is its
status, so a later pass over the same ledger does not run it again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event, Thread

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.session import path_exists
from tidewater.sync.loads import conform_by_position, day_table, sync_table
from tidewater.sync.targets import DatabaseTables, FileTables

WAITING = 1
TAKEN = 2
TIMED_OUT = 3
DONE = 4
READ_FAILED = 5
WRITE_FAILED = 6
INVALID = 7

TIME_LIMIT_SECONDS = 2 * 60 * 60
ENTRY = "task_id long, status int, at timestamp, success boolean, reason string, rows_written long, target_rows long"


@dataclass(frozen=True)
class Ledger:
    """Status changes of tasks, appended to a Parquet folder that only one pass writes at a time."""

    folder: str

    def note(self, spark: SparkSession, task_id: int, status: int, reason: str | None = None, rows: tuple = (None, None)) -> None:
        success = None if status == TAKEN else status == DONE
        entry = (task_id, status, dt.datetime.now(dt.timezone.utc), success, reason, *rows)
        spark.createDataFrame([entry], ENTRY).coalesce(1).write.mode("append").parquet(self.folder)

    def entries(self, spark: SparkSession) -> DataFrame:
        """All changes: a task's begin is its entry as taken, its end the one after."""
        return spark.read.schema(ENTRY).parquet(self.folder) if path_exists(spark, self.folder) else spark.createDataFrame([], ENTRY)

    def applied(self, tasks: DataFrame) -> DataFrame:
        """Each task with its latest status and, where it was done, the rows of its load."""
        latest = self.entries(tasks.sparkSession).groupBy("task_id").agg(F.max_by(F.struct("status", "rows_written", "target_rows"), "at").alias("last"))
        return tasks.join(latest, "task_id", "left").select(
            "task_id", F.coalesce("last.status", "status").alias("status"), "last.rows_written", "last.target_rows")


@contextmanager
def cancelled_after(spark: SparkSession, seconds: float) -> Iterator[Event]:
    """Cancel the Spark jobs that this block starts, and no others, once it has taken ``seconds``.

    The event given tells whether the time ran out.
    """
    context, tag, ended, late = spark.sparkContext, f"limit-{uuid.uuid4().hex}", Event(), Event()

    def watch() -> None:
        if ended.wait(seconds):
            return
        late.set()
        # The block may be between two jobs, so the next ones are cancelled as well.
        while not ended.wait(0.2):
            context.cancelJobsWithTag(tag)

    watcher = Thread(target=watch, daemon=True)
    context.addJobTag(tag)
    watcher.start()
    try:
        yield late
    finally:
        ended.set()
        watcher.join()
        context.removeJobTag(tag)


def _readable(source: DataFrame) -> bool:
    """Whether all rows of ``source`` can be read; asked only after a load has failed."""
    try:
        source.write.format("noop").mode("overwrite").save()
    except Exception:
        return False
    return True


def _run(spark: SparkSession, task: Row, read_source: Callable[[Row], DataFrame], tables: FileTables | DatabaseTables, template: str,
         condition: str | None, time_limit: float) -> tuple:
    """Load one task: its status, the reason, and the rows written and then held."""
    try:
        if task.target_table is None:
            raise ValueError("no target table")
        source = read_source(task)
        source.schema
    except (ValueError, AnalysisException) as invalid:
        return INVALID, str(invalid).splitlines()[0]
    day = task.source_day if task.day_table else None
    with cancelled_after(spark, time_limit) as late:
        try:
            rows = conform_by_position(source, tables.read(spark, template).schema)
            outcome = sync_table(spark, tables, rows, task.target_table, day=day, template=template, delete_condition=condition)
            reason = outcome.error
        except Exception as failed:
            outcome, reason = None, str(failed).splitlines()[0]
        if not (outcome and outcome.success):
            readable = _readable(source)
            return (TIMED_OUT, f"cancelled after {time_limit} seconds") if late.is_set() else (WRITE_FAILED if readable else READ_FAILED, reason)
    target = day_table(task.target_table, day) if day else task.target_table
    return DONE, None, (rows.count(), tables.read(spark, target).count())


def run_manifest(
    spark: SparkSession,
    tasks: DataFrame,
    groups: Sequence[int],
    read_source: Callable[[Row], DataFrame],
    tables: FileTables | DatabaseTables,
    template: str,
    ledger: Ledger,
    delete_condition: Callable[[Row], str | None] = lambda task: None,
    time_limit: float = TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Run the waiting tasks of ``groups`` by id and return every task's status and load.

    ``tasks`` has ``task_id, group_id, status, target_table, day_table, source_day`` and whatever ``read_source`` needs to
    build a task's rows; where that raises an error, the task is invalid. Targets have the columns of
    ``template``, which the source fills by position. A load that fails counts as a failed read if its source cannot be read
    to the end, else as a failed write; one that takes longer than ``time_limit`` seconds is cancelled.
    """
    now = ledger.applied(tasks).select("task_id", F.col("status").alias("now"))
    waiting = tasks.join(now, "task_id").where((F.col("now") == WAITING) & F.col("group_id").isin(list(groups))).orderBy("task_id").collect()
    for task in waiting:
        ledger.note(spark, task.task_id, TAKEN)
        ledger.note(spark, task.task_id, *_run(spark, task, read_source, tables, template, delete_condition(task), time_limit))
    return ledger.applied(tasks)
