"""Load modes of a table sync, all as "compute the new content, load staging, swap".

==================  ==============  ==================================================================
day table?          delete cond.?   what the target becomes
==================  ==============  ==================================================================
no                  no              full refresh: exactly the source rows
no                  yes             replace where: target rows where the condition is not true, plus
                                    every source row (the condition never filters the source)
yes                 no              day rebuild: the day table recreated from the template, loaded
                                    with the source
yes                 yes             day incremental: day table created from the template if missing;
                                    its rows where the condition is not true, plus the source rows
==================  ==============  ==================================================================

The delete condition is a SQL *predicate* parsed by Spark (``F.expr``), never a statement sent to the
target; a NULL condition counts as not true, so such rows stay. The new content is loaded beside the
target and takes its place when complete (``tidewater.sync.targets``), so a failed read or load leaves the
target as it was and the outcome reports the failure.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sync.targets import DatabaseTables, FileTables


@dataclass(frozen=True)
class SyncOutcome:
    target: str
    mode: str
    success: bool
    error: str | None = None


def day_table(table: str, day: dt.date) -> str:
    """Name of the dated table of ``day``: ``<table>_yyMMdd``."""
    return f"{table}_{day:%y%m%d}"


def predicate(condition: str) -> Column:
    """Parse a delete condition as a predicate; statements and multiple clauses are refused."""
    text = condition.strip()
    if ";" in text:
        raise ValueError("a delete condition must be a single predicate")
    return F.expr(text)


def _kept(rows: DataFrame, condition: str) -> DataFrame:
    return rows.where(~F.coalesce(predicate(condition), F.lit(False)))


def sync_table(
    spark: SparkSession,
    tables: FileTables | DatabaseTables,
    source: DataFrame,
    table: str,
    *,
    day: dt.date | None = None,
    template: str | None = None,
    delete_condition: str | None = None,
) -> SyncOutcome:
    """Load ``source`` into ``table`` (or its dated table for ``day``) in the mode the arguments pick.

    A target that is missing gets the definition of ``template``.
    """
    target = day_table(table, day) if day is not None else table
    if day is not None and template is None:
        raise ValueError("a day table needs a template table")
    if delete_condition is not None:
        predicate(delete_condition)
    if day is None:
        mode = "full_refresh" if delete_condition is None else "replace_where"
    else:
        mode = "day_rebuild" if delete_condition is None else "day_incremental"
    try:
        if mode == "full_refresh" or mode == "day_rebuild":
            rows = source
        else:
            missing = template is not None and not tables.exists(spark, target)
            existing = tables.read(spark, template).limit(0) if missing else tables.read(spark, target)
            rows = _kept(existing, delete_condition).unionByName(source.select(*existing.columns))
        tables.replace(spark, rows, target, template)
    except Exception as exc:
        return SyncOutcome(target, mode, False, str(exc).splitlines()[0] if str(exc) else type(exc).__name__)
    return SyncOutcome(target, mode, True)


def conform_by_position(source: DataFrame, target: T.StructType) -> DataFrame:
    """Column i of ``source`` fills target column i, cast exactly to its type (NULL stays NULL).

    Fails, before anything is loaded, when the column counts differ.
    """
    if len(source.columns) != len(target.fields):
        raise ValueError(
            f"source has {len(source.columns)} columns, target has {len(target.fields)}; nothing loaded"
        )
    return source.select(
        *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(source.columns, target.fields)]
    )
