"""Day keys and epoch conversions.

Day tables and day files are named by a ``yyMMdd`` key. Inside jobs dates are real ``date``
values; keys are only produced when naming tables, folders and files (``yyMMdd`` parsed by Spark
would land in the 2000s or 2100s depending on the pattern, so keys are never used for arithmetic).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day_key(key: str) -> dt.date:
    return dt.datetime.strptime(key, "%y%m%d").date()


def day_key(day: dt.date) -> str:
    return day.strftime("%y%m%d")


def run_days(run_day: dt.date, earlier_days: int) -> list[dt.date]:
    """The run day and ``earlier_days`` days before it, newest first (N + 1 days in all)."""
    if earlier_days < 0:
        raise ValueError("earlier_days must be 0 or more")
    return [run_day - dt.timedelta(days=i) for i in range(earlier_days + 1)]


def run_day_keys(run_key: str, earlier_days: int) -> list[str]:
    """``yyMMdd`` keys of the run day and the ``earlier_days`` days before it."""
    return [day_key(d) for d in run_days(parse_day_key(run_key), earlier_days)]


def shift_day_key(key: Column, days: int) -> Column:
    """Shift a ``yyMMdd`` key column by ``days`` (read as 20yy)."""
    day = F.to_date(F.concat(F.lit("20"), key), "yyyyMMdd")
    return F.date_format(F.date_add(day, days), "yyMMdd")


def key_to_iso(key: Column) -> Column:
    """``yyMMdd`` key to ``yyyy-MM-dd`` text (read as 20yy)."""
    return F.date_format(F.to_date(F.concat(F.lit("20"), key), "yyyyMMdd"), "yyyy-MM-dd")


def utc_day_of_seconds(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_day_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_text(ts: Column) -> Column:
    """UTC ``yyyyMMdd`` text of a timestamp."""
    return F.date_format(utc_day_of(ts), "yyyyMMdd")
