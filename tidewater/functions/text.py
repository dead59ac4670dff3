"""Text helpers: word splitting and simple text column shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_words(text: Column) -> Column:
    """Words of ``text`` split at every single space U+0020; empty pieces dropped.

    Tabs, line feeds and punctuation stay inside words and case is kept. NULL text gives NULL.
    """
    return F.filter(F.split(text, " ", -1), lambda w: w != "")


def labelled(label: str, value: Column) -> Column:
    """``label`` followed by ``value``; NULL when the value is NULL, so the whole part drops out."""
    return F.concat(F.lit(label), value)


def text_profile(text: Column, prefix: str, needle: str) -> list[Column]:
    """Common text measures of one column: length, prefix and substring tests, trimmed form."""
    return [
        F.length(text).alias("length"),
        text.startswith(prefix).alias("has_prefix"),
        text.contains(needle).alias("has_needle"),
        F.trim(text).alias("trimmed"),
    ]


def app_log_time(line: Column) -> Column:
    """``yy/MM/dd-HH:mm:ss`` from an application log line ``yy/MM/dd HH:mm:ss LEVEL ...``."""
    return F.concat_ws("-", F.split_part(line, F.lit(" "), F.lit(1)), F.split_part(line, F.lit(" "), F.lit(2)))
