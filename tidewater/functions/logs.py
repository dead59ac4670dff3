"""Parsing raw log lines into typed columns with Spark's own string functions.

Every parser here is a set of column expressions (``split``, ``get``, ``try_cast``,
``try_to_timestamp``), so parsing stays inside whole-stage code generation. ``get`` returns NULL
past the end of an array, so short lines never raise; callers decide what a short line means.
Times in the logs are UTC wall-clock text; they are parsed with an explicit ``+0000`` offset so the
result does not depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields(line: Column, sep: str) -> Column:
    """Split on every occurrence of the literal ``sep``, keeping empty fields (also trailing ones)."""
    return F.split(line, re.escape(sep), -1)


def utc_time(text: Column, pattern: str) -> Column:
    """Parse UTC wall-clock ``text`` with a Java date pattern; NULL when it does not match exactly."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(pattern + "Z"))


def null_if_token(value: Column, *tokens: str) -> Column:
    """NULL when ``value`` is one of the placeholder ``tokens`` (such as ``null`` or ``-1``)."""
    return F.when(value.isin(*tokens), F.lit(None).cast("string")).otherwise(value)


def id_list(value: Column) -> Column:
    """Comma-separated id list: the text ``null`` is NULL, empty items are dropped, repeats kept."""
    items = F.filter(F.split(value, ",", -1), lambda x: x != "")
    return F.when(value == "null", F.lit(None).cast("array<string>")).otherwise(items)


# --- shop user-action log -------------------------------------------------------------------
# 13 fields joined by "_": date, user id, session id, page id, action time, search keyword,
# clicked category, clicked product, ordered categories, ordered products, paid categories,
# paid products, city id.
ACTION_FIELDS = 13


def action_line_parts(line: Column) -> Column:
    return fields(line, "_")


def action_columns(parts: Column) -> list[Column]:
    """Typed action columns from the split parts of an action line."""

    def f(i: int) -> Column:
        return F.get(parts, i)

    return [
        f(0).alias("action_date"),
        f(1).try_cast("bigint").alias("user_id"),
        f(2).alias("session_id"),
        f(3).try_cast("bigint").alias("page_id"),
        utc_time(f(4), "yyyy-MM-dd HH:mm:ss").alias("action_time"),
        null_if_token(f(5), "null").alias("search_keyword"),
        null_if_token(f(6), "-1", "").alias("click_category"),
        null_if_token(f(7), "-1", "").alias("click_product"),
        id_list(f(8)).alias("order_categories"),
        id_list(f(9)).alias("order_products"),
        id_list(f(10)).alias("pay_categories"),
        id_list(f(11)).alias("pay_products"),
        f(12).try_cast("bigint").alias("city_id"),
    ]


ACTION_COLUMNS = [
    "action_date", "user_id", "session_id", "page_id", "action_time", "search_keyword", "click_category",
    "click_product", "order_categories", "order_products", "pay_categories", "pay_products", "city_id",
]


# --- web access log -------------------------------------------------------------------------
# "ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url", single spaces; fields 2 and 4 are unused.
ACCESS_FIELDS = 7
ACCESS_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"


def access_line_parts(line: Column) -> Column:
    return fields(line, " ")


def access_event_time(parts: Column) -> Column:
    return utc_time(F.get(parts, 3), ACCESS_TIME_PATTERN)


def access_line_parses(parts: Column) -> Column:
    """A line parses with at least 7 fields and a valid time in field 3."""
    return (F.size(parts) >= ACCESS_FIELDS) & access_event_time(parts).isNotNull()


# --- subscriber location day files ------------------------------------------------------------
# Tab-separated; (name, type) of the 20 configured fields in file order.
RESIDENT_LOCATION_FIELDS = [
    ("city_id", "int"), ("day", "string"), ("imsi", "string"), ("msisdn", "string"), ("imei", "string"),
    ("is_pm", "int"), ("hour", "int"), ("eci", "int"), ("duration", "int"), ("longitude", "int"),
    ("latitude", "int"), ("building_id", "int"), ("height", "int"), ("is_indoor", "int"), ("loc_type", "int"),
    ("loc_source", "string"), ("data_status", "string"), ("update_time", "int"), ("confidence_level", "int"),
    ("position", "int"),
]
