"""Typed decoding of JSON messages with exact type checks, on the JVM.

``try_parse_json`` turns text into a VARIANT (NULL when the text is not JSON) and
``schema_of_variant`` reports the JSON type of a field, so "id is a string, timestamp an
integer, temperature a number" is checked exactly: a quoted number is a string, ``null`` is VOID
and ``1.5e9`` is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def parse(text: Column) -> Column:
    return F.try_parse_json(text)


def field_type(doc: Column, path: str) -> Column:
    """JSON type name of the field at ``path`` (NULL when missing)."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def is_string(doc: Column, path: str) -> Column:
    return F.coalesce(field_type(doc, path) == "STRING", F.lit(False))


def is_integer(doc: Column, path: str) -> Column:
    return F.coalesce(field_type(doc, path).isin(*INTEGER_TYPES), F.lit(False))


def is_number(doc: Column, path: str) -> Column:
    return F.coalesce(field_type(doc, path).rlike(NUMBER_PATTERN), F.lit(False))


def epoch_to_timestamp(n: Column, millis_from: int = 100_000_000_000) -> Column:
    """Epoch number to timestamp: values of at least ``millis_from`` are milliseconds, else seconds."""
    return F.when(n >= millis_from, F.timestamp_millis(n)).otherwise(F.timestamp_seconds(n))


def to_json_record(*cols: str) -> Column:
    """The named columns as one JSON object text."""
    return F.to_json(F.struct(*cols))


def from_json_record(text: Column, schema) -> Column:
    """A JSON object text as a typed struct (NULL fields for missing or mistyped values)."""
    return F.from_json(text, schema)
