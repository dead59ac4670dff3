"""File sources over small files the tests write themselves."""

import pytest
from tidewater.sources.records import USER_BEHAVIOR_SCHEMA, read_typed_records

FIELD_MAP = [(0, "city_id", "INT"), (1, "name", "varchar(50)"), (3, "amount", "bigint")]


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_typed_delimited_records_have_no_quoting(spark, tmp_path):
    # Behaviour records made up for the test, one with a stray quote and one malformed.
    p = write(tmp_path / "ub.csv", '1,2,3,"pv,10\n4,5,,buy,x\n')
    rows = read_typed_records(spark, p, USER_BEHAVIOR_SCHEMA, fmt="csv").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 3, '"pv', 10), (4, 5, None, "buy", None)]


def test_socket_source_is_a_stream(spark):
    from tidewater.sources.streams import socket_lines

    assert socket_lines(spark, "localhost", 9).isStreaming
