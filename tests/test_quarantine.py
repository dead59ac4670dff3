"""Reasons given to rejected rows, and nothing lost between the accepted and rejected outputs."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.logs import access_line_parses, access_line_parts
from tidewater.operators.quarantine import ACCEPTED, REJECTED, read_outcome, write_split
from tidewater.plans import behavior, sensors
from tidewater.session import job_folder
from tidewater.tables import read_table


def test_sensor_message_reasons(spark):
    # Queue messages made up for the test, most of them deliberately malformed.
    values = [
        '{"id":"s1","timestamp":1748822505,"temperature":28.1}',
        '{"temperature": 3, "extra": true, "timestamp": 1748822505000, "id": "s2"}',
        '{"id":"s1","timestamp":1748822505,"temp',
        '{"id":5,"timestamp":1748822505,"temperature":28.1}',
        '{"timestamp":1748822505,"temperature":28.1}',
        '{"id":"s1","timestamp":1.7e9,"temperature":28.1}',
        '{"id":"s1","timestamp":1748822505,"temperature":"28.1"}',
        '{"id":"s1","timestamp":1748822505,"temperature":null}',
    ]
    now = dt.datetime(2025, 6, 2)
    feed = spark.createDataFrame(
        [(0, i, now, None, v) for i, v in enumerate(values)] + [(0, 0, now, None, values[0])],
        "partition int, offset long, recv_time timestamp, key string, value string",
    )
    got = {r.offset: (r.reason, r.ts) for r in sensors.decode_with_reason(feed).collect()}
    assert len(got) == len(values)
    assert got[0][0] is None and got[1][0] is None
    assert got[1][1] == dt.datetime(2025, 6, 2, 0, 1, 45)
    assert [got[i][0] for i in range(2, 8)] == [
        "malformed json",
        "id missing or not a string",
        "id missing or not a string",
        "timestamp missing or not an integer",
        "temperature missing or not a number",
        "temperature missing or not a number",
    ]


def test_behavior_reasons_in_check_order(spark):
    # Behaviour records made up for the test.
    rows = [(1, 1, None, "pv", None), (1, 1, 2, "pv", None), (1, 1, 2, "PV", 5), (1, 1, 2, "pv ", 5), (1, 1, 2, "buy", 5)]
    ub = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long")
    reasons = [r.reason for r in ub.select(behavior.behavior_validation(ub).alias("reason")).collect()]
    assert reasons == ["category_id", "ts", "behavior", "behavior", None]


def test_access_lines_are_parsed_or_quarantined_never_both(spark, sf001):
    raw = read_table(spark, sf001, "access_log")
    parts = access_line_parts(F.col("line"))
    ok = access_line_parses(parts)
    out = job_folder(spark, "access-split-test")
    schema = write_split(raw, F.when(~ok, F.lit("unparsed")), out)
    accepted = read_outcome(spark, out, schema, ACCEPTED, ["offset"])
    rejected = read_outcome(spark, out, schema, REJECTED, ["offset"])
    assert accepted.count() + rejected.count() == raw.count()
    assert accepted.join(rejected, "offset").count() == 0
    assert rejected.count() > 0
