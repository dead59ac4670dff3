"""Spans in texts that hold very many matches."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tidewater.llm import personal, secrets
from tidewater.llm.spans import SPAN, joined, with_cover


def test_a_text_with_very_many_matches_takes_seconds(spark):
    # Addresses and keys are made up for the test.
    n = 200_000
    parts = {personal: ("10.0.0.7 and ", 8), secrets: (f"AKIA{'Q' * 16} and ", 20)}
    for module, (part, long) in parts.items():
        find = module.known_personal if module is personal else module.known_secrets
        text = F.repeat(F.lit(part), F.col("id").cast("int")).alias("text")
        started = time.monotonic()
        spans = spark.range(n, n + 1).select(text).select(find(F.col("text")).alias("spans")).select(F.explode("spans").alias("s")).select("s.start", "s.end")
        found = spans.agg(F.count("*"), F.countDistinct("start"), F.max("end"), F.max(F.col("end") - F.col("start"))).first()
        assert tuple(found) == (n, n, (n - 1) * len(part) + long, long)
        assert time.monotonic() - started < 60


def test_cover_equals_comparing_all_spans(spark):
    spans = [(1, 4), (4, 6), (5, 5), (7, 9), (8, 20), (21, 22), (30, 40)]
    known = [(0, 1), (2, 3), (6, 7), (9, 10), (22, 30), (33, 34)]
    rows = [(a, b) for a in (spans, spans[:1], []) for b in (known, known[2:3], [])]
    wide = lambda x: [(s, e, 0, "x") for s, e in x]
    df = spark.createDataFrame([(wide(a), wide(b)) for a, b in rows], f"a {SPAN}, b {SPAN}")
    for (a, b), r in zip(rows, df.select(with_cover(F.col("a"), F.col("b")).alias("c")).collect()):
        assert {(x.span.start, x.span.end): x.covered for x in r.c} == {(s, e): any(k < e and s < f for k, f in b) for s, e in a}


def test_spans_join_in_order(spark):
    df = spark.createDataFrame([([(5, 6, 0, "x"), (1, 2, 1, "y")],)], f"s {SPAN}")
    assert tuple(df.select(joined(F.col("s"), ("p", "q"), True), joined(F.col("s"), ("p", "q"), False)).first()) == ("p:5:6,q:1:2", "q:1:2,p:5:6")
