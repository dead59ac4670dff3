"""Rows and their neighbours across the slices of hot keys, and the jobs built on them, on made-up rows."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidewater.operators.scan import with_neighbour
from tidewater.plans import actions, behavior, weblog


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("rows_per_slice", [1_000_000, 5])
def test_neighbours_reach_across_slices(spark, following, rows_per_slice):
    rng = random.Random(4)
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), rng.randrange(40), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, i long").repartition(4)
    found = with_neighbour(df, ["k"], ["t", "i"], {"near": F.col("i")}, following=following, rows_per_slice=rows_per_slice)
    expected = {}
    for key in {k for k, _, _ in rows}:
        own = [i for _, i in sorted((t, i) for k, t, i in rows if k == key)]
        expected |= dict(zip(own, [*own[1:], None] if following else [None, *own[:-1]]))
    assert {r.i: r.near for r in found.collect()} == expected and found.count() == len(rows)


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 3])
def test_visits_end_after_more_than_half_an_hour(spark, rows_per_slice):
    start = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    minutes = [(0, "/a.css"), (30, "/in"), (60, "/out"), (90.02, "/x.js"), (91, "/y.png"), (200, "/z"), (200, "/zz")]
    rows = [(i, "1.1.1.1", "-", start + dt.timedelta(minutes=m), "GET", url) for i, (m, url) in enumerate(minutes)]
    requests = spark.createDataFrame(rows, "offset long, ip string, user_name string, event_time timestamp, method string, url string")
    found = weblog.visits_of(requests, rows_per_slice).orderBy("visit_start").select("requests", "pages", "entry_url", "exit_url").collect()
    assert [tuple(r) for r in found] == [(3, 2, "/in", "/out"), (2, 0, None, None), (2, 2, "/z", "/zz")]


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 2])
def test_jumps_and_journeys_of_one_session(spark, rows_per_slice):
    tail = "1_{p}_2025-06-02 00:00:0{t}_{k}_{c}_-1_{o}_null_{y}_null_1"
    shown = [(1, 1, "tv", "-1", "null", "null"), (2, 2, "null", "3", "null", "null"), (2, 3, "null", "4", "null", "null"),
             (1, 4, "null", "-1", "3", "null"), (2, 5, "null", "-1", "null", "3")]
    lines = ["2025-06-02_7_s" + "_" + tail.removeprefix("1_").format(p=p, t=t, k=k, c=c, o=o, y=y) for p, t, k, c, o, y in shown]
    parsed = actions.parse_actions(spark.createDataFrame([(line,) for line in lines], "line string"))
    journeys = actions.journeys_of(parsed.unionAll(parsed), rows_per_slice).collect()
    assert [tuple(r) for r in journeys] == [("enter>search>click>checkout>order>pay>leave", 1)]
    jumps = {(r.from_page, r.to_page): (r.jumps, r.rate) for r in actions.page_jumps(parsed, rows_per_slice).collect()}
    assert jumps == {(1, 2): (2, 1.0), (2, 2): (1, 1 / 3), (2, 1): (1, 1 / 3)}


@pytest.mark.parametrize("block", [2, 500])
def test_companions_of_heavy_buyers_count_in_full(spark, block):
    rng = random.Random(9)
    bought = {(u, i) for u in range(12) for i in rng.sample(range(30), 25 if u == 0 else rng.randrange(0, 6))}
    counts = Counter(p for u in range(12) for p in combinations(sorted(i for v, i in bought if v == u), 2))
    expected = set()
    for item in range(30):
        others = sorted((-n, (set(p) - {item}).pop()) for p, n in counts.items() if item in p)
        expected |= {(item, rank, other, -n) for rank, (n, other) in enumerate(others[:10], 1)}
    found = behavior.companions_of(spark.createDataFrame(sorted(bought), "user_id long, item_id long"), block=block)
    assert {tuple(r) for r in found.collect()} == expected
