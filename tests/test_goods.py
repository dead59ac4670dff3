"""Goods jobs against SQL, and their edges on small made-up announcements."""

import datetime as dt
from decimal import Decimal

import pytest

from tidewater.plans import goods as g

from .oracle import assert_same, duck

CASES = [
    (g.goods_daily_revenue, g.GOODS_DAILY_REVENUE_SQL),
    (g.goods_price_history, g.GOODS_PRICE_HISTORY_SQL),
    (g.goods_top_words, g.GOODS_TOP_WORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def announced(spark, rows):
    return spark.createDataFrame([(i, Decimal(p) if p else None, at(t)) for i, p, t in rows], "goods_id string, price decimal(18,2), ts timestamp")


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 2])
def test_old_prices_stay_in_force_and_the_lowest_wins_ties(spark, rows_per_slice):
    told = announced(spark, [("a", "5", 0), ("a", "4", 10), ("a", "3", 10), ("a", None, 11), ("a", "9", 500_000), ("b", "1", 50)])
    rows = [("1", "a", 2, at(9)), ("2", "a", 1, at(10)), ("3", "a", None, at(400_000)), ("4", "b", 1, at(49)), ("1", "a", 2, at(9)), ("5", "c", 1, at(1))]
    orders = spark.createDataFrame(rows, "item_id string, goods_id string, count int, ts timestamp")
    found = {r.item_id: r.price for r in g.with_price_in_force(orders, told, rows_per_slice).collect()}
    assert found == {"1": 5, "2": 3, "3": 3, "4": None, "5": None}
    daily = {(r.day.day, r.goods_id): tuple(r)[2:] for r in g.daily_revenue(orders, told, rows_per_slice).collect()}
    assert daily == {(2, "a"): (2, 3, 13, 0), (6, "a"): (1, 0, 0, 0), (2, "b"): (1, 1, 0, 1), (2, "c"): (1, 1, 0, 1)}


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 2])
def test_price_periods_join_equal_neighbours(spark, rows_per_slice):
    told = announced(spark, [("a", "5", 2), ("a", "5", 1), ("a", "4", 3), ("a", "5", 4), ("a", "5", 4), ("a", "7", 4), ("a", None, 9)])
    found = sorted(tuple(r)[1:] for r in g.price_periods(told.unionAll(told), rows_per_slice).selectExpr(
        "goods_id", "unix_seconds(valid_from) % 60", "unix_seconds(valid_to) % 60", "price", "announcements").collect())
    assert found == [(1, 3, 5, 2), (3, 4, 4, 1), (4, None, 5, 1)]
