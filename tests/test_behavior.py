import pytest

from tidewater.plans import behavior as b

from .oracle import assert_same, duck

CASES = [
    (b.hot_items, b.HOT_ITEMS_SQL),
    (b.item_window_counts, b.ITEM_WINDOW_COUNTS_SQL),
    (b.behavior_clean, b.BEHAVIOR_CLEAN_SQL),
    (b.behavior_daily_counts, b.BEHAVIOR_DAILY_COUNTS_SQL),
    (b.behavior_dedup, b.BEHAVIOR_DEDUP_SQL),
    (b.behavior_overview, b.BEHAVIOR_OVERVIEW_SQL),
    (b.user_bought_items, b.USER_BOUGHT_ITEMS_SQL),
    (b.viewers_who_bought, b.VIEWERS_WHO_BOUGHT_SQL),
    (b.carted_not_bought, b.CARTED_NOT_BOUGHT_SQL),
    (b.behavior_user_sample, b.BEHAVIOR_USER_SAMPLE_SQL),
    (b.item_companions, b.ITEM_COMPANIONS_SQL),
    (b.user_retention, b.USER_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def test_equal_records_are_dealt_before_they_are_compared(spark, sf001):
    own = spark.createDataFrame([(1, None, "pv"), (1, None, "pv"), (1, 2, "pv "), (1, 2, "pv"), (None, None, None), (None, None, None)], "a int, b int, c string")
    assert sorted(map(str, b.distinct_records(own, 3).collect())) == sorted(map(str, set(own.collect())))
    # A task that reads a slice of the files keeps none of its rows: both comparing steps come after the only exchange.
    plan = b.behavior_dedup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") == 2 and plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
