import pytest

from tidewater.plans import actions as a

from .oracle import assert_same, duck

CASES = [
    (a.action_log_table, a.ACTION_LOG_TABLE_SQL),
    (a.category_action_counts, a.CATEGORY_ACTION_COUNTS_SQL),
    (a.category_action_counts_exclusive, a.CATEGORY_ACTION_COUNTS_EXCLUSIVE_SQL),
    (a.top_categories, a.TOP_CATEGORIES_SQL),
    (a.session_category_counters, a.SESSION_CATEGORY_COUNTERS_SQL),
    (a.top_sessions_per_category, a.TOP_SESSIONS_PER_CATEGORY_SQL),
    (a.session_category_paths, a.SESSION_CATEGORY_PATHS_SQL),
    (a.order_pay_gap, a.ORDER_PAY_GAP_SQL),
    (a.session_click_windows, a.SESSION_CLICK_WINDOWS_SQL),
    (a.session_action_cogroup, a.SESSION_ACTION_COGROUP_SQL),
    (a.session_funnel, a.SESSION_FUNNEL_SQL),
    (a.page_jump_rates, a.PAGE_JUMP_RATES_SQL),
    (a.session_journeys, a.SESSION_JOURNEYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)


def test_sliding_lists_example(spark):
    rows = [("s", i, str(v)) for i, v in enumerate([3, 7, 2, 45, 4, 8, 19])] + [("t", 0, "1")]
    df = spark.createDataFrame(rows, "session_id string, t int, click_product string")
    got = {
        (r.session_id, r.window_no): list(r.products)
        for r in a.sliding_lists(df, "session_id", ["t"], "click_product").collect()
    }
    assert got == {
        ("s", 1): ["3", "7", "2", "45"],
        ("s", 2): ["2", "45", "4", "8"],
        ("s", 3): ["4", "8", "19"],
        ("t", 1): ["1"],
    }


def test_short_line_is_quarantined_not_parsed(spark):
    # Action lines made up for the test: one well formed, one cut short.
    good = "2025-06-06_1_s_1_2025-06-06 05:26:21_null_-1_-1_1,1,_null_null_null_17"
    raw = spark.createDataFrame([(good,), ("2025-06-06_1_s_1_x_y_z",)], "line string")
    rows = a.parse_actions(raw).collect()
    assert len(rows) == 1
    assert rows[0].order_categories == ["1", "1"] and rows[0].click_category is None
