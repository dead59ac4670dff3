import datetime as dt

import pytest

from tidewater.plans import weblog as w

from .oracle import assert_same, duck

CASES = [
    (w.access_log_table, w.ACCESS_LOG_TABLE_SQL),
    (w.page_requests, w.PAGE_REQUESTS_SQL),
    (w.hot_pages_batch, w.HOT_PAGES_SQL),
    (w.hot_pages_late_rows, w.HOT_PAGES_LATE_ROWS_SQL),
    (w.site_visits, w.SITE_VISITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql, min_rows=0)


def test_page_filter_keeps_case_and_query_variants(spark):
    from pyspark.sql import functions as F

    urls = ["/a", "/a.css", "/a.css?v=1", "/a.CSS", "/a.jpg", "/a\r"]
    rows = [("GET", u) for u in urls] + [("POST", "/a")]
    df = spark.createDataFrame(rows, "method string, url string")
    kept = [r.url for r in df.where(w.is_page_request(F.col("method"), F.col("url"))).collect()]
    assert sorted(kept) == sorted(["/a", "/a.css?v=1", "/a.CSS", "/a.jpg"])


def test_late_row_boundary(spark, tmp_path):
    # Feed lines made up for the test: the third is judged against the mark 12:00:01.
    lines = [
        (1, "10.0.0.1 - - 09/06/2025:12:00:01 +0000 GET /x"),
        (2, "10.0.0.1 - - 09/06/2025:11:49:04 +0000 GET /late"),
        (3, "10.0.0.1 - - 09/06/2025:11:49:05 +0000 GET /kept"),
    ]
    df = spark.createDataFrame(
        [(o, dt.datetime(2025, 6, 9, 12), "h", l) for o, l in lines], "offset long, recv_time timestamp, host string, line string"
    )
    df.write.parquet(str(tmp_path / "access_log.parquet"))
    late = [r.url for r in w.hot_pages_late_rows(spark, str(tmp_path)).collect()]
    assert late == ["/late"]
    ranked = w.hot_pages_batch(spark, str(tmp_path))
    kept = ranked.where("url = '/kept'").collect()
    assert [r.window_end for r in kept] == [dt.datetime(2025, 6, 9, 11, 59, 5)]
