"""Intended behaviour where a straightforward port would differ."""

from pyspark.sql import functions as F

from tidewater.plans import pipeline, weblog
from tidewater.session import job_folder
from tidewater.sinks.files import delimited_export


def test_hot_pages_rank_each_url_once_per_window_descending(spark, sf001):
    ranked = weblog.hot_pages_batch(spark, sf001)
    assert ranked.groupBy("window_end", "url").count().where("count > 1").count() == 0
    rows = ranked.where(F.col("rank") <= 2).orderBy("window_end", "rank").collect()
    pairs = {}
    for r in rows:
        pairs.setdefault(r.window_end, []).append(r.views)
    assert all(v == sorted(v, reverse=True) for v in pairs.values())


def test_export_honours_mode_and_prints_null(spark):
    out = f"{job_folder(spark, 'export-test')}/out"
    df = spark.createDataFrame([(1, None), (2, "b")], "k int, v string")
    delimited_export(df, out, sep="\t")
    delimited_export(df.where("k = 2"), out, sep="\t", mode="overwrite")
    assert [r.value for r in spark.read.text(out).collect()] == ["2\tb"]
    delimited_export(df.where("k = 1"), out, sep="\t", mode="append")
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["1\tnull", "2\tb"]


def test_pipeline_caches_raw_and_derived_views(spark):
    seen = {}

    def record(df):
        seen["raw"] = spark.catalog.isCached("src")
        seen["derived"] = spark.catalog.isCached("src_derived")
        seen["rows"] = df.count()

    spec = pipeline.Pipeline(
        sources=[pipeline.Source("src", lambda s: s.range(10), "SELECT id FROM src WHERE id < :n", cache=True)],
        steps=[pipeline.Step("small", "SELECT * FROM src_derived")],
        outputs=[pipeline.Output("small", record)],
        params={"n": 4},
    )
    pipeline.run_pipeline(spark, spec)
    assert seen == {"raw": True, "derived": True, "rows": 4}
    assert not spark.catalog.isCached("src")
