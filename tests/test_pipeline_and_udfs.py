import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import udfs
from tidewater.functions.numbers import band, money_total, safe_div
from tidewater.functions.text import app_log_time
from tidewater.plans import chat, pipeline
from tidewater.session import job_folder
from tidewater.sync.targets import DatabaseTables

from .oracle import assert_same, duck, rows_of_spark


def test_pipeline_without_outputs_reads_nothing(spark):
    calls = []
    spec = pipeline.Pipeline([pipeline.Source("x", lambda s: calls.append(1) or s.range(1))], [], [])
    assert pipeline.run_pipeline(spark, spec) == {} and calls == []


def test_sql_distance_function_matches_column_function(spark):
    udfs.register_sql_functions(spark)
    got = spark.sql("SELECT point_distance(0, 0, 0, 1) AS a, point_distance(0, 0, 180, 0) AS b, day_key(DATE '2021-03-01') AS k").first()
    assert (got.a, got.b, got.k) == (111202.0, 20016321.0, "210301")


def test_table_function_gives_word_count(spark, sf001):
    udfs.register_table_functions(spark)
    chat.load_chat(spark, sf001).createOrReplaceTempView("msgs")
    df = spark.sql("SELECT word, count(*) AS count FROM msgs, LATERAL space_words(text) GROUP BY word")
    assert_same(df, duck(sf001), chat.WORD_COUNT_SQL)


def test_aggregate_hook(spark):
    udfs.register_aggregate_hooks(spark)
    spark.createDataFrame([("a", 1.0), ("a", 4.0), ("b", 2.0)], "k string, v double").createOrReplaceTempView("kv")
    got = dict(spark.sql("SELECT k, spread(v) AS s FROM kv GROUP BY k").collect())
    assert got == {"a": 3.0, "b": 0.0}


def test_number_and_text_helpers(spark):
    from decimal import Decimal

    df = spark.createDataFrame(
        [(7, 2, 5, Decimal("19.90"), 3, "21/03/01 10:00:01 INFO Executor: done")],
        "a int, b int, v int, price decimal(18,2), n int, line string",
    )
    r = df.select(
        safe_div(F.col("a"), F.col("b")).alias("d"),
        safe_div(F.col("a"), F.lit(0)).alias("z"),
        band(F.col("v"), [0, 10], ["negative", "small", "large"]).alias("band"),
        money_total(F.col("price"), F.col("n")).alias("m"),
        app_log_time(F.col("line")).alias("t"),
    ).first()
    assert (r.d, r.z, r.band, r.m, r.t) == (3, None, "small", Decimal("59.70"), "21/03/01-10:00:01")


def test_weighted_top_words(spark):
    # Weighted lines made up for the test.
    lines = spark.createDataFrame(
        [("hello scala hello", 3), ("hello from scala", 2), ("from spark", 1), ("hello", 1)], "line string, w int"
    )
    got = [tuple(r) for r in chat.weighted_top_words(lines, "line", "w").collect()]
    assert got == [("hello", 9), ("scala", 5), ("from", 3)]


def test_dated_location_fills_run_values():
    assert pipeline.dated_location("/data/{provider}/loc_dd_{date}", "250608") == "/data/yd/loc_dd_250608"
    assert pipeline.dated_location("t_{date}", provider="x").startswith("t_")
