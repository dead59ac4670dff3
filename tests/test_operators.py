"""Small cases of the relational operators and collection functions, with hand-worked results."""

from pyspark.sql import functions as F

from tidewater.functions import collections as C
from tidewater.operators import relational as R


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cogroup_missing_side_is_empty(spark):
    a = spark.createDataFrame([("a", 4), ("b", 8)], "key string, value int")
    b = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("c", 9)], "key string, value int")
    got = {r.key: (list(r.left), list(r.right)) for r in R.cogroup("key", {"left": a, "right": b}).collect()}
    assert got == {"a": ([4], [1]), "b": ([8], [2]), "c": ([], [3, 9])}


def test_subtract_keeps_other_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(2,), (None,)], "v int")
    assert rows(R.subtract_all(a, b)) == [(1,), (1,)]


def test_zip_rows_pairs_by_position(spark):
    a = spark.createDataFrame([(i,) for i in [1, 2, 3, 4]], "v int")
    b = spark.createDataFrame([(i,) for i in [3, 4, 5, 6]], "v int")
    assert rows(R.zip_rows(a, b, ["v"], ["v"])) == [(1, 3), (2, 4), (3, 5), (4, 6)]


def test_zip_rows_rejects_unequal_sizes(spark):
    import pytest

    a = spark.createDataFrame([(1,)], "v int")
    with pytest.raises(ValueError):
        R.zip_rows(a, a.union(a), ["v"], ["v"])


def test_keyed_aggregates(spark):
    df = spark.createDataFrame([("a", 1, 0), ("a", 2, 1), ("b", 3, 0), ("b", 4, 1)], "k string, v int, bucket int")
    assert rows(R.two_level_aggregate(df, "k", "bucket", "v")) == [("a", 3), ("b", 7)]
    one_bucket = df.withColumn("bucket", F.lit(0))
    assert rows(R.two_level_aggregate(one_bucket, "k", "bucket", "v")) == [("a", 2), ("b", 4)]
    assert rows(R.mean_by_key(df, "k", "v")) == [("a", 1.5), ("b", 3.5)]
    assert rows(R.product_by_key(df, "k", "v")) == [("a", 2.0), ("b", 12.0)]
    assert rows(R.concat_by_key(df, "k", "v", "bucket")) == [("a", "12"), ("b", "34")]
    assert rows(R.running_total(df, "k", ["bucket"], "v")) == [("a", 1, 0, 1), ("a", 2, 1, 3), ("b", 3, 0, 3), ("b", 4, 1, 7)]


def test_running_total_parity_example(spark):
    df = spark.createDataFrame([(i, v, v % 2) for i, v in enumerate([1, 34, 4, 657, 23])], "seq int, v int, parity int")
    got = [(r.parity, r.running) for r in R.running_total(df, "parity", ["seq"], "v").orderBy("seq").collect()]
    assert got == [(1, 1), (0, 34), (0, 38), (1, 658), (1, 681)]


def test_running_total_with_hot_key_slices(spark):
    from tidewater.operators.scan import running_aggregate

    df = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.col("id").alias("t"), F.lit(1).alias("one"))
    sliced = running_aggregate(df, ["k"], ["t"], {"n": ("sum", F.col("one"))}, rows_per_slice=100, slices=16)
    thinned = running_aggregate(df, ["k"], ["t"], {"n": ("sum", F.col("one"))}, rows_per_slice=1000, slices=64)
    plain = running_aggregate(df, ["k"], ["t"], {"n": ("sum", F.col("one"))})
    assert rows(sliced) == rows(plain) == rows(thinned)
    assert sliced.agg(F.max("n")).first()[0] == df.where("k = 0").count()


def minus(x, y):
    return x - y


def test_collections(spark):
    df = spark.createDataFrame([([3, 4, 5, 8, 10], [3, 7, 2, 45, 4, 8, 19], [1, 1, 2, 3], [1, 2, 2])],
                               "a array<int>, w array<int>, m array<int>, n array<int>")
    r = df.select(
        C.fold_left(F.col("a"), F.lit(0), minus).alias("fl"),
        C.reduce_right(F.col("a"), minus).alias("rr"),
        C.fold_right(F.col("a"), F.lit(11), minus).alias("fr"),
        C.sliding(F.col("w"), 4, 2).alias("sl"),
        C.multiset_intersect(F.col("m"), F.col("n")).alias("mi"),
        C.multiset_diff(F.col("m"), F.col("n")).alias("md"),
        C.remove_first(F.col("m"), F.lit(1)).alias("rf"),
        C.tail(F.col("a")).alias("tl"),
        C.take_right(F.col("a"), 2).alias("tr"),
    ).first()
    assert r.fl == -30 and r.rr == 6 and r.fr == -5
    assert r.sl == [[3, 7, 2, 45], [2, 45, 4, 8], [4, 8, 19]]
    assert r.mi == [1, 2] and r.md == [1, 3] and r.rf == [1, 2, 3]
    assert r.tl == [4, 5, 8, 10] and r.tr == [8, 10]


def test_map_merges(spark):
    df = spark.sql("SELECT map('a', 1, 'b', 3, 'c', 6) AS x, map('a', 6, 'b', 2, 'c', 9, 'd', 3) AS y")
    r = df.select(C.map_merge_add(F.col("x"), F.col("y")).alias("add"), C.map_merge_right_wins(F.col("x"), F.col("y")).alias("rw")).first()
    assert r.add == {"a": 7, "b": 5, "c": 15, "d": 3}
    assert r.rw == {"a": 6, "b": 2, "c": 9, "d": 3}


def test_cluster_conf_scales_with_input():
    from tidewater.session import cluster_conf

    small = cluster_conf(10 * 1024**2, 8)
    big = cluster_conf(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_flat_map_takes_lists_and_scalars(spark):
    from tidewater.operators.relational import flat_map

    df = spark.createDataFrame([(1, [2, 3])], "a int, b array<int>")
    assert [r.value for r in flat_map(df, df["a"]).collect()] == [1]
    assert [r.value for r in flat_map(df, df["b"]).collect()] == [2, 3]
