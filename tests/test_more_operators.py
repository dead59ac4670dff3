from pyspark.sql import functions as F

from tidewater.functions.json import from_json_record, to_json_record
from tidewater.operators.relational import co_locate, map_batches


def test_map_batches(spark):
    import pyarrow as pa
    import pyarrow.compute as pc

    df = spark.range(0, 1000, numPartitions=4)

    def double(batch):
        return pa.RecordBatch.from_arrays([pc.multiply(batch.column(0), 2)], names=["id"])

    assert map_batches(df, double, "id long").agg(F.sum("id")).first()[0] == 2 * sum(range(1000))


def test_co_locate_keeps_rows(spark):
    df = spark.range(0, 100).withColumn("k", F.col("id") % 7)
    assert co_locate(df, "k", 5).rdd.getNumPartitions() == 5
    assert co_locate(df, "k", 5).count() == 100


def test_json_round_trip(spark):
    df = spark.createDataFrame([("s1", 10, 36.5)], "id string, ts long, temperature double")
    text = df.select(to_json_record("id", "ts", "temperature").alias("j"))
    back = text.select(from_json_record(F.col("j"), df.schema).alias("r")).select("r.*")
    assert [tuple(r) for r in back.collect()] == [("s1", 10, 36.5)]
