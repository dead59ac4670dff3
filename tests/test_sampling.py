import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators.sampling import sample_with_replacement
from tidewater.plans import behavior

from .oracle import assert_same, duck


def test_a_sample_does_not_depend_on_partitions(spark):
    df = spark.range(3000).select((F.col("id") % 1000).alias("k"), F.when(F.col("id") % 7 > 0, "x").alias("v"))
    first, second = (sorted(map(str, sample_with_replacement(df.repartition(n), 0.5, seed=3).collect())) for n in (1, 7))
    assert first == second and 1300 < len(first) < 1700
    assert len(set(first)) < len(first)
    assert first != sorted(map(str, sample_with_replacement(df, 0.5, seed=4).collect()))
    assert sample_with_replacement(df.limit(0), 2.0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchase_rates_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(behavior.purchase_rate_range(spark, d).drop("low", "high"), duck(d), behavior.PURCHASE_RATE_SQL)


def test_range_equals_that_of_drawing_users_one_by_one(spark):
    rng = np.random.default_rng(1)
    views, buys = rng.integers(0, 30, 300), rng.binomial(3, 0.1, 300)
    rows = [(u, b, 86400 * 3 + u) for u in range(300) for b, n in (("pv", views[u]), ("buy", buys[u])) for _ in range(n)]
    found = behavior.purchase_rates(spark.createDataFrame(rows, "user_id long, behavior string, ts long")).first()
    picked = rng.integers(0, 300, (20_000, 300))
    low, high = np.quantile(buys[picked].sum(1) / views[picked].sum(1), [0.025, 0.975])
    assert abs(found.low - low) < 0.1 * (high - low) and abs(found.high - high) < 0.1 * (high - low)
