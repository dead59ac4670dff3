"""Functions callable from SQL steps.

* SQL-bodied functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``) are inlined into the plan,
  so they run inside whole-stage code generation like built-ins; the library's own SQL functions are
  of this kind.
* User aggregate hooks are grouped-aggregate pandas UDFs (Arrow batches, partial-free: Spark
  gathers each group, so use them for bounded groups only).
* Table functions (one row in, any number of rows out) are Python UDTFs used with ``LATERAL``; for
  plain splitting prefer ``explode`` on a built-in expression.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

# The distance formula of tidewater.functions.geo.haversine_m, for SQL steps.
POINT_DISTANCE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION point_distance(lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE)
RETURNS DOUBLE
RETURN round(2 * 6371393.0 * asin(least(1.0, sqrt(
  pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
  + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2)))), 0)
"""

DAY_KEY_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION day_key(d DATE) RETURNS STRING RETURN date_format(d, 'yyMMdd')
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``point_distance`` (whole metres) and ``day_key`` (``yyMMdd``) for SQL steps."""
    spark.sql(POINT_DISTANCE_SQL)
    spark.sql(DAY_KEY_SQL)


@F.pandas_udf(T.DoubleType())
def spread(values: pd.Series) -> float:
    """Grouped-aggregate hook example: range of the values (max - min) of a group."""
    return float(values.max() - values.min()) if len(values) else float("nan")


def register_aggregate_hooks(spark: SparkSession) -> None:
    spark.udf.register("spread", spread)


@udtf(returnType=T.StructType([T.StructField("word", T.StringType())]))
class SpaceWords:
    """Table function: one row per space-separated word of a text (empty pieces skipped)."""

    def eval(self, text: str | None):
        if text is None:
            return
        for word in text.split(" "):
            if word:
                yield (word,)


def register_table_functions(spark: SparkSession) -> None:
    spark.udtf.register("space_words", SpaceWords)
