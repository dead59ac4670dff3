import math

import pytest
from pyspark.sql import functions as F


def test_distance_examples(spark):
    from tidewater.functions.geo import distance_whole_m

    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 180.0, 0.0), (114.0, 22.5, 114.004, 22.5), (114.0, 22.5, 114.005, 22.5),
         (0.0, 0.0, 0.0, 0.004494)],
        "a double, b double, c double, d double",
    )
    got = [row[0] for row in df.select(distance_whole_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[:2] == [111202.0, 20016321.0]
    assert got[2] == 411.0 and got[3] == 514.0 and got[4] == 500.0


def test_grid_cover_example(spark):
    from tidewater.operators.spatial import polygon_grid_cells, prepare_polygons

    verts = [(0.0001, 0.0001), (0.0015, 0.0001), (0.0015, 0.0005), (0.0001, 0.0005)]
    areas = spark.createDataFrame(
        [(1, [{"lon": x, "lat": y} for x, y in verts])], "area_id long, vertices array<struct<lon:double,lat:double>>"
    )
    cells = polygon_grid_cells(prepare_polygons(areas, "area_id"), "area_id", 10000, 9000).collect()
    assert sorted((c.i, c.j) for c in cells) == [(0, 0), (1, 0)]
