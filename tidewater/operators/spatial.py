"""Spatial join and grid cover over polygon rings, as equi-joins on grid cells.

Points (widened to rectangles) and polygons are matched without comparing every pair: both sides
are keyed by cells of a multi-level grid and equi-joined on ``(level, cell_x, cell_y)``. Each
polygon is filed at the finest level where its bounding box spans at most two cells per axis, so a
polygon yields at most four keys whatever its size; each rectangle yields its cells at every level
in use. A pair found in several cells is kept only in the cell holding the lower-left corner of the
overlap of their bounding boxes, so no deduplication shuffle is needed. The exact test of
``tidewater.functions.geo.rect_meets_polygon`` then runs on candidate pairs only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import polygon_is_valid, rect_meets_polygon, ring_bounds, ring_e7
from tidewater.operators.windows import shuffle_partitions

# Cell sizes of the grid levels, in e7 units (0.01, 0.1, 1, 10 and 100 degrees).
GRID_LEVELS_E7 = (100_000, 1_000_000, 10_000_000, 100_000_000, 1_000_000_000)


def _cell(v: Column, size: Column) -> Column:
    return F.floor(v / size).cast("long")


def prepare_polygons(areas: DataFrame, id_col: str, vertices_col: str = "vertices") -> DataFrame:
    """Valid polygons as e7 rings with bounding boxes; invalid rings are dropped."""
    ring = ring_e7(F.col(vertices_col))
    valid = areas.where(polygon_is_valid(F.col(vertices_col))).select(F.col(id_col), ring.alias("ring"))
    minx, miny, maxx, maxy = ring_bounds(F.col("ring"))
    return valid.select(id_col, "ring", minx.alias("minx"), miny.alias("miny"), maxx.alias("maxx"), maxy.alias("maxy"))


def _polygon_level(minx: Column, miny: Column, maxx: Column, maxy: Column) -> Column:
    level = F.lit(len(GRID_LEVELS_E7) - 1)
    for i in reversed(range(len(GRID_LEVELS_E7))):
        size = F.lit(GRID_LEVELS_E7[i])
        fits = (_cell(maxx, size) - _cell(minx, size) <= 1) & (_cell(maxy, size) - _cell(miny, size) <= 1)
        level = F.when(fits, F.lit(i)).otherwise(level)
    return level


def _level_size(level: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in GRID_LEVELS_E7]), level + 1)


def _cells(minx: Column, miny: Column, maxx: Column, maxy: Column, size: Column) -> Column:
    """All (cx, cy) cells a box touches at one grid size."""
    xs = F.sequence(_cell(minx, size), _cell(maxx, size))
    ys = F.sequence(_cell(miny, size), _cell(maxy, size))
    return F.flatten(F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def rectangles_meeting_polygons(
    rects: DataFrame,
    polygons: DataFrame,
    polygon_id: str,
) -> DataFrame:
    """Pairs of rectangle rows and polygons that share a point.

    ``rects`` needs e7 columns ``rx0, ry0, rx1, ry1``; ``polygons`` comes from ``prepare_polygons``.
    Returns the rectangle columns plus ``polygon_id``.
    """
    level = _polygon_level(F.col("minx"), F.col("miny"), F.col("maxx"), F.col("maxy"))
    pkeyed = polygons.withColumn("level", level).withColumn(
        "cell", F.explode(_cells(F.col("minx"), F.col("miny"), F.col("maxx"), F.col("maxy"), _level_size(F.col("level"))))
    )
    # Levels in use: a handful of small integers from the polygon table.
    levels = sorted(r[0] for r in pkeyed.select("level").distinct().collect())
    if not levels:
        return rects.withColumn(polygon_id, F.lit(None).cast("long")).limit(0)

    def tag(lv: int):
        return lambda c: F.struct(F.lit(lv).alias("level"), c["cx"].alias("cx"), c["cy"].alias("cy"))

    rcells = F.flatten(
        F.array(
            *[
                F.transform(_cells(F.col("rx0"), F.col("ry0"), F.col("rx1"), F.col("ry1"), F.lit(GRID_LEVELS_E7[lv])), tag(lv))
                for lv in levels
            ]
        )
    )
    rkeyed = rects.withColumn("_k", F.explode(rcells)).select(
        "*", F.col("_k.level").alias("level"), F.col("_k.cx").alias("cx"), F.col("_k.cy").alias("cy")
    ).drop("_k")
    pk = pkeyed.select(
        polygon_id, "ring", "minx", "miny", "maxx", "maxy", "level",
        F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy"),
    )
    cand = rkeyed.join(pk, ["level", "cx", "cy"])
    size = _level_size(F.col("level"))
    ox = F.greatest(F.col("rx0"), F.col("minx"))
    oy = F.greatest(F.col("ry0"), F.col("miny"))
    boxes_meet = (
        (F.col("rx0") <= F.col("maxx")) & (F.col("minx") <= F.col("rx1"))
        & (F.col("ry0") <= F.col("maxy")) & (F.col("miny") <= F.col("ry1"))
    )
    home_cell = (_cell(ox, size) == F.col("cx")) & (_cell(oy, size) == F.col("cy"))
    hit = cand.where(boxes_meet & home_cell).where(
        rect_meets_polygon(F.col("ring"), F.col("rx0"), F.col("ry0"), F.col("rx1"), F.col("ry1"))
    )
    return hit.drop("level", "cx", "cy", "ring", "minx", "miny", "maxx", "maxy")


def polygon_grid_cells(polygons: DataFrame, polygon_id: str, width_e7: float, height_e7: float) -> DataFrame:
    """Grid cells ``[i w, (i+1) w] x [j h, (j+1) h]`` (edges included) meeting each polygon.

    Candidates are the cells of the polygon's bounding box, widened by one cell where the box
    edge lies exactly on a grid line (a cell that only touches still counts). Returns
    ``polygon_id, i, j``.
    """
    w = F.lit(float(width_e7))
    h = F.lit(float(height_e7))
    i_lo = F.ceil(F.col("minx") / w) - 1
    i_hi = F.floor(F.col("maxx") / w)
    j_lo = F.ceil(F.col("miny") / h) - 1
    j_hi = F.floor(F.col("maxy") / h)
    per_poly = polygons.select(polygon_id, "ring", i_lo.alias("i_lo"), i_hi.alias("i_hi"), j_lo.alias("j_lo"), j_hi.alias("j_hi"))
    # Columns of cells first, spread over the cluster, then the cells of each column: a very large
    # polygon's cells are generated and tested by many tasks, not by the one holding the polygon.
    columns = per_poly.select(polygon_id, "ring", "j_lo", "j_hi", F.explode(F.sequence("i_lo", "i_hi")).alias("i"))
    columns = columns.repartition(shuffle_partitions(columns))
    cells = columns.select(polygon_id, "ring", "i", F.explode(F.sequence("j_lo", "j_hi")).alias("j"))
    x0 = F.col("i") * w
    y0 = F.col("j") * h
    hit = cells.where(rect_meets_polygon(F.col("ring"), x0, y0, x0 + w, y0 + h))
    return hit.select(polygon_id, "i", "j")
