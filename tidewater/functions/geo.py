"""Geodesy and polygon predicates as Spark column expressions.

Coordinates are handled in integer units of 1e-7 degree ("e7"), the unit residence points are
stored in. Polygon vertices given in degrees are rounded to that unit, which is exact for vertices
with up to seven decimals. Geometric tests subtract a local origin before multiplying, so the cross
products of nearby coordinates are exact in double precision, and "touching counts" holds exactly.

A polygon is an ``array<struct<lon: double, lat: double>>`` ring, closed implicitly (a repeated
first vertex at the end is harmless). It is valid when it is not NULL, has no NULL coordinate and
has at least three distinct vertices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used by the distance function, in metres.
EARTH_RADIUS_M = 6371393.0

E7 = 10_000_000
# Rectangle half-sizes per unit of radius, in e7 units: 0.00001 degree of longitude and
# 0.000009 degree of latitude.
LON_PER_RADIUS_E7 = 100
LAT_PER_RADIUS_E7 = 90


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres (haversine, argument of asin capped at 1)."""
    rlat1 = F.radians(lat1)
    rlat2 = F.radians(lat2)
    dlat = rlat2 - rlat1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def distance_whole_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Haversine distance rounded half up to whole metres."""
    return F.round(haversine_m(lon1, lat1, lon2, lat2), 0)


def to_e7(degrees: Column) -> Column:
    return F.round(degrees * F.lit(E7)).cast("long")


def ring_e7(vertices: Column) -> Column:
    """The polygon ring as ``array<struct<x: long, y: long>>`` in e7 units."""
    return F.transform(vertices, lambda v: F.struct(to_e7(v["lon"]).alias("x"), to_e7(v["lat"]).alias("y")))


def polygon_is_valid(vertices: Column) -> Column:
    has_null = F.exists(vertices, lambda v: v.isNull() | v["lon"].isNull() | v["lat"].isNull())
    return vertices.isNotNull() & ~has_null & (F.size(F.array_distinct(vertices)) >= 3)


def edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring, closing back to the first vertex."""
    shifted = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.arrays_zip(ring.alias("a"), shifted.alias("b"))


def rect_meets_polygon(ring: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """True when the closed rectangle ``[x0, x1] x [y0, y1]`` and the closed polygon share a point.

    All coordinates are e7 units. The rectangle meets the polygon when some edge meets the
    rectangle (bounding boxes overlap and the rectangle's corners are not all strictly on one side of
    the edge's line) or, failing that, when the rectangle lies inside the polygon, decided by an
    even-odd ray cast from its lower-left corner.
    """
    ox, oy = x0, y0
    w = (x1 - x0).cast("double")
    h = (y1 - y0).cast("double")
    corners = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (1.0, 1.0)]

    def rel(p):
        return (p["x"] - ox).cast("double"), (p["y"] - oy).cast("double")

    def edge_meets(e):
        ax, ay = rel(e["a"])
        bx, by = rel(e["b"])
        overlap = (F.greatest(ax, bx) >= 0) & (F.least(ax, bx) <= w) & (F.greatest(ay, by) >= 0) & (F.least(ay, by) <= h)
        sides = [(bx - ax) * (cy * h - ay) - (by - ay) * (cx * w - ax) for cx, cy in corners]
        all_pos = sides[0] > 0
        all_neg = sides[0] < 0
        for s in sides[1:]:
            all_pos = all_pos & (s > 0)
            all_neg = all_neg & (s < 0)
        return overlap & ~all_pos & ~all_neg

    def crosses_ray(acc, e):
        # Edge crosses the horizontal ray going right from the origin corner (half-open rule).
        ax, ay = rel(e["a"])
        bx, by = rel(e["b"])
        straddles = (ay > 0) != (by > 0)
        num = (bx - ax) * (-ay) - (-ax) * (by - ay)
        right = F.when(by - ay > 0, num > 0).otherwise(num < 0)
        return acc + F.when(straddles & right, F.lit(1)).otherwise(F.lit(0))

    es = edges(ring)
    inside = F.aggregate(es, F.lit(0), crosses_ray) % 2 == 1
    return F.exists(es, edge_meets) | inside


def ring_bounds(ring: Column) -> tuple[Column, Column, Column, Column]:
    xs = F.transform(ring, lambda p: p["x"])
    ys = F.transform(ring, lambda p: p["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)
