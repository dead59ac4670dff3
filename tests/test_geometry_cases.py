"""Hand-built geometry cases: concave rings, exact touching, negative coordinates, invalid rings."""

from fractions import Fraction as Q

import pytest

from tidewater.operators.spatial import polygon_grid_cells, prepare_polygons, rectangles_meeting_polygons

from .geo_brute import rect_meets, valid_ring

POLY_SCHEMA = "area_id long, vertices array<struct<lon:double,lat:double>>"
# Rings in degrees: an L-shape (concave), a triangle across longitude 0 and latitude 0, a ring that
# repeats its first vertex, and three invalid rings.
RINGS = {
    1: [(0.0, 0.0), (0.004, 0.0), (0.004, 0.001), (0.001, 0.001), (0.001, 0.004), (0.0, 0.004)],
    2: [(-0.002, -0.002), (0.002, -0.002), (0.0, 0.002)],
    3: [(0.01, 0.01), (0.012, 0.01), (0.012, 0.012), (0.01, 0.012), (0.01, 0.01)],
    4: [(0.0, 0.0), (0.001, 0.001)],
    5: [(0.0, 0.0), (0.001, 0.0), (0.0, 0.0), (0.001, 0.0)],
}
# Rectangles in 1e-7 degree units: (x0, y0, x1, y1).
RECTS = [
    (20000, 20000, 30000, 30000),      # inside the L's notch: no contact
    (10000, 10000, 20000, 20000),      # corner touches the L's inner corner exactly
    (40000, 0, 50000, 5000),           # left edge lies on the L's right edge: touching
    (40001, 0, 50000, 5000),           # one unit to the right: no contact
    (-5000, -5000, 5000, 5000),        # around the origin: meets the L and the triangle
    (-30000, 25000, -25000, 30000),    # left of the triangle's apex: no contact
    (100500, 100500, 101000, 101000),  # inside ring 3
    (120000, 115000, 125000, 116000),  # touches ring 3's right edge from outside
]


@pytest.fixture()
def polygons(spark):
    rows = [(k, [{"lon": x, "lat": y} for x, y in ring]) for k, ring in RINGS.items()]
    rows.append((6, None))
    rows.append((7, [{"lon": 0.0, "lat": None}, {"lon": 1.0, "lat": 1.0}, {"lon": 2.0, "lat": 0.0}]))
    return spark.createDataFrame(rows, POLY_SCHEMA)


def brute_ring(ring):
    return valid_ring([{"lon": x, "lat": y} for x, y in ring])


def test_rectangles_against_brute_force(spark, polygons):
    rects = spark.createDataFrame([(i, *r) for i, r in enumerate(RECTS)], "rid int, rx0 long, ry0 long, rx1 long, ry1 long")
    got = {(r.rid, r.area_id) for r in rectangles_meeting_polygons(rects, prepare_polygons(polygons, "area_id"), "area_id").collect()}
    want = set()
    for rid, (x0, y0, x1, y1) in enumerate(RECTS):
        for k, ring in RINGS.items():
            exact = brute_ring(ring)
            if exact is not None and rect_meets(Q(x0, 10**7), Q(y0, 10**7), Q(x1, 10**7), Q(y1, 10**7), exact):
                want.add((rid, k))
    assert got == want
    assert (0, 1) not in got and (1, 1) in got and (2, 1) in got and (3, 1) not in got
    assert {(4, 1), (4, 2), (6, 3), (7, 3)} <= got


def test_grid_cover_against_brute_force(spark, polygons):
    w, h = 1000, 900  # cell size 10 (1e-7 degree units)
    cells = polygon_grid_cells(prepare_polygons(polygons, "area_id"), "area_id", w, h)
    got = {(r.area_id, r.i, r.j) for r in cells.collect()}
    want = set()
    for k, ring in RINGS.items():
        exact = brute_ring(ring)
        if exact is None:
            continue
        xs = [p[0] * 10**7 for p in exact]
        ys = [p[1] * 10**7 for p in exact]
        for i in range(int(min(xs) // w) - 2, int(max(xs) // w) + 2):
            for j in range(int(min(ys) // h) - 2, int(max(ys) // h) + 2):
                if rect_meets(Q(i * w, 10**7), Q(j * h, 10**7), Q((i + 1) * w, 10**7), Q((j + 1) * h, 10**7), exact):
                    want.add((k, i, j))
    assert got == want
    assert {a for a, _, _ in got} == {1, 2, 3}
    assert any(i < 0 for a, i, _ in got if a == 2)
