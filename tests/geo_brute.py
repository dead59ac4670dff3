"""Exact brute-force geometry with fractions, used to check the Spark spatial operators.

It follows the plain definition rather than the operators' method: closed rectangle and closed
polygon meet when a vertex of one lies in the other or two edges intersect.
"""

from __future__ import annotations

from fractions import Fraction as Q


def on_segment(p, a, b):
    cross = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    return cross == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def orient(a, b, c):
    v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (v > 0) - (v < 0)


def segments_meet(p1, p2, q1, q2):
    o1, o2, o3, o4 = orient(p1, p2, q1), orient(p1, p2, q2), orient(q1, q2, p1), orient(q1, q2, p2)
    if o1 != o2 and o3 != o4:
        return True
    return on_segment(q1, p1, p2) or on_segment(q2, p1, p2) or on_segment(p1, q1, q2) or on_segment(p2, q1, q2)


def point_in_polygon(p, poly):
    n = len(poly)
    for i in range(n):
        if on_segment(p, poly[i], poly[(i + 1) % n]):
            return True
    inside = False
    for i in range(n):
        a, b = poly[i], poly[(i + 1) % n]
        if (a[1] > p[1]) != (b[1] > p[1]):
            x = a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
            if p[0] < x:
                inside = not inside
    return inside


def rect_meets(x0, y0, x1, y1, poly):
    rect = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    if any(x0 <= v[0] <= x1 and y0 <= v[1] <= y1 for v in poly):
        return True
    if any(point_in_polygon(c, poly) for c in rect):
        return True
    n = len(poly)
    for i in range(n):
        for j in range(4):
            if segments_meet(poly[i], poly[(i + 1) % n], rect[j], rect[(j + 1) % 4]):
                return True
    return False


def valid_ring(vertices):
    if vertices is None or any(v is None or v["lon"] is None or v["lat"] is None for v in vertices):
        return None
    ring = [(Q(repr(v["lon"])), Q(repr(v["lat"]))) for v in vertices]
    if len(set(ring)) < 3:
        return None
    return ring
