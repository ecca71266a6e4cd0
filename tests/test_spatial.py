"""Grid-keyed spatial joins against brute force on small made-up layers."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pandas as pd

from heliotile.functions import geometry as G
from heliotile.operators import spatial as S

# a concave L-shaped district, a square with a square hole, and a far-away triangle
LAYER = [
    (0, [[[(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4)]]]),
    (1, [[[(6, 0), (10, 0), (10, 4), (6, 4), (6, 0)], [(7, 1), (7, 3), (9, 3), (9, 1), (7, 1)]]]),
    (2, [[[(20, 20), (22, 20), (21, 23)]], [[(30, 30), (31, 30), (31, 31)]]]),
]


def _layer_df(spark):
    rows = [(fid, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in geom]) for fid, geom in LAYER]
    return spark.createDataFrame(rows, "fid int, geom array<array<array<struct<x:double,y:double>>>>")


def _inside(px, py, rings):
    c = False
    for ring in rings:
        n = len(ring)
        for k in range(n):
            x1, y1 = ring[k]
            x2, y2 = ring[(k + 1) % n]
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                c = not c
    return c


def _seg_dist(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    ll = dx * dx + dy * dy
    t = 0.0 if ll == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / ll))
    return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def _brute(px, py):
    held = [fid for fid, geom in LAYER if any(_inside(px, py, part) for part in geom)]
    dists = []
    for fid, geom in LAYER:
        d = min(
            _seg_dist(px, py, *ring[k], *ring[(k + 1) % len(ring)])
            for part in geom for ring in part for k in range(len(ring))
        )
        dists.append((d, fid))
    return (min(held) if held else None), min(dists)


def test_contain_and_nearest_match_brute_force(spark):
    rnd = random.Random(7)
    pts = [(k, rnd.uniform(-3, 35), rnd.uniform(-3, 35)) for k in range(300)]
    pts += [(1000, 0.5, 0.5), (1001, 8.0, 2.0), (1002, 2.0, 2.0), (1003, 0.0, 2.0)]  # inside, in hole, in the notch, on edge
    df = spark.createDataFrame(pts, "id int, x double, y double")
    edges = S.layer_edges(_layer_df(spark), "fid")
    inside = {r["id"]: r["fid"] for r in S.points_in_polygons(df, ["id"], "x", "y", edges, "fid").collect()}
    near = {r["id"]: (r["distance"], r["fid"]) for r in S.nearest_features(df, ["id"], "x", "y", edges, "fid").collect()}
    for k, x, y in pts:
        held, (d, fid) = _brute(x, y)
        if k == 1003:
            assert k not in inside  # boundary points are not held
            continue
        assert inside.get(k) == held, (k, x, y)
        assert abs(near[k][0] - d) < 1e-9 and near[k][1] == fid, (k, near[k], d, fid)
    assert inside[1000] == 0 and 1001 not in inside and 1002 not in inside


def test_radius_pairs_match_brute_force(spark):
    rnd = random.Random(3)
    left = [(f"t{k}", 48.1 + rnd.uniform(-0.01, 0.01), 11.5 + rnd.uniform(-0.01, 0.01)) for k in range(80)]
    right = [(k, 48.1 + rnd.uniform(-0.01, 0.01), 11.5 + rnd.uniform(-0.01, 0.01)) for k in range(120)]
    l_df = spark.createDataFrame(left, "tile string, lat double, lon double")
    r_df = spark.createDataFrame(right, "sid int, lat double, lon double")
    got = {(r["tile"], r["sid"]) for r in S.radius_pairs(l_df, ["tile"], "lat", "lon", r_df, ["sid"], "lat", "lon", 164.5).collect()}

    def hav(a1, o1, a2, o2):
        p1, p2 = math.radians(a1), math.radians(a2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2
        return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))

    want = {(t, s) for t, a, o in left for s, b, p in right if hav(a, o, b, p) <= 164.5}
    assert got == want and want


def test_box_pairs_match_brute_force_with_huge_boxes(spark):
    rnd = random.Random(5)

    def box(k, big=False):
        x, y = rnd.uniform(0, 500), rnd.uniform(0, 500)
        w, h = (rnd.uniform(1000, 5e6), rnd.uniform(1000, 5e6)) if big else (rnd.uniform(0, 30), rnd.uniform(0, 30))
        return (k, x, x + w, y, y + h)

    a = [box(k, big=(k % 40 == 0)) for k in range(200)]
    b = [box(k) for k in range(200)] + [(999, 10.0, 10.0, 10.0, 10.0)]  # a point box
    sch = "id int, xmin double, xmax double, ymin double, ymax double"
    got = [(r["a"], r["b"]) for r in S.box_pairs(
        spark.createDataFrame(a, sch).withColumnRenamed("id", "a"), ["a"],
        spark.createDataFrame(b, sch).withColumnRenamed("id", "b"), ["b"], 20.0,
    ).collect()]
    want = {(i, j) for i, ax0, ax1, ay0, ay1 in a for j, bx0, bx1, by0, by1 in b
            if max(ax0, bx0) <= min(ax1, bx1) and max(ay0, by0) <= min(ay1, by1)}
    assert len(got) == len(set(got))
    assert set(got) == want


def _poly_area_grid(ring_a, rings_b, n=800):
    """Monte-Carlo-free check: area of A n B by point sampling on a fine grid."""
    xs = [p[0] for p in ring_a]
    ys = [p[1] for p in ring_a]
    x0, x1, y0, y1 = min(xs), max(xs), min(ys), max(ys)
    gx = np.linspace(x0, x1, n, endpoint=False) + (x1 - x0) / (2 * n)
    gy = np.linspace(y0, y1, n, endpoint=False) + (y1 - y0) / (2 * n)
    cnt = 0
    for x in gx:
        for y in gy[::1]:
            if _inside(x, y, [ring_a]) and _inside(x, y, rings_b):
                cnt += 1
    return cnt * (x1 - x0) * (y1 - y0) / (n * n)


def test_crowded_edges_are_counted_where_they_lie(spark):
    # 99 edges begin in one cell and one lies far away
    edges = spark.createDataFrame([(k / 100, 0.0) for k in range(99)] + [(500.0, 500.0)], "x1 double, y1 double")
    assert S._crowding(edges, 10.0) == (99 * 99 + 1) / 100


def test_polygon_area_and_centroid_columns(spark):
    df = _layer_df(spark)
    out = {r["fid"]: r for r in df.select("fid", G.geom_area_centroid("geom").alias("a")).select("fid", "a.*").collect()}
    assert abs(abs(out[0]["area"]) - 7.0) < 1e-9
    assert abs(abs(out[1]["area"]) - 12.0) < 1e-9
    assert abs(out[1]["cx"] - 8.0) < 1e-9 and abs(out[1]["cy"] - 2.0) < 1e-9
