"""Planar geometry column functions over vertex arrays.

Geometries are ``array<array<array<struct<x,y>>>>``: parts, rings (first the
outer ring, then holes), vertices.  All sums are taken about a local origin
(the geometry's first vertex): northings near 5,400,000 m would otherwise lose
precision in shoelace products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0


def _pt(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the ring does not end on it."""
    n = F.size(ring)
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    is_closed = (first["x"] == last["x"]) & (first["y"] == last["y"])
    return F.when(n == 0, ring).when(is_closed, ring).otherwise(F.concat(ring, F.array(first)))


def drop_consecutive_repeats(ring: Column) -> Column:
    """Remove vertices equal to the vertex before them.

    Each vertex is zipped with its predecessor (the first with itself and
    always kept), so the ring is read once per call, not once per vertex.
    """
    n = F.size(ring)
    prev = F.concat(F.slice(ring, 1, 1), F.slice(ring, 1, F.greatest(n - 1, F.lit(0))))
    marked = F.zip_with(
        ring, prev, lambda v, q: F.struct(v.alias("v"), ((v["x"] != q["x"]) | (v["y"] != q["y"])).alias("k"))
    )
    return F.when(n == 0, ring).otherwise(
        F.transform(F.filter(marked, lambda e, i: (i == 0) | e["k"]), lambda e: e["v"])
    )


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once a row, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def edges(ring: Column) -> Column:
    """array<struct<x1,y1,x2,y2>> of consecutive vertex pairs of a closed ring."""
    n = F.size(ring)
    a = F.slice(ring, 1, F.greatest(n - 1, F.lit(0)))
    b = F.slice(ring, 2, F.greatest(n - 1, F.lit(0)))
    return F.when(n < 2, F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")).otherwise(
        F.zip_with(
            a,
            b,
            lambda p, q: F.struct(
                p["x"].alias("x1"), p["y"].alias("y1"), q["x"].alias("x2"), q["y"].alias("y2")
            ),
        )
    )


def _ring_moments(ring: Column, ox: Column, oy: Column) -> Column:
    """struct<a2, cx6, cy6>: twice the signed area and centroid moments of a closed ring about (ox, oy)."""
    init = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))

    def step(acc, e):
        x1 = e["x1"] - ox
        y1 = e["y1"] - oy
        x2 = e["x2"] - ox
        y2 = e["y2"] - oy
        cr = x1 * y2 - x2 * y1
        return F.struct(
            (acc["a2"] + cr).alias("a2"),
            (acc["cx6"] + (x1 + x2) * cr).alias("cx6"),
            (acc["cy6"] + (y1 + y2) * cr).alias("cy6"),
        )

    return F.aggregate(once(close_ring(ring), edges), init, step)


def ring_signed_area(ring: Column) -> Column:
    """Signed shoelace area of one ring (closed first); positive when counter-clockwise."""
    o = F.element_at(ring, 1)
    return _ring_moments(ring, o["x"], o["y"])["a2"] / 2.0


def geom_origin(geom: Column) -> Column:
    return F.element_at(F.element_at(F.element_at(geom, 1), 1), 1)


def geom_area_centroid(geom: Column) -> Column:
    """struct<area, cx, cy>: planar area of all parts with holes subtracted (ring
    direction ignored) and the area-weighted centroid."""
    def ring_terms(ring, k, o):
        # outer ring counts positive, holes negative, whatever their stored direction
        def signed(m):
            sign = F.when(k == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.signum(m["a2"])
            return F.struct(*[(sign * m[c]).alias(c) for c in ("a2", "cx6", "cy6")])

        return once(_ring_moments(ring, o["x"], o["y"]), signed)

    def total(o):
        terms = F.flatten(F.transform(geom, lambda part: F.transform(part, lambda ring, k: ring_terms(ring, k, o))))
        init = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))
        add = lambda acc, t: F.struct(*[(acc[c] + t[c]).alias(c) for c in ("a2", "cx6", "cy6")])
        return F.struct(o.alias("o"), F.aggregate(terms, init, add).alias("tot"))

    def area_centroid(t):
        a2 = t["tot"]["a2"]
        return F.struct(
            (a2 / 2.0).alias("area"),
            F.when(a2 != 0, t["o"]["x"] + t["tot"]["cx6"] / (3.0 * a2)).alias("cx"),
            F.when(a2 != 0, t["o"]["y"] + t["tot"]["cy6"] / (3.0 * a2)).alias("cy"),
        )

    return once(once(geom_origin(geom), total), area_centroid)


def ring_area_centroid(ring: Column) -> Column:
    """struct<area, cx, cy> of a single ring, area taken absolute."""
    def area_centroid(t):
        a2 = t["m"]["a2"]
        return F.struct(
            (F.abs(a2) / 2.0).alias("area"),
            F.when(a2 != 0, t["o"]["x"] + t["m"]["cx6"] / (3.0 * a2)).alias("cx"),
            F.when(a2 != 0, t["o"]["y"] + t["m"]["cy6"] / (3.0 * a2)).alias("cy"),
        )

    moments = lambda o: F.struct(o.alias("o"), _ring_moments(ring, o["x"], o["y"]).alias("m"))
    return once(once(F.element_at(ring, 1), moments), area_centroid)


def geom_vertices(geom: Column) -> Column:
    """All vertices of all parts and rings, flattened."""
    return F.flatten(F.flatten(geom))


def geom_bounds(geom: Column) -> Column:
    """struct<xmin, xmax, ymin, ymax> over every vertex of every part and ring."""
    v = geom_vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_max(xs).alias("xmax"),
        F.array_min(ys).alias("ymin"),
        F.array_max(ys).alias("ymax"),
    )


def ring_bounds(ring: Column) -> Column:
    xs = F.transform(ring, lambda p: p["x"])
    ys = F.transform(ring, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_max(xs).alias("xmax"),
        F.array_min(ys).alias("ymin"),
        F.array_max(ys).alias("ymax"),
    )


def pos_list_numbers(pos_list: Column) -> Column:
    """The numbers of a whitespace-separated list as ``array<double>`` (ends trimmed, any run of
    white space separating; a token that is not a number is null; an empty list is empty)."""
    s = F.regexp_replace(pos_list, r"^\s+|\s+$", "")
    return F.when(s == "", F.array().cast("array<double>")).otherwise(
        F.transform(F.split(s, r"\s+"), lambda t: t.try_cast("double"))
    )


def vertices_of_numbers(nums: Column) -> Column:
    """``array<struct<x,y,z>>`` from a coordinate list's numbers.

    A count divisible by 3 gives x y z triples (this wins when 2 also divides
    it); else divisible by 2 gives x y pairs with z = 0; else null (skipped).
    The coordinates are picked by position and zipped, so ``nums`` is read a
    fixed number of times per row whatever the number of vertices.
    """
    n = F.size(nums)

    def every(step: int, offset: int) -> Column:
        return F.filter(nums, lambda v, i: i % step == offset)

    xy3 = F.zip_with(every(3, 0), every(3, 1), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    triples = F.zip_with(xy3, every(3, 2), lambda p, z: F.struct(p["x"].alias("x"), p["y"].alias("y"), z.alias("z")))
    pairs = F.zip_with(
        every(2, 0), every(2, 1), lambda x, y: F.struct(x.alias("x"), y.alias("y"), F.lit(0.0).alias("z"))
    )
    return F.when(n == 0, F.lit(None)).when(n % 3 == 0, triples).when(n % 2 == 0, pairs).otherwise(F.lit(None))


def kind_of_numbers(nums: Column) -> Column:
    """'xyz', 'xy' or 'skip': how :func:`vertices_of_numbers` reads a list."""
    n = F.size(nums)
    return F.when(n == 0, "skip").when(n % 3 == 0, "xyz").when(n % 2 == 0, "xy").otherwise("skip")


def parse_pos_list(pos_list: Column) -> Column:
    """Parse a whitespace-separated coordinate list to ``array<struct<x,y,z>>`` (see
    :func:`vertices_of_numbers`).  On a DataFrame, prefer :func:`with_vertices`, which splits
    the text once per row."""
    return vertices_of_numbers(pos_list_numbers(pos_list))


def pos_list_kind(pos_list: Column) -> Column:
    """'xyz', 'xy' or 'skip': how :func:`parse_pos_list` reads a list."""
    return kind_of_numbers(pos_list_numbers(pos_list))


def with_vertices(df: DataFrame, pos_list: str, verts: str = "verts", kind: str = "kind") -> DataFrame:
    """Adds ``verts`` and ``kind`` of the coordinate list in column ``pos_list``.

    The numbers are a column of their own projection; the optimizer keeps that
    projection because the vertex builder reads it several times, so each list
    is split and cast once per row rather than once per vertex field.
    """
    nums = "__pos_numbers"
    return (
        df.withColumn(nums, pos_list_numbers(F.col(pos_list)))
        .withColumn(verts, vertices_of_numbers(F.col(nums)))
        .withColumn(kind, kind_of_numbers(F.col(nums)))
        .drop(nums)
    )


def distinct_xy_count(ring: Column) -> Column:
    return F.size(F.array_distinct(F.transform(ring, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere of ``radius``."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def point_segment_distance(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar distance from a point to a segment."""
    dx = x2 - x1
    dy = y2 - y1
    ll = dx * dx + dy * dy
    t = F.when(ll == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / ll))
    )
    qx = x1 + t * dx
    qy = y1 + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))
