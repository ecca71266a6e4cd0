"""Spatial joins as equi-joins on grid keys.

Catalyst has no spatial index, and a theta join would plan a nested loop.
Every join here turns geometry into grid keys first and joins on them:

* :func:`points_in_polygons` - horizontal bands: an edge is listed in each band
  its y-range touches; a point meets only the edges of its own band, which are
  exactly the edges that can cross its horizontal ray.  Even-odd crossing
  count per (point, feature); points on an edge are not inside.
* :func:`nearest_features` - square cells at doubling sizes.  At each level a
  point probes its 3 x 3 block, which covers every edge within one cell size
  of it; a candidate at or below that distance is final, the rest go on to the
  next level.  Exact, with no cap on the distance.
* :func:`radius_pairs` - degree cells as high as the radius and wide enough for
  it at the highest latitude; one side is listed in its 3 x 3 block.
* :func:`box_pairs` - a multi-level grid: a box owns the level where it covers
  at most 2 x 2 cells and meets the other side's boxes listed at that level; a
  pair is kept once, in the cell holding the lower-left corner of the boxes'
  intersection.

The polygon side of the first two joins is a fixed-size layer; it is
broadcast only after its row count is checked, otherwise the band or cell key
is a shuffle key like any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotile.functions import geometry as G

# Broadcast a layer side of a join only when it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000

# Boxes above this level of the box join can each meet a large part of the other side.
LARGE_BOX_LEVEL = 2


def layer_edges(layer: DataFrame, fid: str, geom: str = "geom") -> DataFrame:
    """One row per polygon edge: (fid, part, ring, x1, y1, x2, y2); rings are closed first."""
    parts = layer.select(F.col(fid), F.posexplode(geom).alias("part", "rings"))
    rings = parts.select(fid, "part", F.posexplode("rings").alias("ring", "verts"))
    return rings.select(
        fid, "part", "ring", F.inline(G.edges(G.close_ring(F.col("verts"))))
    ).where(F.col("x1").isNotNull())


def _extent(edges: DataFrame) -> dict:
    r = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.least(F.min("x1"), F.min("x2")).alias("xmin"),
        F.greatest(F.max("x1"), F.max("x2")).alias("xmax"),
        F.least(F.min("y1"), F.min("y2")).alias("ymin"),
        F.greatest(F.max("y1"), F.max("y2")).alias("ymax"),
    ).first()
    return r.asDict()


def points_in_polygons(
    points: DataFrame,
    keys: list[str],
    x: str,
    y: str,
    edges: DataFrame,
    fid: str,
    bands: int = 256,
) -> DataFrame:
    """(keys..., fid): for each point, the lowest ``fid`` whose interior holds it.

    ``edges`` comes from :func:`layer_edges`.  Points held by no feature are absent.
    """
    ext = _extent(edges)
    if not ext["n"]:
        return points.select(*keys, F.lit(None).cast("int").alias(fid)).limit(0)
    h = max((ext["ymax"] - ext["ymin"]) / bands, 1e-9)
    banded = edges.select(
        fid, "x1", "y1", "x2", "y2",
        F.explode(
            F.sequence(
                F.floor(F.least("y1", "y2") / h).cast("long"),
                F.floor(F.greatest("y1", "y2") / h).cast("long"),
            )
        ).alias("band"),
    )
    banded = F.broadcast(banded) if ext["n"] * 4 <= BROADCAST_MAX_ROWS else banded
    pts = points.select(*keys, F.col(x).alias("_px"), F.col(y).alias("_py")).where(
        F.col("_px").isNotNull() & F.col("_py").isNotNull()
    ).withColumn("band", F.floor(F.col("_py") / h).cast("long"))
    j = pts.join(banded, "band")
    px, py = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddle = (y1 > py) != (y2 > py)
    xint = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
    crosses = straddle & (px < xint)
    on_edge = (
        ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0)
        & px.between(F.least(x1, x2), F.greatest(x1, x2))
        & py.between(F.least(y1, y2), F.greatest(y1, y2))
    )
    per_feature = j.groupBy(*keys, fid).agg(
        F.sum(F.when(crosses, 1).otherwise(0)).alias("_cross"),
        F.max(F.when(on_edge, 1).otherwise(0)).alias("_on"),
    )
    inside = per_feature.where((F.col("_cross") % 2 == 1) & (F.col("_on") == 0))
    return inside.groupBy(*keys).agg(F.min(fid).alias(fid))


def _crowding(edges: DataFrame, cell: float) -> float:
    """How many edges begin in the cell of an edge, itself included, on average over the edges."""
    sizes = edges.groupBy(F.floor(F.col("x1") / cell), F.floor(F.col("y1") / cell)).agg(F.count("*").cast("double").alias("n"))
    return sizes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 1.0


def nearest_features(
    points: DataFrame,
    keys: list[str],
    x: str,
    y: str,
    edges: DataFrame,
    fid: str,
    max_levels: int = 64,
) -> DataFrame:
    """(keys..., fid, distance): nearest feature boundary of each point, ties to the lowest ``fid``.

    Points with null coordinates are absent.  Each level is materialised by
    a count of the points still unresolved, so the loop runs on the driver over
    levels only, never over rows.
    """
    ext = _extent(edges)
    out_schema = points.select(
        *keys, F.lit(None).cast("int").alias(fid), F.lit(None).cast("double").alias("distance")
    ).limit(0)
    if not ext["n"]:
        return out_schema
    wx = max(ext["xmax"] - ext["xmin"], 1e-6)
    wy = max(ext["ymax"] - ext["ymin"], 1e-6)
    span = max(wx, wy)
    # about one edge per cell at the first level where edges lie, never finer than span / 4096
    cell = math.sqrt(wx * wy / ext["n"])
    cell = max(cell / math.sqrt(_crowding(edges, cell)), span / 4096.0)
    todo = points.select(*keys, F.col(x).alias("_px"), F.col(y).alias("_py")).where(
        F.col("_px").isNotNull() & F.col("_py").isNotNull()
    )
    results = []
    e = edges.select(fid, "x1", "y1", "x2", "y2")
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    for level in range(max_levels):
        c = cell * (2**level)
        cells = e.select(
            "*",
            F.explode(
                F.sequence(F.floor(F.least("x1", "x2") / c).cast("long"), F.floor(F.greatest("x1", "x2") / c).cast("long"))
            ).alias("cx"),
        ).select(
            "*",
            F.explode(
                F.sequence(F.floor(F.least("y1", "y2") / c).cast("long"), F.floor(F.greatest("y1", "y2") / c).cast("long"))
            ).alias("cy"),
        )
        n_cells = ext["n"] * (1 + (span / c)) ** 2
        if n_cells <= BROADCAST_MAX_ROWS:
            cells = F.broadcast(cells)
        probes = todo.select(
            "*",
            F.explode(offsets).alias("_dx"),
        ).select(
            "*",
            F.explode(offsets).alias("_dy"),
        ).select(
            *keys, "_px", "_py",
            (F.floor(F.col("_px") / c).cast("long") + F.col("_dx")).alias("cx"),
            (F.floor(F.col("_py") / c).cast("long") + F.col("_dy")).alias("cy"),
        )
        cand = probes.join(cells, ["cx", "cy"]).select(
            *keys,
            F.struct(
                G.point_segment_distance(F.col("_px"), F.col("_py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("d"),
                F.col(fid).alias("f"),
            ).alias("_best"),
        )
        best = cand.groupBy(*keys).agg(F.min("_best").alias("_best"))
        # every edge within distance c of the point lies in its 3 x 3 block, so a
        # candidate nearer than c is the true nearest
        found = best.where(F.col("_best.d") < F.lit(c)).select(
            *keys, F.col("_best.f").alias(fid), F.col("_best.d").alias("distance")
        ).checkpoint()
        results.append(found)
        todo = todo.join(found.select(*keys), keys, "left_anti").checkpoint()
        if todo.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def _lat_cell_deg(radius_m: float, earth_radius: float = G.EARTH_RADIUS_M) -> float:
    return math.degrees(radius_m / earth_radius)


def radius_pairs(
    left: DataFrame,
    lkeys: list[str],
    llat: str,
    llon: str,
    right: DataFrame,
    rkeys: list[str],
    rlat: str,
    rlon: str,
    radius_m: float,
) -> DataFrame:
    """(lkeys..., rkeys..., distance_m): pairs within ``radius_m`` by haversine distance.

    Cells are ``radius`` degrees of latitude high and wide enough to hold the
    radius at the highest latitude present; the right side is listed in its
    3 x 3 block.  Input nearer the poles than 85 degrees is rejected.
    """
    lat_max = (
        left.select(F.abs(F.col(llat)).alias("a"))
        .unionByName(right.select(F.abs(F.col(rlat)).alias("a")))
        .agg(F.max("a"))
        .first()[0]
    )
    if lat_max is None:
        lat_max = 0.0
    if lat_max > 85.0:
        raise ValueError("radius join: latitudes beyond 85 degrees are not supported")
    dlat = _lat_cell_deg(radius_m) * 1.000001
    dlon = dlat / math.cos(math.radians(lat_max + dlat))
    ncol = max(1, int(math.floor(360.0 / dlon)))
    lpts = left.select(*lkeys, F.col(llat).alias("_la"), F.col(llon).alias("_lo")).where(
        F.col("_la").isNotNull() & F.col("_lo").isNotNull()
    ).select(
        "*",
        F.floor(F.col("_la") / dlat).cast("long").alias("gy"),
        F.pmod(F.floor(F.col("_lo") / dlon).cast("long"), F.lit(ncol)).alias("gx"),
    )
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    rpts = right.select(*rkeys, F.col(rlat).alias("_ra"), F.col(rlon).alias("_ro")).where(
        F.col("_ra").isNotNull() & F.col("_ro").isNotNull()
    ).select("*", F.explode(offsets).alias("_oy")).select("*", F.explode(offsets).alias("_ox")).select(
        *rkeys, "_ra", "_ro",
        (F.floor(F.col("_ra") / dlat).cast("long") + F.col("_oy")).alias("gy"),
        F.pmod(F.floor(F.col("_ro") / dlon).cast("long") + F.col("_ox"), F.lit(ncol)).alias("gx"),
    ).dropDuplicates([*rkeys, "gx", "gy"])
    j = lpts.join(rpts, ["gx", "gy"])
    d = G.haversine_m(F.col("_la"), F.col("_lo"), F.col("_ra"), F.col("_ro"))
    return j.select(*lkeys, *rkeys, d.alias("distance_m")).where(F.col("distance_m") <= F.lit(radius_m))


def box_pairs(
    left: DataFrame,
    lkeys: list[str],
    right: DataFrame,
    rkeys: list[str],
    cell: float,
) -> DataFrame:
    """(lkeys..., rkeys..., ix_min, ix_max, iy_min, iy_max): pairs of intersecting closed boxes.

    Both inputs carry ``xmin, xmax, ymin, ymax``.  A multi-level grid keeps the
    work bounded whatever the box sizes: a box belongs to the first level
    (cell ``cell * 2**level``) at which its larger side fits in one cell, so it
    covers at most 2 x 2 cells there.  A pair is compared at the coarser of its
    two boxes' levels: the box owning that level meets the other box listed at
    that level, where it too covers at most 2 x 2 cells.  Boxes are listed only
    at levels the other side owns, so small boxes never meet each other in
    coarse cells.  Each pair is emitted once, in the cell holding the
    lower-left corner of the boxes' intersection.  A coarse cell may hold all
    boxes of the other side, so these are dealt out to several shares and the
    large box is copied to each.
    """
    shares = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def levelled(df, keys, p):
        side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
        lvl = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(side / F.lit(cell), F.lit(1.0))))).cast("int")
        return df.select(
            *keys,
            F.col("xmin").alias(p + "xmin"), F.col("xmax").alias(p + "xmax"),
            F.col("ymin").alias(p + "ymin"), F.col("ymax").alias(p + "ymax"),
            lvl.alias(p + "lvl"),
        ).where(
            F.col(p + "xmin").isNotNull() & F.col(p + "ymin").isNotNull()
            & F.col(p + "xmax").isNotNull() & F.col(p + "ymax").isNotNull()
        )

    a = levelled(left, lkeys, "l_")
    b = levelled(right, rkeys, "r_")
    a_levels = sorted(r[0] for r in a.select("l_lvl").distinct().collect())
    b_levels = sorted(r[0] for r in b.select("r_lvl").distinct().collect())

    def cells(df, p, levels, strict):
        if not levels:
            return df.select("*", F.lit(None).cast("int").alias("lvl"), F.lit(None).cast("long").alias("gx"),
                             F.lit(None).cast("long").alias("gy"), F.lit(0).alias("share")).where(F.lit(False))
        lv = F.array(*[F.lit(v) for v in levels])
        own = F.col(p + "lvl")
        d = df.select("*", F.explode(F.filter(lv, lambda v: (v > own) if strict else (v >= own))).alias("lvl"))
        share = F.pmod(F.hash(*[p + side for side in ("xmin", "xmax", "ymin", "ymax")]), F.lit(shares))
        return _grid_cells(d, p).withColumn("share", F.when(F.col("lvl") > LARGE_BOX_LEVEL, share).otherwise(0))

    def owners(df, p):
        every = F.when(F.col(p + "lvl") > LARGE_BOX_LEVEL, F.sequence(F.lit(0), F.lit(shares - 1))).otherwise(F.array(F.lit(0)))
        return _grid_cells(df.withColumn("lvl", F.col(p + "lvl")), p).withColumn("share", F.explode(every))

    def _grid_cells(d, p):
        c = F.lit(cell) * F.pow(F.lit(2.0), F.col("lvl"))
        d = d.select("*", c.alias("_c"))
        return d.select(
            "*",
            F.explode(F.sequence(F.floor(F.col(p + "xmin") / F.col("_c")).cast("long"),
                                 F.floor(F.col(p + "xmax") / F.col("_c")).cast("long"))).alias("gx"),
        ).select(
            "*",
            F.explode(F.sequence(F.floor(F.col(p + "ymin") / F.col("_c")).cast("long"),
                                 F.floor(F.col(p + "ymax") / F.col("_c")).cast("long"))).alias("gy"),
        ).drop("_c")

    j = owners(a, "l_").join(cells(b, "r_", a_levels, strict=False), ["lvl", "gx", "gy", "share"]).unionByName(
        owners(b, "r_").join(cells(a, "l_", b_levels, strict=True), ["lvl", "gx", "gy", "share"])
    )
    ix_min = F.greatest("l_xmin", "r_xmin")
    ix_max = F.least("l_xmax", "r_xmax")
    iy_min = F.greatest("l_ymin", "r_ymin")
    iy_max = F.least("l_ymax", "r_ymax")
    c = F.lit(cell) * F.pow(F.lit(2.0), F.col("lvl"))
    keep = (
        (ix_min <= ix_max)
        & (iy_min <= iy_max)
        & (F.floor(ix_min / c).cast("long") == F.col("gx"))
        & (F.floor(iy_min / c).cast("long") == F.col("gy"))
    )
    return j.where(keep).select(
        *lkeys, *rkeys,
        ix_min.alias("ix_min"), ix_max.alias("ix_max"), iy_min.alias("iy_min"), iy_max.alias("iy_max"),
    )
