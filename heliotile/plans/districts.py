"""District border layer and the assignment of tiles to districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotile.functions import geometry as G
from heliotile.functions import projection as P
from heliotile.functions import text as T
from heliotile.operators import spatial as S
from heliotile.session import job_path
from heliotile.sources.tables import read_table

AREAL_TYPES = ("Polygon", "MultiPolygon")
YEAR_RANGE = (2000, 2100)


def areal_features(layer: DataFrame) -> DataFrame:
    """Keep Polygon and MultiPolygon features."""
    return layer.where(F.col("geom_type").isin(*AREAL_TYPES))


def clean_district_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areal district features with filled names, two-digit numbers, planar area and bounds."""
    d = areal_features(read_table(spark, data_dir, "districts"))
    ac = G.geom_area_centroid(F.col("geom"))
    b = G.geom_bounds(F.col("geom"))
    return d.select(
        "feature_index",
        T.district_name(F.col("name")).alias("district_name"),
        T.district_number(F.col("sb_nummer")).alias("district_number"),
        "geom_type",
        F.abs(ac["area"]).alias("area_m2"),
        b["xmin"].alias("xmin"), b["xmax"].alias("xmax"), b["ymin"].alias("ymin"), b["ymax"].alias("ymax"),
    )


def latest_delivery(snapshots: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key, the row with the latest ingested_at, ties to the greatest source_file.

    A max over a struct is a hash aggregate with map-side partial aggregation,
    so a key that holds many deliveries is reduced before the shuffle.
    """
    order = ["ingested_at", "source_file"]
    rest = [c for c in cols if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_b")
    return snapshots.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in order + rest])


def assign_points(points: DataFrame, keys: list[str], lon: str, lat: str, districts: DataFrame) -> DataFrame:
    """District of each WGS84 point: (keys..., feature_index, match_type, distance_to_district_m).

    Points are projected to EPSG:25832; the lowest-index areal feature whose
    interior holds the point is an 'exact' match at distance 0; otherwise the
    nearest areal feature boundary is a 'nearest' match.  Null coordinates give
    'no_coords' with null distance.
    """
    utm = P.to_utm(F.col(lon), F.col(lat))
    pts = points.select(*keys, F.col(lon), F.col(lat)).where(
        F.col(lon).isNotNull() & F.col(lat).isNotNull()
    ).select(*keys, utm["x"].alias("_ux"), utm["y"].alias("_uy"))
    return assign_positions(pts.checkpoint(), keys, districts)


def assign_positions(pts: DataFrame, keys: list[str], districts: DataFrame) -> DataFrame:
    """As :func:`assign_points` for positions ``_ux``, ``_uy`` in EPSG:25832 metres; ``pts`` is read twice."""
    edges = S.layer_edges(areal_features(districts).select("feature_index", "geom"), "feature_index")
    exact = S.points_in_polygons(pts, keys, "_ux", "_uy", edges, "feature_index")
    misses = pts.join(exact.select(*keys), keys, "left_anti")
    near = S.nearest_features(misses, keys, "_ux", "_uy", edges, "feature_index")
    matched = exact.select(
        *keys, "feature_index", F.lit("exact").alias("match_type"), F.lit(0.0).alias("distance_to_district_m")
    ).unionByName(
        near.select(*keys, "feature_index", F.lit("nearest").alias("match_type"),
                    F.col("distance").alias("distance_to_district_m"))
    )
    return matched


def assign_tiles(snapshots: DataFrame, districts: DataFrame) -> DataFrame:
    """(tile, year, district_name, district_number, match_type, distance_to_district_m).

    Uses each (tile, year)'s latest delivery.  Assignment runs once per distinct
    centroid, not per tile-year, and is joined back.  A year outside
    2000-2100 fails the job.
    """
    latest = latest_delivery(snapshots, ["tile", "year"], ["tile_centroid_lat", "tile_centroid_lon"])
    lo, hi = YEAR_RANGE
    latest = latest.withColumn(
        "year",
        F.when(F.col("year").between(lo, hi), F.col("year")).otherwise(
            F.raise_error(F.concat(F.lit("tile year outside 2000-2100: "), F.col("year").cast("string")))
        ).cast("int"),
    )
    pos = latest.select(
        F.col("tile_centroid_lon").alias("lon"), F.col("tile_centroid_lat").alias("lat")
    ).where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    matched = assign_points(pos, ["lon", "lat"], "lon", "lat", districts)
    names = areal_features(districts).select(
        "feature_index",
        T.district_name(F.col("name")).alias("district_name"),
        T.district_number(F.col("sb_nummer")).alias("district_number"),
    )
    matched = matched.join(names, "feature_index")
    out = latest.join(
        matched,
        (latest["tile_centroid_lon"] == matched["lon"]) & (latest["tile_centroid_lat"] == matched["lat"]),
        "left",
    )
    no_coords = F.col("tile_centroid_lat").isNull() | F.col("tile_centroid_lon").isNull()
    return out.select(
        "tile",
        "year",
        F.when(no_coords, F.lit("Unknown")).otherwise(F.col("district_name")).alias("district_name"),
        F.when(no_coords, F.lit("N/A")).otherwise(F.col("district_number")).alias("district_number"),
        F.when(no_coords, F.lit("no_coords")).otherwise(F.col("match_type")).alias("match_type"),
        F.when(no_coords, F.lit(None).cast("double")).otherwise(F.col("distance_to_district_m")).alias(
            "distance_to_district_m"
        ),
    )


def assign_tile_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """District of every delivered tile-year, by point-in-polygon with a nearest fallback."""
    return assign_tiles(read_table(spark, data_dir, "tile_snapshots"), read_table(spark, data_dir, "districts"))


def run_assign_tile_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign districts and write the result partitioned by year; returns the written table."""
    out = job_path(spark, data_dir, "tile_districts")
    assign_tile_districts(spark, data_dir).write.mode("overwrite").partitionBy("year").parquet(out)
    return spark.read.parquet(out).select(
        "tile", F.col("year").cast("int"), "district_name", "district_number", "match_type", "distance_to_district_m"
    )


def latest_snapshot_year(spark: SparkSession, data_dir: str) -> int:
    """Greatest delivered year (a one-column scan that Parquet statistics keep cheap)."""
    return read_table(spark, data_dir, "tile_snapshots").agg(F.max("year")).first()[0]


def district_match_summary(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Tiles per district, per match type and overall for one year, with the spread of
    fallback distances (each rounded to 2 decimals, half away from zero)."""
    if year is None:
        year = latest_snapshot_year(spark, data_dir)
    a = assign_tile_districts(spark, data_dir).where(F.col("year") == year)
    d = F.when(F.col("match_type") == "nearest", F.round(F.col("distance_to_district_m"), 2))
    g = a.groupingSets([["district_number"], ["match_type"], []], "district_number", "match_type").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("tiles"),
        F.min(d).alias("min_distance"),
        F.max(d).alias("max_distance"),
        F.avg(d).alias("mean_distance"),
    )
    kind = F.when(F.col("_gid") == 1, "district").when(F.col("_gid") == 2, "match_type").otherwise("all")
    group = F.when(F.col("_gid") == 1, F.col("district_number")).when(F.col("_gid") == 2, F.col("match_type"))
    return g.select(kind.alias("kind"), group.alias("group"), "tiles", "min_distance", "max_distance", "mean_distance")


def nearest_match_report(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Tiles matched only by the nearest fallback, closest first, with their centroid."""
    if year is None:
        year = latest_snapshot_year(spark, data_dir)
    snaps = read_table(spark, data_dir, "tile_snapshots").where(F.col("year") == year)
    a = assign_tiles(snaps, read_table(spark, data_dir, "districts")).where(F.col("match_type") == "nearest")
    pos = latest_delivery(snaps, ["tile", "year"], ["tile_centroid_lat", "tile_centroid_lon"])
    j = a.join(pos, ["tile", "year"]).select(
        "tile", "district_name", "district_number",
        F.round(F.col("distance_to_district_m"), 2).alias("distance_m"),
        F.col("tile_centroid_lon").alias("lon"), F.col("tile_centroid_lat").alias("lat"),
    )
    from heliotile.operators.ordering import with_position

    return with_position(j, [F.col("distance_m").asc(), F.col("tile").asc()]).select(
        "position", "tile", "district_name", "district_number", "distance_m", "lon", "lat"
    )


def approx_distinct_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tiles per (district_number, year), with relative error 0.

    The assignment holds one row per (tile, year), so a row count is the exact
    number and costs less than a sketch.
    """
    assigned = assign_tile_districts(spark, data_dir)
    return assigned.groupBy("district_number", "year").agg(F.count(F.lit(1)).alias("tiles"))
