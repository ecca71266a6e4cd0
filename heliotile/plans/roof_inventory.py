"""Stock of the roofs that solar panels could be built on, per district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotile.functions import geometry as G
from heliotile.functions import text as T
from heliotile.plans.buildings import SURFACE_KEYS, parsed_roofs, with_footprints, with_tilts
from heliotile.plans.districts import areal_features, assign_positions
from heliotile.session import job_path
from heliotile.sources.tables import read_table, spread_rows

BUILDING_KEYS = ["source_file", "building_seq"]


def sloped_area(verts: Column) -> Column:
    """True area of a plane from its 3D ring: half the length of the summed cross products.

    Vertices are taken relative to the first one, which keeps the products small and
    closes the ring: the products with the first vertex are zero.
    """
    corner = F.element_at(verts, 1)
    away = F.transform(verts, lambda q: F.struct(*[(q[c] - corner[c]).alias(c) for c in "xyz"]))
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("x", "y", "z", "px", "py", "pz")])

    def add(total, q):
        px, py, pz = total["px"], total["py"], total["pz"]
        return F.struct(
            (total["x"] + py * q["z"] - pz * q["y"]).alias("x"), (total["y"] + pz * q["x"] - px * q["z"]).alias("y"),
            (total["z"] + px * q["y"] - py * q["x"]).alias("z"), q["x"].alias("px"), q["y"].alias("py"), q["z"].alias("pz"),
        )

    return F.aggregate(away, zero, add, lambda t: F.sqrt(t["x"] * t["x"] + t["y"] * t["y"] + t["z"] * t["z"]) / 2)


def roof_planes(surfaces: DataFrame) -> DataFrame:
    """Every roof plane with its footprint, both areas and its tilt, from one reading of its vertices."""
    planes = with_footprints(parsed_roofs(surfaces), ("verts", "kind"))
    planes = planes.withColumns({"area_m2": F.abs(G.ring_signed_area(F.col("footprint"))), "roof_area_m2": sloped_area(F.col("verts"))})
    return with_tilts(planes, ("footprint", "area_m2", "roof_area_m2"))


def split_by_bounds(planes: DataFrame, districts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Planes that lie wholly within the common bounding box of the districts, and all others."""
    b = G.geom_bounds(F.col("geom"))
    city = areal_features(districts).agg(
        F.min(b["xmin"]).alias("west"), F.max(b["xmax"]).alias("east"), F.min(b["ymin"]).alias("south"), F.max(b["ymax"]).alias("north")
    )
    r = G.ring_bounds(F.col("footprint"))
    placed = planes.join(F.broadcast(city), how="inner", on=F.lit(True))  # one row
    inside = (r["xmin"] >= F.col("west")) & (r["xmax"] <= F.col("east")) & (r["ymin"] >= F.col("south")) & (r["ymax"] <= F.col("north"))
    inside = F.coalesce(inside, F.lit(False))
    return placed.where(inside).select(planes.columns), placed.where(~inside).select(planes.columns)


def district_inventory(planes: DataFrame, districts: DataFrame) -> DataFrame:
    """Buildings, planes, both areas and mean tilt per district number; a building counts where its planes' points centre."""
    total = lambda axis: F.sum(F.aggregate("footprint", F.lit(0.0), lambda acc, q: acc + q[axis]))
    tilted = F.when(F.col("tilt_deg").isNotNull(), F.col("area_m2"))
    buildings = planes.groupBy(*BUILDING_KEYS).agg(
        (total("x") / F.sum(F.size("footprint"))).alias("_ux"), (total("y") / F.sum(F.size("footprint"))).alias("_uy"),
        F.count("*").alias("planes"), F.sum("area_m2").alias("footprint_m2"), F.sum("roof_area_m2").alias("roof_area_m2"),
        F.sum(tilted * F.col("tilt_deg")).alias("tilt"), F.sum(tilted).alias("weight"),
    ).checkpoint()
    found = assign_positions(buildings.select(*BUILDING_KEYS, "_ux", "_uy"), BUILDING_KEYS, districts)
    numbers = areal_features(districts).select("feature_index", T.district_number(F.col("sb_nummer")).alias("district_number"))
    placed = buildings.join(found.select(*BUILDING_KEYS, "feature_index"), BUILDING_KEYS).join(F.broadcast(numbers), "feature_index")
    weight = F.sum("weight")
    return placed.groupBy("district_number").agg(
        F.count("*").alias("buildings"), F.sum("planes").alias("planes"), F.sum("footprint_m2").alias("footprint_m2"),
        F.sum("roof_area_m2").alias("roof_area_m2"), F.when(weight > 0, F.sum("tilt") / weight).alias("mean_tilt_deg"),
    )


def district_roof_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roof stock of every district; planes that reach beyond the districts' bounds are written to a quarantine table."""
    districts = read_table(spark, data_dir, "districts")
    planes = roof_planes(spread_rows(read_table(spark, data_dir, "roof_surfaces"))).checkpoint()
    inside, outside = split_by_bounds(planes, districts)
    reason = F.lit("outside_district_bounds").alias("reason")
    outside.select(*SURFACE_KEYS, "area_m2", "footprint", reason).write.mode("overwrite").parquet(job_path(spark, data_dir, "roof_plane_quarantine"))
    return district_inventory(inside, districts)
