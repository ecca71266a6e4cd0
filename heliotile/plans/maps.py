"""District map layer: one year's panel roll-up attached to the district polygons.

The dashboard colours each district by one summed panel measure of a chosen
year.  The roll-up is one hash aggregate over that year's panel rows (map-side
partial sums, so a district holding most tiles is reduced before the shuffle);
it has one row per district number and meets the areal features in an
equi-join on the padded number.  The layer is written as line-delimited
GeoJSON features with WGS84 coordinates, projected vertex by vertex on the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotile.functions import projection as P
from heliotile.functions import text as T
from heliotile.plans.districts import areal_features
from heliotile.session import output_path, run_key

MAP_SUMS = ["total_rooftops", "rooftops_without_solar", "square_meters_with_solar_m2", "panel_area_m2"]
MAP_MEANS = ["total_population", "unemployment_rate", "average_age"]
WGS84 = 4326


def district_rollup_of_year(panel: DataFrame, year: int | None = None) -> DataFrame:
    """Per district_number: sums of the roof and panel measures (nulls skipped) and tile means
    of population, unemployment and age, over the panel rows of ``year`` (default the latest)."""
    if year is None:
        from heliotile.plans.panel import at_latest_year

        rows = at_latest_year(panel)
    else:
        rows = panel.where(F.col("year") == F.lit(int(year)))
    return rows.groupBy("district_number").agg(
        *[F.sum(F.col(c).cast("double")).alias(f"sum_{c}") for c in MAP_SUMS],
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in MAP_MEANS],
        F.count(F.lit(1)).alias("tiles"),
    )


def wgs84_geometry_json(geom: Column, srid: Column, geom_type: Column) -> Column:
    """GeoJSON geometry text of a Polygon or MultiPolygon parts/rings/vertices geometry in WGS84.

    EPSG:25832 vertices are projected; WGS84 vertices pass unchanged.
    """
    def ring_lonlat(ring: Column) -> Column:
        projected = F.transform(P.ring_from_utm(ring), lambda v: F.array(v["lon"], v["lat"]))
        same = F.transform(ring, lambda v: F.array(v["x"], v["y"]))
        return F.when(srid == F.lit(WGS84), same).otherwise(projected)

    parts = F.transform(geom, lambda part: F.transform(part, ring_lonlat))
    polygon = F.to_json(F.struct(F.lit("Polygon").alias("type"), parts[0].alias("coordinates")))
    multi = F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), parts.alias("coordinates")))
    return F.when(geom_type == F.lit("Polygon"), polygon).otherwise(multi)


def map_layer(districts: DataFrame, rollup: DataFrame, metric: str) -> DataFrame:
    """One row per areal district feature with its roll-up; ``metric_value`` is the chosen sum,
    0 where no tile of the year carries that number."""
    layer = areal_features(districts).select(
        "feature_index",
        T.district_name(F.col("name")).alias("district_name"),
        T.district_number(F.col("sb_nummer")).alias("district_number"),
        "geom_type", "geom", "srid",
    )
    j = layer.join(rollup, "district_number", "left")
    return j.withColumn("metric_value", F.coalesce(F.col(f"sum_{metric}"), F.lit(0.0)))


def geojson_lines(layer: DataFrame, metric: str) -> DataFrame:
    """(value string): one GeoJSON Feature per row, properties holding the roll-up."""
    props = F.struct(
        "feature_index", "district_name", "district_number", F.lit(metric).alias("metric"), "metric_value",
        F.coalesce(F.col("tiles"), F.lit(0)).alias("tiles"),
        *[F.col(f"sum_{c}").alias(c) for c in MAP_SUMS],
        *[F.col(f"mean_{c}").alias(f"mean_{c}") for c in MAP_MEANS],
    )
    geometry = wgs84_geometry_json(F.col("geom"), F.col("srid"), F.col("geom_type"))
    return layer.select(F.concat(
        F.lit('{"type":"Feature","geometry":'), geometry, F.lit(',"properties":'), F.to_json(props), F.lit("}"),
    ).alias("value"))


def district_map_layer(
    spark: SparkSession, data_dir: str, year: int | None = None, metric: str = "panel_area_m2"
) -> DataFrame:
    """District polygons coloured by one summed panel measure of one year (default the latest).

    Writes the layer as line-delimited GeoJSON in WGS84 under the output folder
    and returns (feature_index, district_name, district_number, metric_value).
    """
    from heliotile.plans.inputs import Inputs

    if metric not in MAP_SUMS:
        raise ValueError(f"metric must be one of {MAP_SUMS}, got {metric!r}")
    inp = Inputs(spark, data_dir)
    layer = map_layer(inp.table("districts"), district_rollup_of_year(inp.panel, year), metric)
    layer = layer.checkpoint()
    out = output_path(spark, "district_map_layer", run_key(data_dir, year, metric))
    geojson_lines(layer, metric).write.mode("overwrite").text(out)
    return layer.select(
        F.col("feature_index").cast("int"), "district_name", "district_number", F.col("metric_value").cast("double")
    )
