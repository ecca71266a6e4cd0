"""Charging stations: the city's stations from the national register and their
proximity features on the tile panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.functions import text as T
from heliotile.operators.spatial import radius_pairs
from heliotile.plans.districts import latest_delivery
from heliotile.session import job_path, materialize
from heliotile.sources.tables import read_table

CITY_POSTCODES = (80331, 81929)
RADIUS_M = 164.5
STATION_COLUMNS = ["station_id", "postcode", "lat", "lon", "install_year", "charge_points"]


def _parsed_city_stations(register: DataFrame) -> DataFrame:
    lo, hi = CITY_POSTCODES
    r = register.dropDuplicates(["station_id"])
    pc = T.strip_ws(F.col("postleitzahl"))
    city = r.where(T.plain_int_in_range(F.col("postleitzahl"), lo, hi))
    return city.select(
        "station_id",
        pc.cast("int").alias("postcode"),
        T.decimal_comma(F.col("breitengrad")).alias("lat"),
        T.decimal_comma(F.col("laengengrad")).alias("lon"),
        T.year_of(F.col("inbetriebnahmedatum")).alias("install_year"),
        F.col("anzahl_ladepunkte").alias("charge_points"),
    )


def _usable(df: DataFrame):
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("install_year").isNotNull()


def clean_stations(register: DataFrame) -> DataFrame:
    """City stations (postcode a plain number in 80331-81929) with position, install year and points."""
    p = _parsed_city_stations(register)
    return p.where(_usable(p)).select(*STATION_COLUMNS)


def quarantined_stations(register: DataFrame) -> DataFrame:
    """City stations lacking a coordinate or a valid commissioning date, with a reason."""
    p = _parsed_city_stations(register)
    reason = F.when(F.col("lat").isNull() | F.col("lon").isNull(), "coordinates").otherwise("date")
    return p.where(~_usable(p)).withColumn("reason", reason)


def clean_charging_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_stations(read_table(spark, data_dir, "charging_stations"))


def run_clean_charging_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable city stations, write the cleaned table and return it."""
    reg = read_table(spark, data_dir, "charging_stations")
    quarantined_stations(reg).write.mode("overwrite").parquet(job_path(spark, data_dir, "station_quarantine"))
    out = job_path(spark, data_dir, "stations")
    clean_stations(reg).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*STATION_COLUMNS)


def tile_positions(snapshots: DataFrame) -> DataFrame:
    """(tile, lat, lon) from each tile's latest-ingested delivery that has a centroid."""
    with_pos = snapshots.where(F.col("tile_centroid_lat").isNotNull() & F.col("tile_centroid_lon").isNotNull())
    latest = latest_delivery(with_pos, ["tile"], ["tile_centroid_lat", "tile_centroid_lon"])
    return latest.select("tile", F.col("tile_centroid_lat").alias("lat"), F.col("tile_centroid_lon").alias("lon"))


def station_pairs(positions: DataFrame, stations: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """(tile, station_id, distance_m) within ``radius_m`` by haversine distance."""
    return radius_pairs(positions, ["tile"], "lat", "lon", stations, ["station_id"], "lat", "lon", radius_m)


def tile_station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pos = tile_positions(read_table(spark, data_dir, "tile_snapshots"))
    return station_pairs(pos, clean_charging_stations(spark, data_dir))


def unmatched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """City stations within the radius of no tile, whatever their install year."""
    st = clean_charging_stations(spark, data_dir)
    pairs = station_pairs(tile_positions(read_table(spark, data_dir, "tile_snapshots")), st)
    return st.join(pairs.select("station_id"), "station_id", "left_anti").select("station_id", "lat", "lon", "install_year")


def ev_features(panel: DataFrame, stations: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Per panel (tile, year): stations within ``radius_m`` installed in or before the year
    (ev_count_164m) and their charge points (ev_points_164m); cumulative, 0 when none.

    The radius join runs on distinct centroids, and its result is reduced to one
    row per (centroid, install year) before it meets the panel rows, so each
    tile-year joins at most one row per install year.
    """
    rows = panel.select("tile", "year", F.col("tile_centroid_lat").alias("lat"), F.col("tile_centroid_lon").alias("lon"))
    pos = rows.select("lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    pos = pos.withColumn("_pk", F.xxhash64("lat", "lon"))
    st = stations.select("station_id", "lat", "lon", "install_year", F.coalesce("charge_points", F.lit(0)).alias("pts"))
    pairs = radius_pairs(pos, ["_pk", "lat", "lon"], "lat", "lon", st, ["station_id"], "lat", "lon", radius_m)
    per_year = pairs.join(st.select("station_id", "install_year", "pts"), "station_id").groupBy(
        "lat", "lon", "install_year"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("pts").alias("_p"))
    j = rows.join(per_year, ["lat", "lon"], "left").where(
        F.col("install_year").isNull() | (F.col("install_year") <= F.col("year"))
    )
    g = j.groupBy("tile", "year").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("ev_count_164m"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("ev_points_164m"),
    )
    return rows.select("tile", "year").join(g, ["tile", "year"], "left").select(
        "tile", "year",
        F.coalesce("ev_count_164m", F.lit(0)).cast("bigint").alias("ev_count_164m"),
        F.coalesce("ev_points_164m", F.lit(0)).cast("bigint").alias("ev_points_164m"),
    )


def _inputs(spark: SparkSession, data_dir: str):
    from heliotile.plans.inputs import Inputs

    return Inputs(spark, data_dir)


def ev_proximity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).ev


def run_ev_proximity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EV features of every panel row, write them onto the model table and return them."""
    from heliotile.plans.model_table import model_table, write_model_table

    inp = _inputs(spark, data_dir)
    ev = materialize(inp.ev, "ev_features")
    write_model_table(model_table(inp.panel, inp.table("pv_prices"), ev), job_path(spark, data_dir, "model_table"))
    return ev


def ev_coverage_count(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _inputs(spark, data_dir).ev
    return ev.agg(
        F.count_if(F.col("ev_count_164m") > 0).cast("bigint").alias("covered"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    ).select("covered", "rows", (F.col("covered") / F.col("rows")).alias("share"))


def _top(ev: DataFrame, col: str, k: int) -> DataFrame:
    order = [F.col(col).desc(), F.col("tile").asc(), F.col("year").asc()]
    top = ev.orderBy(*order).limit(k)
    # k rows: numbering them in one task is bounded by k
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_station_tiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    ev = _inputs(spark, data_dir).ev
    cols = ["list", "rank", "tile", "year", "ev_count_164m", "ev_points_164m"]
    a = _top(ev, "ev_count_164m", k).withColumn("list", F.lit("stations")).select(*cols)
    b = _top(ev, "ev_points_164m", k).withColumn("list", F.lit("points")).select(*cols)
    return a.unionByName(b)


def top_tile_histories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Full history of the tiles found in the k tile-years with the most nearby charge points."""
    inp = _inputs(spark, data_dir)
    ev = inp.ev
    tiles = _top(ev, "ev_points_164m", k).select("tile").distinct()
    hist = ev.join(F.broadcast(tiles), "tile", "left_semi")
    return hist.join(inp.panel.select("tile", "year", "panel_area_m2"), ["tile", "year"], "left").select(
        "tile", "year", "ev_count_164m", "ev_points_164m", "panel_area_m2"
    )


def panel_with_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return inp.panel.join(inp.ev, ["tile", "year"], "left")


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the latest panel year, and the number of years overall."""
    p = panel_with_ev(spark, data_dir)
    years = p.agg(F.max("year").alias("latest_year"), F.count_distinct("year").alias("years"))
    latest = p.join(F.broadcast(years), F.col("year") == F.col("latest_year"))
    return latest.groupBy("latest_year", "years").agg(
        F.sum("panel_area_m2").alias("total_area"),
        (100.0 * F.avg(F.when(F.col("panel_area_m2") > 0, 1.0).otherwise(0.0))).alias("adoption_pct"),
        F.count(F.lit(1)).alias("tiles"),
        F.avg("ev_points_164m").alias("mean_ev_points"),
    ).select(
        F.col("latest_year").cast("int"), "total_area", "adoption_pct", F.col("tiles").cast("bigint"),
        "mean_ev_points", F.col("years").cast("bigint"),
    )


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: total area, adoption rate, demographic means and EV totals over all tiles."""
    p = panel_with_ev(spark, data_dir)
    return p.groupBy("year").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.coalesce(F.sum("panel_area_m2"), F.lit(0.0)).alias("total_area"),
        F.avg(F.when(F.col("panel_area_m2") > 0, 1.0).otherwise(0.0)).alias("adoption_rate"),
        F.avg("average_age").alias("mean_average_age"),
        F.avg("unemployment_rate").alias("mean_unemployment_rate"),
        F.avg("young_population").alias("mean_young_population"),
        F.avg("elderly_population").alias("mean_elderly_population"),
        F.sum("ev_points_164m").cast("bigint").alias("ev_points_sum"),
        F.avg("ev_points_164m").alias("ev_points_mean"),
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests.
CLEAN_CHARGING_STATIONS_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (station_id) * FROM charging_stations ORDER BY station_id
), c AS (
  SELECT station_id,
    regexp_replace(postleitzahl, '^\s+|\s+$', '', 'g') AS pc,
    TRY_CAST(replace(regexp_replace(breitengrad, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) AS lat,
    TRY_CAST(replace(regexp_replace(laengengrad, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) AS lon,
    year(coalesce(try_strptime(regexp_replace(inbetriebnahmedatum, '^\s+|\s+$', '', 'g'), '%d.%m.%Y'),
                  try_strptime(regexp_replace(inbetriebnahmedatum, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'))) AS install_year,
    anzahl_ladepunkte AS charge_points
  FROM r
)
SELECT station_id, CAST(pc AS INTEGER) AS postcode, lat, lon, CAST(install_year AS INTEGER) AS install_year,
       CAST(charge_points AS INTEGER) AS charge_points
FROM c
WHERE regexp_full_match(pc, '[0-9]+') AND CAST(pc AS BIGINT) BETWEEN 80331 AND 81929
  AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND install_year IS NOT NULL
"""

TILE_STATION_PAIRS_SQL = r"""
WITH pos AS (
  SELECT tile, arg_max(tile_centroid_lat, (ingested_at, source_file)) AS lat,
         arg_max(tile_centroid_lon, (ingested_at, source_file)) AS lon
  FROM tile_snapshots WHERE tile_centroid_lat IS NOT NULL AND tile_centroid_lon IS NOT NULL GROUP BY tile
), st AS (""" + CLEAN_CHARGING_STATIONS_SQL + r"""), d AS (
  SELECT tile, station_id,
    2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(st.lat - pos.lat) / 2), 2)
      + cos(radians(pos.lat)) * cos(radians(st.lat)) * pow(sin(radians(st.lon - pos.lon) / 2), 2)))) AS distance_m
  FROM pos, st
)
SELECT tile, station_id, distance_m FROM d WHERE distance_m <= 164.5
"""
