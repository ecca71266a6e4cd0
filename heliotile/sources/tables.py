"""Readers for the project's raw input tables, stored as Parquet under one folder.

Each reader selects the declared columns with their declared types, so a
downstream projection prunes the scan and filters push down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of each raw table, with the Spark type each is read as.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "tile_snapshots": [
        ("tile", "string"), ("year", "int"), ("total_rooftops", "int"),
        ("rooftops_without_solar", "int"), ("square_meters_with_solar_m2", "double"),
        ("square_meters_without_solar_m2", "double"), ("panel_area_m2", "double"),
        ("tile_centroid_lat", "double"), ("tile_centroid_lon", "double"),
        ("source_file", "string"), ("ingested_at", "timestamp"),
    ],
    "districts": [
        ("feature_index", "int"), ("name", "string"), ("sb_nummer", "string"),
        ("geom_type", "string"), ("geom", "array<array<array<struct<x:double,y:double>>>>"),
        ("srid", "int"),
    ],
    "indicator_sheets": [
        ("workbook", "string"), ("indikator", "string"), ("auspraegung", "string"),
        ("jahr", "string"), ("raumbezug", "string"), ("indikatorwert", "string"),
        ("basiswert_1", "string"), ("basiswert_2", "string"),
        ("name_basiswert_1", "string"), ("name_basiswert_2", "string"),
    ],
    "pv_prices": [("year", "int"), ("price_per_kwp_eur", "int")],
    "charging_stations": [
        ("station_id", "bigint"), ("betreiber", "string"), ("strasse", "string"),
        ("adresszusatz", "string"), ("postleitzahl", "string"), ("ort", "string"),
        ("inbetriebnahmedatum", "string"), ("anzahl_ladepunkte", "int"),
        ("breitengrad", "string"), ("laengengrad", "string"),
    ],
    "roof_surfaces": [
        ("source_file", "string"), ("building_id", "string"), ("building_seq", "bigint"),
        ("surface_type", "string"), ("ring_seq", "int"), ("pos_list", "string"),
    ],
    "roof_outlines": [
        ("outline_id", "bigint"), ("geom_type", "string"),
        ("geom", "array<array<array<struct<x:double,y:double>>>>"), ("srid", "int"),
        ("confidence", "double"), ("detected_at", "timestamp"),
    ],
    "raster_responses": [
        ("area_id", "bigint"), ("i", "int"), ("j", "int"), ("status", "int"),
        ("body", "binary"), ("xmin", "double"), ("xmax", "double"), ("ymin", "double"),
        ("ymax", "double"), ("width", "int"), ("height", "int"), ("fetched_at", "timestamp"),
    ],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared columns and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = SCHEMAS.get(name)
    if cols is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])


SPREAD_MAX_SPLITS = 64


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread a table read in very few splits over all of the session's task slots.

    A Parquet file with one row group is one input split, so per-row work
    that is CPU-heavy (vertex-list parsing, array lambdas, Arrow batches to
    Python) would run in a single task.  An input with fewer splits than
    slots and at most ``heliotile.spread.maxSplits`` (default 64) splits is a
    few files' worth of row groups: it is redistributed round-robin and
    written to the shared checkpoint folder, and the written copy also keeps
    the optimizer from moving expensive per-row filters back into the scan.
    Any larger input already gives the scan many parallel tasks and is
    returned unchanged, so a big table is never shuffled or copied here.
    """
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    cap = int(spark.conf.get("heliotile.spread.maxSplits", None) or SPREAD_MAX_SPLITS)
    n = df.rdd.getNumPartitions()
    if n >= slots or n > cap:
        return df
    return df.repartition(slots).checkpoint()
