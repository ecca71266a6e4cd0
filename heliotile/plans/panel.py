"""The tile-by-year panel: stacked deliveries, district numbers and indicators, and its reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.plans.districts import assign_tiles, latest_delivery
from heliotile.plans.indicators import clean_indicator_table
from heliotile.session import job_path
from heliotile.sources.tables import read_table

SNAPSHOT_COLUMNS = [
    "total_rooftops", "rooftops_without_solar", "square_meters_with_solar_m2",
    "square_meters_without_solar_m2", "panel_area_m2", "tile_centroid_lat", "tile_centroid_lon",
]
INDICATOR_COLUMNS = [
    "unemployment_rate", "average_age", "employed", "elderly_population",
    "young_population", "total_population", "number_of_houses",
]
PANEL_COLUMNS = ["tile", "year", *SNAPSHOT_COLUMNS, "district_number", *INDICATOR_COLUMNS]


def quarantine_reason(df: DataFrame) -> Column:
    """Why a snapshot row is invalid, or null when it is valid."""
    return (
        F.when(F.col("panel_area_m2") < 0, F.lit("negative_panel_area"))
        .when(F.col("rooftops_without_solar") > F.col("total_rooftops"), F.lit("rooftops_without_solar_above_total"))
    )


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(quarantine_reason(snapshots).isNull())


def quarantined_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("reason", quarantine_reason(snapshots)).where(F.col("reason").isNotNull())


def tile_panel_from(snapshots: DataFrame, assigned: DataFrame, indicators: DataFrame) -> DataFrame:
    """One row per (tile, year): the latest valid delivery, its district and the district indicators.

    ``assigned`` is the district assignment keyed by (tile, year); ``indicators``
    the cleaned district table.  Both joins are on small or co-partitioned keys:
    the assignment shares the (tile, year) grouping of the deliveries, and the
    indicator table is bounded by districts x years, so the planner broadcasts it.
    """
    latest = latest_delivery(valid_snapshots(snapshots), ["tile", "year"], SNAPSHOT_COLUMNS)
    a = assigned.select("tile", "year", "district_number")
    ind = indicators.withColumnRenamed("district", "district_number")
    p = latest.join(a, ["tile", "year"], "left").join(ind, ["year", "district_number"], "left")
    return p.select(*PANEL_COLUMNS)


def tile_panel(snapshots: DataFrame, districts: DataFrame, sheets: DataFrame) -> DataFrame:
    """The panel from raw deliveries, border layer and statistics sheets."""
    return tile_panel_from(snapshots, assign_tiles(snapshots, districts), clean_indicator_table(sheets))


def build_tile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tile-by-year panel with district numbers and the seven district series."""
    from heliotile.plans.inputs import Inputs

    return Inputs(spark, data_dir, materialize_shared=False).panel


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    from heliotile.plans.inputs import Inputs

    return Inputs(spark, data_dir).panel


def run_build_tile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel as a job: quarantine invalid rows with a reason, write the panel
    partitioned by year (overwriting, so a rerun never duplicates), check that
    (tile, year) is unique, and return the written table."""
    snaps = read_table(spark, data_dir, "tile_snapshots")
    quarantined_snapshots(snaps).write.mode("overwrite").parquet(job_path(spark, data_dir, "panel_quarantine"))
    out = job_path(spark, data_dir, "tile_panel")
    build_tile_panel(spark, data_dir).write.mode("overwrite").partitionBy("year").parquet(out)
    stored = spark.read.parquet(out).withColumn("year", F.col("year").cast("int")).select(*PANEL_COLUMNS)
    dup = stored.groupBy("tile", "year").count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise RuntimeError("panel has a repeated (tile, year)")
    return stored


def panel_latest_year(spark: SparkSession, data_dir: str) -> int:
    """Greatest year of the panel: the greatest year holding a valid delivery."""
    s = read_table(spark, data_dir, "tile_snapshots")
    return valid_snapshots(s).agg(F.max("year")).first()[0]


def at_latest_year(df: DataFrame, time: str = "year") -> DataFrame:
    """Rows at the single greatest ``time`` over the whole frame (not each key's own latest).

    An equi-join to the one-row maximum; both sides share the frame's exchanges.
    """
    m = df.agg(F.max(time).alias("_latest"))
    return df.join(F.broadcast(m), F.col(time) == F.col("_latest")).drop("_latest")


# ------------------------------------------------------------------ per-tile views
def with_area_lag(panel: DataFrame, key: str = "tile", time: str = "year", col: str = "panel_area_m2") -> DataFrame:
    """Adds lag_year and panel_area_lag1: the value at the key's previous observed time."""
    w = Window.partitionBy(key).orderBy(time)
    return panel.withColumn("lag_year", F.lag(time, 1).over(w)).withColumn("panel_area_lag1", F.lag(col, 1).over(w))


def tile_area_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _panel(spark, data_dir).select("tile", "year", "panel_area_m2")
    return with_area_lag(p).select("tile", "year", F.col("lag_year").cast("int"), "panel_area_lag1")


def tile_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based tile codes in binary string order over all delivered tiles."""
    from heliotile.operators.ordering import dense_codes

    return dense_codes(read_table(spark, data_dir, "tile_snapshots"), "tile", "code")


def new_tiles(spark: SparkSession, data_dir: str, before: int = 2020, after: int = 2022) -> DataFrame:
    """Panel rows of year ``after`` whose tile has no row in year ``before``."""
    p = _panel(spark, data_dir)
    prior = p.where(F.col("year") == before).select("tile")
    return p.where(F.col("year") == after).join(prior, "tile", "left_anti").select(
        "tile", "year", "total_rooftops", "panel_area_m2", "district_number"
    )


def balanced_rows(p: DataFrame) -> DataFrame:
    """Rows of tiles observed in every distinct panel year (relational division)."""
    per_tile = p.groupBy("tile").agg(F.count_distinct("year").alias("_n"))
    total = p.agg(F.count_distinct("year").alias("_n"))
    full = per_tile.join(F.broadcast(total), "_n").select("tile")
    return p.join(full, "tile", "left_semi")


def balanced_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_rows(_panel(spark, data_dir).select("tile", "year", "panel_area_m2"))


def require_period_tiles(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Tiles with no panel row in ``year``, with their row count and year span."""
    p = _panel(spark, data_dir)
    g = p.groupBy("tile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max(F.when(F.col("year") == year, 1).otherwise(0)).alias("_has"),
    )
    return g.where(F.col("_has") == 0).select("tile", "rows", "first_year", "last_year")


def filter_panel(panel: DataFrame, years: list[int], districts: list[str], status: str = "with") -> DataFrame:
    """Year IN years AND district IN districts AND solar status ('all', 'with', 'without')."""
    if not years or not districts:
        return panel.where(F.lit(False))
    cond = F.col("year").isin(*years) & F.col("district_number").isin(*districts)
    has = F.coalesce(F.col("panel_area_m2") > 0, F.lit(False))
    if status == "with":
        cond = cond & has
    elif status == "without":
        cond = cond & ~has
    elif status != "all":
        raise ValueError(f"unknown status {status!r}")
    return panel.where(cond)


def panel_filter(
    spark: SparkSession,
    data_dir: str,
    years: list[int] | None = None,
    districts: list[str] | None = None,
    status: str = "with",
) -> DataFrame:
    years = [2018, 2020, 2022] if years is None else years
    districts = [f"{d:02d}" for d in range(1, 10)] if districts is None else districts
    return filter_panel(_panel(spark, data_dir), years, districts, status).select(
        "tile", "year", "district_number", "panel_area_m2"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, nulls, rows) for every column, in one pass."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.select(
        F.col("__rows").cast("bigint").alias("rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls")) for c in cols])).alias("s"),
    ).select("s.column_name", "s.nulls", "rows")


def panel_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(build_tile_panel(spark, data_dir))


def approx_area_quantiles(
    spark: SparkSession, data_dir: str, probs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.995), accuracy: int = 10000
) -> DataFrame:
    """Per year, approximate quantiles of panel area (rank error at most n / accuracy)."""
    p = _panel(spark, data_dir).where(F.col("panel_area_m2").isNotNull())
    g = p.groupBy("year").agg(F.percentile_approx("panel_area_m2", list(probs), accuracy).alias("_v"))
    return g.select(
        "year",
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"), F.col("_v").alias("value"))),
    ).select("year", F.col("q").cast("double"), F.col("value").cast("double"))


def district_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and year: roof and panel totals and tile means of population, unemployment and age."""
    p = _panel(spark, data_dir)
    return p.groupBy("district_number", "year").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.coalesce(F.sum("total_rooftops"), F.lit(0)).cast("bigint").alias("total_rooftops"),
        F.coalesce(F.sum("rooftops_without_solar"), F.lit(0)).cast("bigint").alias("rooftops_without_solar"),
        F.coalesce(F.sum("square_meters_with_solar_m2"), F.lit(0.0)).alias("square_meters_with_solar_m2"),
        F.coalesce(F.sum("panel_area_m2"), F.lit(0.0)).alias("panel_area_m2"),
        F.avg("total_population").alias("mean_total_population"),
        F.avg("unemployment_rate").alias("mean_unemployment_rate"),
        F.avg("average_age").alias("mean_average_age"),
    )


def top_districts(panel: DataFrame, k: int = 10) -> DataFrame:
    """Districts of the latest panel year by total panel area, largest first, ties by number."""
    latest = at_latest_year(panel)
    g = latest.groupBy("district_number").agg(
        F.coalesce(F.sum("panel_area_m2"), F.lit(0.0)).alias("total_panel_area_m2"),
        F.count(F.lit(1)).alias("tiles"),
        F.avg("total_population").alias("mean_total_population"),
    )
    top = g.orderBy(F.col("total_panel_area_m2").desc(), F.col("district_number").asc()).limit(k)
    # k rows at most: numbering them in one task is bounded by k
    w = Window.orderBy(F.col("total_panel_area_m2").desc(), F.col("district_number").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "district_number", "total_panel_area_m2", "tiles", "mean_total_population",
    )


def top_districts_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten districts with the most installed panel area in the latest panel year."""
    return top_districts(build_tile_panel(spark, data_dir))


def yearly_dense_panel(spark: SparkSession, data_dir: str, start: int = 2003, end: int = 2024) -> DataFrame:
    """Every tile and calendar year in [start, end]; gaps filled on the line between the nearest
    known values of the same tile, edges by the nearest known value."""
    cols = ["panel_area_m2", "unemployment_rate", "average_age", "total_population"]
    p = _panel(spark, data_dir).select("tile", "year", *cols)
    grid = p.select("tile").distinct().select("tile", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("year"))
    obs = p.withColumn("_obs", F.lit(True))
    d = grid.join(obs, ["tile", "year"], "left")
    back = Window.partitionBy("tile").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.partitionBy("tile").orderBy("year").rowsBetween(0, Window.unboundedFollowing)
    out = [F.col("tile"), F.col("year"), F.coalesce(F.col("_obs"), F.lit(False)).alias("observed")]
    for c in cols:
        known_year = F.when(F.col(c).isNotNull(), F.col("year"))
        py = F.last(known_year, ignorenulls=True).over(back)
        pv = F.last(F.col(c), ignorenulls=True).over(back)
        ny = F.first(known_year, ignorenulls=True).over(fwd)
        nv = F.first(F.col(c), ignorenulls=True).over(fwd)
        d = d.withColumn(f"_{c}_py", py).withColumn(f"_{c}_pv", pv).withColumn(f"_{c}_ny", ny).withColumn(f"_{c}_nv", nv)
        PY, PV, NY, NV = (F.col(f"_{c}_{s}") for s in ("py", "pv", "ny", "nv"))
        filled = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(PV.isNotNull() & NV.isNotNull() & (NY != PY), PV + (NV - PV) * (F.col("year") - PY) / (NY - PY))
            .when(PV.isNotNull(), PV)
            .otherwise(NV)
        )
        out.append(filled.cast("double").alias(c))
    return d.select(*out)


def panel_area_value_counts(model: DataFrame) -> DataFrame:
    """Frequency of each panel area value with its share of rows."""
    g = model.groupBy("panel_area_m2").agg(F.count(F.lit(1)).alias("count"))
    total = model.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    return g.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").select(
        "panel_area_m2", "count", (F.col("count") / F.col("_n")).alias("share")
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests.
TILE_LABEL_CODES_SQL = """
SELECT tile, CAST(row_number() OVER (ORDER BY tile COLLATE "C") - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT tile FROM tile_snapshots)
"""
