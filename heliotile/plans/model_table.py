"""The model table (training rows) and the preparation and report queries over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.operators import ordering as O
from heliotile.operators import stats as ST
from heliotile.plans.panel import at_latest_year, with_area_lag
from heliotile.session import job_path

REQUIRED_YEAR = 2020
MODEL_COLUMNS = [
    "tile", "year", "tile_encoded", "total_rooftops", "unemployment_rate", "average_age",
    "elderly_population", "young_population", "total_population", "employed", "pv_price",
    "panel_area_lag1", "ev_count_164m", "ev_points_164m", "panel_area_m2", "has_solar", "district_number",
]
# Rows missing any of these are dropped from the model table.
REQUIRED_COLUMNS = [
    "total_rooftops", "unemployment_rate", "average_age", "elderly_population", "young_population",
    "total_population", "employed", "pv_price", "panel_area_lag1", "panel_area_m2",
]
# The twelve features of the two-stage model and of the forecasts.
FEATURES = [
    "year", "tile_encoded", "total_rooftops", "unemployment_rate", "average_age", "elderly_population",
    "young_population", "total_population", "employed", "pv_price", "panel_area_lag1", "ev_points_164m",
]
DESCRIBED_COLUMNS = [
    "total_rooftops", "unemployment_rate", "average_age", "elderly_population", "young_population",
    "total_population", "employed", "pv_price", "panel_area_lag1", "ev_points_164m", "panel_area_m2",
]
CORRELATED_COLUMNS = ["year", *DESCRIBED_COLUMNS]
TREND_FEATURES = [
    "average_age", "elderly_population", "young_population", "total_population",
    "unemployment_rate", "employed", "pv_price", "ev_points_164m",
]
SCALED_FEATURES = [
    "total_rooftops", "unemployment_rate", "average_age", "elderly_population", "young_population",
    "total_population", "employed", "pv_price", "panel_area_lag1", "ev_points_164m",
]


def tiles_lacking(panel: DataFrame, year: int = REQUIRED_YEAR) -> DataFrame:
    """Tiles of the panel with no row in ``year``."""
    return panel.select("tile").distinct().join(panel.where(F.col("year") == year).select("tile"), "tile", "left_anti")


def model_table(panel: DataFrame, prices: DataFrame, ev: DataFrame, required_year: int = REQUIRED_YEAR) -> DataFrame:
    """Complete tiles with tile code, previous area, module price and EV features.

    Tiles with no row in ``required_year`` are removed; codes are assigned to the
    surviving tiles, and only then are incomplete rows dropped.
    """
    keep = panel.where(F.col("year") == required_year).select("tile")
    p = panel.join(keep, "tile", "left_semi")
    codes = O.dense_codes(p, "tile", "tile_encoded")
    p = with_area_lag(p)
    price = prices.select("year", F.col("price_per_kwp_eur").cast("double").alias("pv_price"))
    m = (
        p.join(codes, "tile")
        .join(price, "year", "left")
        .join(ev, ["tile", "year"], "left")
        .withColumn("has_solar", F.when(F.col("panel_area_m2") > 0, 1).otherwise(0).cast("int"))
    )
    m = m.dropna(subset=REQUIRED_COLUMNS)
    return m.select(
        "tile", F.col("year").cast("int"), F.col("tile_encoded").cast("int"), "total_rooftops",
        "unemployment_rate", "average_age", "elderly_population", "young_population", "total_population",
        "employed", "pv_price", "panel_area_lag1",
        F.coalesce("ev_count_164m", F.lit(0)).cast("bigint").alias("ev_count_164m"),
        F.coalesce("ev_points_164m", F.lit(0)).cast("bigint").alias("ev_points_164m"),
        "panel_area_m2", "has_solar", "district_number",
    )


def _inputs(spark: SparkSession, data_dir: str):
    from heliotile.plans.inputs import Inputs

    return Inputs(spark, data_dir)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).model


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(spark, data_dir)


def write_model_table(rows: DataFrame, out: str) -> DataFrame:
    """Write model rows to ``out``, one folder per year, and return the written table."""
    rows.write.mode("overwrite").partitionBy("year").parquet(out)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(out)
    return stored.select(*MODEL_COLUMNS)


def run_build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model table (partitioned by year) and the list of tiles removed for lacking
    the required year; return the written table."""
    inp = _inputs(spark, data_dir)
    tiles_lacking(inp.panel).write.mode("overwrite").parquet(job_path(spark, data_dir, "tiles_removed"))
    rows = model_table(inp.panel, inp.table("pv_prices"), inp.ev)
    return write_model_table(rows, job_path(spark, data_dir, "model_table"))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows of the single latest year over the whole table."""
    m = model_rows(spark, data_dir)
    return at_latest_year(m).select("tile", "year", "panel_area_m2", "panel_area_lag1", "ev_points_164m")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_rows(spark, data_dir)
    return m.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.lit(len(m.columns)).cast("int").alias("column_count"),
        F.min("year").cast("int").alias("min_year"),
        F.max("year").cast("int").alias("max_year"),
        F.count_distinct("tile").cast("bigint").alias("distinct_tiles"),
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.describe(model_rows(spark, data_dir), DESCRIBED_COLUMNS)


def panel_area_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_rows(spark, data_dir)
    g = m.groupBy("panel_area_m2").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    total = m.agg(F.count(F.lit(1)).alias("_n"))
    return g.join(F.broadcast(total), how="inner", on=F.lit(True)).select(
        "panel_area_m2", "count", (F.col("count") / F.col("_n")).alias("share")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.correlations(model_rows(spark, data_dir), CORRELATED_COLUMNS)


def tile_feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.group_trends(model_rows(spark, data_dir), "tile", "year", TREND_FEATURES)


def with_temporal_split(m: DataFrame) -> DataFrame:
    """Adds split: 'test' for the greatest year, 'validation' for the second, 'train' otherwise."""
    years = m.select("year").distinct()
    # one row per distinct year: a handful of rows in one task
    ranked = years.select("year", F.dense_rank().over(Window.orderBy(F.col("year").desc())).alias("_r"))
    split = F.when(F.col("_r") == 1, "test").when(F.col("_r") == 2, "validation").otherwise("train")
    return m.join(F.broadcast(ranked.select("year", split.alias("split"))), "year")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_temporal_split(model_rows(spark, data_dir)).select("tile", "year", "split")


def ordered_split(spark: SparkSession, data_dir: str, train_fraction: float = 0.8) -> DataFrame:
    m = model_rows(spark, data_dir).select("tile", "year")
    return O.ordered_split(m, [F.col("tile").asc(), F.col("year").asc()], train_fraction).select("tile", "year", "split")


def random_holdout(spark: SparkSession, data_dir: str, test_share: float = 0.1, seed: int = 42) -> DataFrame:
    m = model_rows(spark, data_dir).select("tile", "year")
    return O.random_holdout(m, ["tile", "year"], test_share, seed).select("tile", "year", "split")


def sample_tiles(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    m = model_rows(spark, data_dir)
    return O.sample_rows(m, ["tile", "year"], n, seed).select("tile", "year", "panel_area_m2")


def quantile_trim(spark: SparkSession, data_dir: str, q: float = 0.995) -> DataFrame:
    """Model rows with panel area at or below its exact q-quantile (q = 1 keeps all)."""
    m = model_rows(spark, data_dir)
    cut = ST.quantile_cut(m, "panel_area_m2", q)
    return m.join(F.broadcast(cut), F.col("panel_area_m2") <= F.col("cut")).select("tile", "year", "panel_area_m2", "cut")


def district_rollup(m: DataFrame) -> DataFrame:
    """District-by-year training rows: summed roof, lag and population measures (populations
    are repeated on each tile and summed as repeated), averaged rates and price, and
    the log of the summed area."""
    return m.groupBy("district_number", "year").agg(
        F.sum("total_rooftops").cast("bigint").alias("total_rooftops"),
        F.sum("panel_area_m2").alias("panel_area_m2"),
        F.sum("panel_area_lag1").alias("panel_area_lag1"),
        F.sum("total_population").alias("total_population"),
        F.sum("young_population").alias("young_population"),
        F.sum("elderly_population").alias("elderly_population"),
        F.avg("unemployment_rate").alias("unemployment_rate"),
        F.avg("average_age").alias("average_age"),
        F.avg("employed").alias("employed"),
        F.avg("pv_price").alias("pv_price"),
    ).withColumn("log_area", F.log1p("panel_area_m2"))


def district_training_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_rollup(model_rows(spark, data_dir))


def scaled_features(m: DataFrame, features: list[str] = SCALED_FEATURES) -> DataFrame:
    """(tile, year, feature, minmax, zscore) fitted on 'train' rows of the temporal split."""
    s = with_temporal_split(m)
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd")]
    fit = s.where(F.col("split") == "train").agg(*aggs)
    j = s.join(F.broadcast(fit), how="inner", on=F.lit(True))
    structs = []
    for c in features:
        x = F.col(c).cast("double")
        lo, hi, mu, sd = (F.col(f"{c}__{k}") for k in ("min", "max", "mean", "sd"))
        mm = F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))
        z = F.when(sd == 0, F.lit(0.0)).otherwise((x - mu) / sd)
        structs.append(F.struct(F.lit(c).alias("feature"), mm.alias("minmax"), z.alias("zscore")))
    return j.select("tile", "year", F.inline(F.array(*structs)))


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_features(model_rows(spark, data_dir))


SEQUENCE_STEP_COLUMNS = ["panel_area_m2", "unemployment_rate", "average_age", "total_population"]


def sequence_windows(m: DataFrame, length: int = 3, step_cols: list[str] = SEQUENCE_STEP_COLUMNS) -> DataFrame:
    """(tile, target_year, steps, target): the ``length`` rows before each row, oldest first."""
    w = Window.partitionBy("tile").orderBy("year").rowsBetween(-length, -1)
    step = F.array(*[F.col(c).cast("double") for c in step_cols])
    s = m.select("tile", "year", "panel_area_m2", F.collect_list(step).over(w).alias("steps"))
    return s.where(F.size("steps") == length).select(
        "tile", F.col("year").alias("target_year"), "steps", F.col("panel_area_m2").alias("target")
    )


def tile_sequence_windows(spark: SparkSession, data_dir: str, length: int = 3) -> DataFrame:
    return sequence_windows(model_rows(spark, data_dir), length)
