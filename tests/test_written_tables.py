"""Jobs leave their tables, quarantines and layers under the output folder, one set per data folder."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from heliotile.plans import districts, forecast, indicators, model_table, panel, raster, stations
from heliotile.session import job_path


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_panel_job_writes_by_year_and_repeats_nothing(spark, small_dir):
    first = panel.run_build_tile_panel(spark, small_dir).collect()
    again = panel.run_build_tile_panel(spark, small_dir)
    assert sorted(map(str, first)) == sorted(map(str, again.collect()))
    assert again.count() == again.select("tile", "year").distinct().count()
    _same(again, panel.build_tile_panel(spark, small_dir))
    assert {f"year={r.year}" in "".join(again.inputFiles()) for r in again.select("year").distinct().collect()} == {True}


def test_panel_job_states_why_rows_were_left_out(spark, small_dir):
    panel.run_build_tile_panel(spark, small_dir)
    q = spark.read.parquet(job_path(spark, small_dir, "panel_quarantine"))
    wrong = (F.col("panel_area_m2") < 0) | (F.col("rooftops_without_solar") > F.col("total_rooftops"))
    raw = spark.read.parquet(f"{small_dir}/tile_snapshots.parquet")
    assert q.count() == raw.where(wrong).count() and q.where(F.col("reason").isNull()).count() == 0


def test_district_indicator_and_station_tables_are_written(spark, small_dir):
    _same(districts.run_assign_tile_districts(spark, small_dir), districts.assign_tile_districts(spark, small_dir))
    _same(indicators.run_clean_indicator_sheets(spark, small_dir), indicators.clean_indicator_sheets(spark, small_dir))
    kept = stations.run_clean_charging_stations(spark, small_dir)
    _same(kept, stations.clean_charging_stations(spark, small_dir))
    q = spark.read.parquet(job_path(spark, small_dir, "station_quarantine"))
    assert q.join(kept, "station_id").count() == 0 and q.where(~F.col("reason").isin("coordinates", "date")).count() == 0


def test_model_table_is_written_with_station_features_and_removed_tiles(spark, small_dir):
    m = model_table.run_build_model_table(spark, small_dir)
    rows = m.collect()
    gone = spark.read.parquet(job_path(spark, small_dir, "tiles_removed"))
    assert m.join(gone, "tile").count() == 0
    ev = stations.run_ev_proximity_features(spark, small_dir)
    stored = spark.read.parquet(job_path(spark, small_dir, "model_table")).select(*m.columns)
    assert stored.count() == len(rows)
    keys = ["tile", "year", "ev_count_164m", "ev_points_164m"]
    assert stored.select(*keys).exceptAll(ev.select(*keys)).count() == 0


def test_forecast_table_and_ordered_csv(spark, small_dir):
    fc = forecast.run_scenario_forecast(spark, small_dir)
    assert fc.count() == fc.select("scenario", "tile", "year").distinct().count() > 0
    export = forecast.run_forecast_export(spark, small_dir)
    csv = spark.read.option("header", True).csv(job_path(spark, small_dir, "forecast_export"))
    assert csv.columns == export.columns and len(csv.inputFiles()) == 1
    assert [int(r.position) for r in csv.collect()] == list(range(1, export.count() + 1))
    preview = spark.read.option("header", True).csv(job_path(spark, small_dir, "forecast_preview"))
    assert preview.count() == min(100, export.count())


def test_mosaic_is_written_per_area_and_short_bodies_are_reported(spark, small_dir, tmp_path):
    m = raster.raster_mosaic(spark, small_dir)
    areas = {r.area_id for r in m.select("area_id").distinct().collect()}
    assert areas and all(any(f"area_id={a}/" in f for f in m.inputFiles()) for a in areas)
    raw = spark.read.parquet(f"{small_dir}/raster_responses.parquet")
    cut = raw.withColumn("body", F.when(F.col("status") == 200, F.substring("body", 1, 5)).otherwise(F.col("body")))
    cut.write.parquet(f"{tmp_path}/raster_responses.parquet")
    assert raster.raster_mosaic(spark, str(tmp_path)).count() == 0
    short = spark.read.parquet(job_path(spark, str(tmp_path), "short_tiles"))
    assert short.count() > 0 and {r.reason for r in short.select("reason").distinct().collect()} == {"short_body"}
