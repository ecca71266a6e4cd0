"""Saved results follow the data, and tables may be folders of part files."""

from pyspark.sql import functions as F

from heliotile.plans.forecast import area_timeline, recursive_forecast
from heliotile.plans.inputs import Inputs
from heliotile.plans.raster import pixels_of
from heliotile.session import content_key
from heliotile.streaming.upsert import snapshot_stream_upsert


def test_a_changed_value_gives_a_new_forecast(spark, small_dir):
    history = Inputs(spark, small_dir).model
    changed = history.withColumn("unemployment_rate", F.col("unemployment_rate") + 10)
    assert content_key(history) == content_key(history.repartition(3)) != content_key(changed)
    target = history.agg(F.max("year")).first()[0] + 1
    total = lambda h: recursive_forecast(h, target).agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    first = total(history)
    assert total(changed) != first
    assert total(history) == first


def test_timeline_starts_at_the_first_panel_year(spark, small_dir):
    first = Inputs(spark, small_dir).panel.agg(F.min("year")).first()[0]
    assert area_timeline(spark, small_dir).agg(F.min("year")).first()[0] == first


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/tile_snapshots.parquet").repartition(3).write.parquet(str(tmp_path / "tile_snapshots.parquet"))
    from_folder = snapshot_stream_upsert(spark, str(tmp_path))
    from_file = snapshot_stream_upsert(spark, small_dir)
    assert from_file.count() > 0
    assert from_folder.exceptAll(from_file).count() == from_file.exceptAll(from_folder).count() == 0


def test_pixels_are_read_in_row_order(spark):
    tile = spark.sql("select 1L area_id, 0 i, 0 j, now() fetched_at, 0D xmin, 2D xmax, 0D ymin, 2D ymax, 2 width, 2 height, X'0102030405060708FF0A0B0C' body")
    found = [(r.px, r.py, r.x, r.y, r.r, r.g, r.b) for r in pixels_of(tile).orderBy("py", "px").collect()]
    assert found == [(0, 0, 0.5, 1.5, 1, 2, 3), (1, 0, 1.5, 1.5, 4, 5, 6), (0, 1, 0.5, 0.5, 7, 8, 255), (1, 1, 1.5, 0.5, 10, 11, 12)]
