"""Panel upserts: batching, reruns and late corrections give the latest valid delivery."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from heliotile.streaming import upsert as U

SCHEMA = ("tile string, year int, total_rooftops int, rooftops_without_solar int, square_meters_with_solar_m2 double, "
          "square_meters_without_solar_m2 double, panel_area_m2 double, tile_centroid_lat double, tile_centroid_lon double, "
          "source_file string, ingested_at timestamp")


def _rows():
    t0 = dt.datetime(2024, 1, 1)
    # made-up deliveries: a batch, a repeated row, a late correction older than the current row,
    # a newer correction, and an invalid row (negative area) that must not enter
    return [
        ("t1", 2024, 10, 5, 1.0, 2.0, 3.0, 48.1, 11.5, "tiles_2024_b1.json", t0),
        ("t2", 2024, 10, 5, 1.0, 2.0, 0.0, 48.1, 11.6, "tiles_2024_b1.json", t0),
        ("t2", 2024, 10, 5, 1.0, 2.0, 0.0, 48.1, 11.6, "tiles_2024_b1.json", t0),
        ("t1", 2024, 10, 5, 1.0, 2.0, 9.0, 48.1, 11.5, "tiles_2024_fix.json", t0 + dt.timedelta(days=2)),
        ("t1", 2024, 10, 5, 1.0, 2.0, 7.0, 48.1, 11.5, "tiles_2024_b2.json", t0 + dt.timedelta(days=1)),
        ("t2", 2024, 10, 5, 1.0, 2.0, -4.0, 48.1, 11.6, "tiles_2024_b3.json", t0 + dt.timedelta(days=3)),
    ]


def test_batch_upsert_is_latest_and_rerunnable(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for batches in (1, 3):
        out = U.panel_snapshot_upsert_into(spark, df, f"{root}/b{batches}", batches)
        got = {(r["tile"], r["year"]): r["panel_area_m2"] for r in out.collect()}
        assert got == {("t1", 2024): 9.0, ("t2", 2024): 0.0}
    again = U.panel_snapshot_upsert_into(spark, df, f"{root}/b3", 3)
    assert again.count() == 2
    versions = U.PanelStore(spark, f"{root}/b3").committed_versions()
    assert len(versions) == len(U.PanelStore(spark, f"{root}/b3").committed_versions())
    assert spark.read.parquet(f"{root}/b3/quarantine").where(F.col("panel_area_m2") < 0).count() == 1


def test_changed_delivery_under_a_known_name_is_merged_again(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _rows()
    U.panel_snapshot_upsert_into(spark, spark.createDataFrame(rows, SCHEMA), root)
    # made-up second delivery of the same file: a lower area at the same time, a new tile and a new invalid row
    fix = rows[3]
    rows[3] = (*fix[:6], 8.0, *fix[7:])
    rows += [("t3", *fix[1:]), ("t4", *fix[1:6], -1.0, *fix[7:])]
    for _ in range(2):
        out = U.panel_snapshot_upsert_into(spark, spark.createDataFrame(rows, SCHEMA), root)
        assert {r.tile: r.panel_area_m2 for r in out.collect()} == {"t1": 8.0, "t2": 0.0, "t3": 9.0}
        assert sorted(r.tile for r in spark.read.parquet(f"{root}/quarantine").collect()) == ["t2", "t4"]
        versions = U.PanelStore(spark, root).committed_versions()
    assert len(versions) == 3  # two groups of files, then the changed one


def test_withdrawn_correction_brings_back_the_row_before_it(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = _rows()
    rows.append(("t9", 2023, *rows[0][2:]))

    def areas():
        found = U.panel_snapshot_upsert_into(spark, spark.createDataFrame(rows, SCHEMA), root).collect()
        return {(r.tile, r.year): r.panel_area_m2 for r in found}

    others = {("t2", 2024): 0.0, ("t9", 2023): 3.0}
    assert areas() == {("t1", 2024): 9.0, **others}
    before = U.PanelStore(spark, root).slots()
    correction = rows[3]
    rows[3] = (*correction[:6], -1.0, *correction[7:])  # made-up second delivery: the correction is now invalid
    assert areas() == {("t1", 2024): 7.0, **others}
    after = U.PanelStore(spark, root).slots()
    changed = [name for name in before if before[name] != after[name]]
    assert len(changed) == 1 and changed[0].startswith("y2024-")  # all other parts stay as they were
    rows[3] = ("t8", *correction[1:])  # the file now corrects another tile
    assert areas() == {("t1", 2024): 7.0, ("t8", 2024): 9.0, **others}


def test_stream_upsert_matches_batch(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{root}/deliveries"
    os.makedirs(src)
    pdf = df.toPandas()
    for k, (name, part) in enumerate(pdf.groupby("source_file", sort=True)):
        part.to_parquet(f"{src}/delivery{k}.parquet", index=False, coerce_timestamps="us")
    out = U.stream_upsert(spark, src, SCHEMA, f"{root}/state", file_glob="*.parquet")
    got = {(r["tile"], r["year"]): r["panel_area_m2"] for r in out.collect()}
    assert got == {("t1", 2024): 9.0, ("t2", 2024): 0.0}
    # a restart from the same checkpoint processes nothing new and keeps the result
    out2 = U.stream_upsert(spark, src, SCHEMA, f"{root}/state", file_glob="*.parquet")
    assert out2.count() == 2


def test_stream_merges_waiting_batches_together(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{root}/deliveries"
    os.makedirs(src)
    t0 = dt.datetime(2024, 1, 1)

    def deliver(days):
        # made-up deliveries: each raises the area of one tile and adds a tile of its own
        for k in days:
            rows = [(t, 2024, 10, 5, 1.0, 2.0, float(k), 48.1, 11.5, f"day{k}.json", t0 + dt.timedelta(days=k)) for t in ("t", f"t{k}")]
            spark.createDataFrame(rows, SCHEMA).toPandas().to_parquet(f"{src}/{k}.parquet", index=False, coerce_timestamps="us")

    def areas():
        out = U.stream_upsert(spark, src, SCHEMA, f"{root}/state")
        return {r.tile: r.panel_area_m2 for r in out.collect()}

    deliver(range(7))
    assert areas() == {"t": 6.0, **{f"t{k}": float(k) for k in range(7)}}
    store = U.PanelStore(spark, f"{root}/state")
    assert store.applied().count() == 7 and len(store.committed_versions()) == 4  # 1, 1, 2 and 3 batches

    # a stop before the last merge: two batches wait, as a new delivery comes
    merge, U.PanelStore.merge = U.PanelStore.merge, None
    deliver([7, 8])
    try:
        with pytest.raises(TypeError):
            areas()
    finally:
        U.PanelStore.merge = merge
    deliver([9])
    assert areas() == {"t": 9.0, **{f"t{k}": float(k) for k in range(10)}}
    assert store.applied().select("source_file").distinct().count() == 10 == store.applied().count()
