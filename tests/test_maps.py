"""The district map layer against a pandas roll-up of the built panel, and its GeoJSON output."""

from __future__ import annotations

import glob
import json

import pytest

from heliotile.plans import maps
from heliotile.plans.panel import build_tile_panel
from heliotile.session import output_path, run_key
from heliotile.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_layer_matches_panel_rollup(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = maps.district_map_layer(spark, d).toPandas().set_index("feature_index")
    panel = build_tile_panel(spark, d).toPandas()
    latest = panel[panel["year"] == panel["year"].max()]
    sums = latest.groupby("district_number")["panel_area_m2"].sum(min_count=1)
    layer = read_table(spark, d, "districts").toPandas()
    areal = layer[layer["geom_type"].isin(["Polygon", "MultiPolygon"])]
    assert sorted(got.index) == sorted(areal["feature_index"])
    for _, r in areal.iterrows():
        num = "N/A" if r["sb_nummer"] is None else str(r["sb_nummer"]).strip().zfill(2)
        want = sums.get(num)
        want = 0.0 if want is None or want != want else float(want)
        assert got.loc[r["feature_index"], "district_number"] == num
        assert got.loc[r["feature_index"], "metric_value"] == pytest.approx(want, rel=1e-9, abs=1e-9)
    files = glob.glob(output_path(spark, "district_map_layer", run_key(d, None, "panel_area_m2")) + "/part-*")
    feats = [json.loads(line) for f in files for line in open(f)]
    assert len(feats) == len(areal)
    for f in feats:
        lon, lat = f["geometry"]["coordinates"][0][0] if f["geometry"]["type"] == "Polygon" else f["geometry"]["coordinates"][0][0][0]
        assert -180 <= lon <= 180 and -90 <= lat <= 90


def test_unknown_metric_is_refused(spark, small_dir):
    with pytest.raises(ValueError):
        maps.district_map_layer(spark, small_dir, metric="not_a_measure")
