"""Forecast recursion and gate search against brute-force versions on small made-up histories."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from heliotile.functions import scoring as SC
from heliotile.plans import forecast as FC

FEATS = FC.TREND_FEATURES


def _history(spark):
    # three made-up tiles: a steady one, one whose unemployment trend runs into the clamp, one with one row
    rows = []
    for k, year in enumerate([2018, 2020, 2022]):
        rows.append(("a", year, 10 + k, 100.0 + 5 * k, 40.0 + k, 500.0, 300.0, 1000.0 + 10 * k, 5.0 + 0.5 * k, 0.6, 1500.0 - 100 * k, float(k), 20.0 * k))
        rows.append(("b", year, 20, 100.0, 58.0 + 1.5 * k, 400.0, 200.0, 900.0, 1.0 - 0.6 * k, 0.5, 1500.0 - 100 * k, None, 10.0 + k))
    rows.append(("c", 2022, 5, 50.0, 30.0, 100.0, 50.0, 200.0, 4.0, 0.7, 1300.0, 2.0, 7.0))
    schema = ("tile string, year int, total_rooftops int, panel_area_lag1 double, average_age double, elderly_population double, "
              "young_population double, total_population double, unemployment_rate double, employed double, pv_price double, "
              "ev_points_164m double, panel_area_m2 double")
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", "0 as tile_encoded", "'01' as district_number"), rows


def _brute_force(rows, target, adjustments, gate):
    """Refit every feature on the history plus appended projections, year by year (numpy polyfit)."""
    cols = ["tile", "year", "total_rooftops", "panel_area_lag1", *FEATS[:4], "unemployment_rate", "employed", "pv_price", "ev_points_164m", "panel_area_m2"]
    hist = [dict(zip(cols, r)) for r in rows]
    base = max(r["year"] for r in hist)
    out = {}
    last_pred = {}
    for year in range(base + 1, target + 1):
        latest_year = max(r["year"] for r in hist)
        new_rows = []
        for r in [r for r in hist if r["year"] == latest_year]:
            t = r["tile"]
            own = [h for h in hist if h["tile"] == t]
            row = dict(r)
            row["year"] = year
            for f in FEATS:
                pts = [(h["year"], h[f]) for h in own if h[f] is not None]
                if len(own) >= 2 and len(pts) >= 2:
                    xs, ys = zip(*pts)
                    slope, icpt = np.polyfit(np.array(xs, float) - base, np.array(ys, float), 1)
                    v = icpt + slope * (year - base)
                    if year == target and f in adjustments:
                        kind, val = adjustments[f]
                        v = v + val if kind == "absolute" else v * (1 + val / 100)
                    lo, hi = SC.CLAMPS.get(f, SC.DEFAULT_CLAMP)
                    v = max(v, lo) if lo is not None else v
                    v = min(v, hi) if hi is not None else v
                    row[f] = v
            lag = last_pred.get(t, r["panel_area_m2"] if len(own) >= 2 else r["panel_area_lag1"])
            z = SC.FIXED_INTERCEPT + SC.FIXED_LAG * lag + SC.FIXED_UNEMPLOYMENT * row["unemployment_rate"] + SC.FIXED_ROOFTOPS * row["total_rooftops"]
            p = 1 / (1 + math.exp(-z))
            size = SC.FIXED_SIZE_LAG * lag + row["total_rooftops"]
            high, low, boost = gate
            g = (p + boost) * size if p > high else (0.0 if p < low else p * size)
            row["panel_area_m2"] = g
            last_pred[t] = g
            out[(t, year)] = (row, p, g)
            new_rows.append(row)
        hist += new_rows
    return out


def test_recursive_forecast_equals_refitting(spark):
    df, rows = _history(spark)
    adj = {"unemployment_rate": ("absolute", 2.0)}
    got = FC.recursive_forecast(df, 2025, adj, gate=SC.DASHBOARD_GATE, run_name="test").collect()
    plain = _brute_force(rows, 2025, {}, SC.DASHBOARD_GATE)
    adjusted = _brute_force(rows, 2025, adj, SC.DASHBOARD_GATE)
    assert len(got) == 2 * len(plain)
    for r in got:
        row, p, g = (adjusted if r["scenario"] == "adjusted" else plain)[(r["tile"], r["year"])]
        for f in FEATS:
            want = row[f]
            assert (r[f] is None and want is None) or abs(r[f] - want) < 1e-6, (r["tile"], r["year"], f, r[f], want)
        assert abs(r["predicted_adoption_prob"] - p) < 1e-9
        assert abs(r["predicted_panel_area_m2"] - g) < 1e-6


def test_forecast_rejects_target_not_after_history(spark):
    df, _ = _history(spark)
    try:
        FC.recursive_forecast(df, 2022)
    except ValueError:
        return
    raise AssertionError("a target year inside the history must fail")


def test_gate_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    n = 300
    ps = rng.uniform(0, 1, n).round(2)  # rounded so that many p fall exactly on thresholds
    sizes = rng.uniform(0, 50, n)
    ys = np.where(rng.uniform(0, 1, n) < 0.5, 0.0, rng.uniform(0, 60, n))
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(ps, sizes, ys)], "p double, size double, panel_area_m2 double")
    got = {(r["high"], r["low"], r["boost"]): (r["mae"], r["rank"]) for r in FC.gate_search(df).collect()}
    want = []
    for h, lo, b in itertools.product(FC.GATE_HIGHS, FC.GATE_LOWS, FC.GATE_BOOSTS):
        if not lo < h:
            continue
        pred = np.where(ps > h, (ps + b) * sizes, np.where(ps < lo, 0.0, ps * sizes))
        mae = float(np.mean(np.abs(np.log1p(np.maximum(pred, 1e-6)) - np.log1p(ys))))
        want.append((mae, h, lo, b))
    assert len(got) == len(want) == 360
    for mae, h, lo, b in want:
        assert abs(got[(h, lo, b)][0] - mae) < 1e-9
    best = min(want)
    assert got[(best[1], best[2], best[3])][1] == 1


def test_reports_build_the_model_table_once(spark, monkeypatch):
    table, rows = _history(spark)
    built = []

    class Inputs:
        def __init__(self, *_):
            built.append(self)
            self.model = self.panel = table

    monkeypatch.setattr("heliotile.plans.inputs.Inputs", Inputs)
    areas = {year: sum(r[-1] for r in rows if r[1] == year) for year in (2018, 2020, 2022)}
    timeline = {r.year: r for r in FC.area_timeline(spark, "made-up").collect()}
    assert len(built) == 1 and sorted(timeline) == list(range(2018, 2026))
    assert {y: r.actual_area for y, r in timeline.items() if r.actual_area is not None} == areas
    trajectory = {(r.kind, r.year): r.total_area for r in FC.district_trajectory(spark, "made-up").collect()}
    assert len(built) == 2
    expected = {("actual", y): a for y, a in areas.items()} | {("forecast", y): timeline[y].baseline_area for y in (2023, 2024, 2025)}
    assert trajectory == pytest.approx(expected)
