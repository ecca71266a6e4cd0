"""Adoption of solar panels on small made-up panels."""

from __future__ import annotations

import numpy as np
import pytest

from heliotile.plans.adoption import driver_effects, life_table


def test_life_table_counts_first_adoptions(spark):
    areas = {
        ("a", "01"): {2018: 0.0, 2020: 0.0, 2022: 5.0, 2024: 0.0},  # adopts once, then stays out
        ("b", "01"): {2018: 0.0, 2020: 4.0},
        ("c", "02"): {2018: 3.0, 2020: 0.0, 2022: 1.0},  # first seen with panels
        ("d", "02"): {2018: None, 2020: 0.0, 2022: 0.0, 2024: 0.0},
        ("e", "N/A"): {2022: 0.0},
    }
    rows = [(t, d, y, v) for (t, d), found in areas.items() for y, v in found.items()]
    found = life_table(spark.createDataFrame(rows, "tile string, district_number string, year int, panel_area_m2 double"))
    got = {(r.district_number, r.year): (r.at_risk, r.adopters, r.adoption_rate, r.share_without) for r in found.collect()}
    assert got == {
        ("01", 2020): (2, 1, 0.5, 0.5), ("01", 2022): (1, 1, 1.0, 0.0),
        ("02", 2022): (1, 0, 0.0, 1.0), ("02", 2024): (1, 0, 0.0, 1.0),
        (None, 2020): (2, 1, 0.5, 0.5), (None, 2022): (2, 1, 0.5, 0.25), (None, 2024): (1, 0, 0.0, 0.25),
    }


SCHEMA = "tile string, year int, district_number string, a double, b double, twice double, fixed double, outcome double"


def test_effects_equal_a_fit_with_all_constants(spark):
    random = np.random.default_rng(4)
    rows = []
    for t in range(40):
        for y in range(2018, 2024):
            if random.random() < 0.7:  # not every tile is seen every year
                a, b = (random.normal(size=2) + t / 10).tolist()
                # a tile's district may change
                rows.append((f"t{t}", y, f"{(t + y // 2022) % 6}", a, 1000 * b, 2 * a, float(t), 3 * a - b + t + y % 3 + float(random.normal())))
    found = {r.driver: r for r in driver_effects(spark.createDataFrame([*rows, ("t1", 2030, "1", None, 1.0, 1.0, 1.0, 1.0)], SCHEMA), ["a", "b", "twice", "fixed"]).collect()}
    tiles, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})[1:]
    full = np.array([[r[3], r[4], *(r[0] == t for t in tiles), *(r[1] == y for y in years)] for r in rows], dtype=float)
    y = np.array([r[7] for r in rows])
    inverse = np.linalg.inv(full.T @ full)
    effects = inverse @ full.T @ y
    scores = full * (y - full @ effects)[:, None]
    groups = [scores[[r[2] == d for r in rows]].sum(axis=0) for d in {r[2] for r in rows}]
    errors = np.sqrt(np.diag(inverse @ sum(np.outer(g, g) for g in groups) @ inverse))
    for k, name in enumerate(["a", "b"]):
        assert (found[name].effect, found[name].std_error) == (pytest.approx(effects[k], rel=1e-8), pytest.approx(errors[k], rel=1e-6))
    assert [found[n].effect for n in ("twice", "fixed")] == [None, None]  # explained by a, and by the tiles
    assert all(r.rows == len(rows) for r in found.values())
    assert [r.effect for r in driver_effects(spark.createDataFrame([], SCHEMA), ["a", "b"]).collect()] == [None, None]
