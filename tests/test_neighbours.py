"""Neighbour adoption against a plain loop over made-up tiles."""

import random

from heliotile.plans.neighbours import neighbour_adoption


def test_neighbour_adoption_equals_brute_force(spark):
    draw = random.Random(3)
    tiles = {f"tile_r{r}_c{c}": (r, c) for r in range(4) for c in range(8, 12)}
    panel = {
        (tile, year): draw.choice([None, 0.0, 0.0, 5.0, 12.5])
        for tile in [*tiles, "tile_r01_c9", "tile_x", "tile_r1_c9 "] for year in (2018, 2020, 2022, 2024) if draw.random() < 0.7
    }
    got = neighbour_adoption(spark.createDataFrame([(*k, v) for k, v in panel.items()], "tile string, year int, panel_area_m2 double"))
    found = {(r.tile, r.year): (r.neighbours, r.neighbour_adopters, r.neighbour_area_m2) for r in got.collect()}
    assert found.keys() == panel.keys()
    for tile, year in panel:
        areas = []
        for other, (r, c) in tiles.items():
            at = tiles.get(tile)
            if at and other != tile and abs(r - at[0]) <= 1 and abs(c - at[1]) <= 1:
                earlier = [(y, v) for (t, y), v in panel.items() if t == other and y < year and v is not None]
                areas += [max(earlier)[1]] if earlier else []
        n, adopters, mean = found[tile, year]
        assert (n, adopters) == (len(areas), sum(a > 0 for a in areas))
        assert (mean is None) if not areas else abs(mean - sum(areas) / len(areas)) < 1e-9


def test_empty_panel(spark):
    assert neighbour_adoption(spark.createDataFrame([], "tile string, year int, panel_area_m2 double")).count() == 0
