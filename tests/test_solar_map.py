"""Map pixels under outlines, counted pixel by pixel."""

import random

import numpy as np

from heliotile.plans.solar_map import solar_exposure

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def _inside(part, x, y):
    """Even-odd test of a point against the rings of one part."""
    odd = False
    for ring in part:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                odd = not odd
    return odd


def test_pixels_inside_outlines_match_brute_force(spark):
    pick = random.Random(3)
    areas = [(1, 100.0, 164.0, 200.0, 232.0, 0.5, 0.5), (2, 130.0, 194.0, 210.0, 242.0, 1.0, 2.0)]  # they overlap
    mosaic = []
    for area, xmin, xmax, ymin, ymax, dx, dy in areas:
        for gx in range(int((xmax - xmin) / dx)):
            for gy in range(int((ymax - ymin) / dy)):
                if pick.random() < 0.9:  # some pixels are missing
                    mosaic.append((area, gx, gy, *(pick.randrange(256) for _ in range(3))))
    square = lambda x, y, s: [(x, y), (x + s, y), (x + s, y + s), (x, y + s)]
    outlines = [
        [[square(110.1, 205.2, 20.3), square(115.3, 209.7, 8.1)]],  # with a hole
        [[square(140.1, 215.3, 9.3)], [square(145.2, 218.1, 11.4)]],  # parts overlap
        [[square(95.3, 195.1, 15.2)]],  # partly off the map
        [[square(0.0, 0.0, 5.0)]],  # off the map
        [[square(120.02, 210.02, 0.1)]],  # smaller than a pixel
        [[[(100.3, 201.1), (190.2, 236.7), (150.9, 203.3), (150.9, 203.3), (100.3, 201.1)]]],  # closed, with a repeated vertex
    ]
    outlines += [[[[(pick.uniform(90, 200), pick.uniform(190, 250)) for _ in range(5)]]] for _ in range(6)]
    found = solar_exposure(
        spark.createDataFrame([*enumerate(outlines)], f"outline_id long, geom {GEOM}"),
        spark.createDataFrame(mosaic, "area_id long, gx int, gy int, r int, g int, b int"),
        spark.createDataFrame(areas, "area_id long, xmin double, xmax double, ymin double, ymax double, pixel_width double, pixel_height double"),
    ).orderBy("outline_id").collect()
    assert [r.outline_id for r in found] == [*range(len(outlines))]
    grid = {a[0]: a for a in areas}
    for row, outline in zip(found, outlines):
        colours = []
        for area, gx, gy, *rgb in mosaic:
            _, xmin, _, _, ymax, dx, dy = grid[area]
            if any(_inside(part, xmin + (gx + 0.5) * dx, ymax - (gy + 0.5) * dy) for part in outline):
                colours.append(rgb)
        assert row.pixels == len(colours)
        means = [row.mean_r, row.mean_g, row.mean_b]
        assert means == [None] * 3 if not colours else np.allclose(means, np.mean(colours, axis=0))
    assert found[0].pixels > 500 and found[3].pixels == 0
