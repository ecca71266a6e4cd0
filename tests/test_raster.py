"""Mosaics of overlapping map tiles, on made-up tiles."""

from __future__ import annotations

import datetime as dt

from heliotile.plans.raster import mosaic_of


def test_overlaps_show_the_latest_tile_and_pixels_are_not_sorted(spark):
    day = lambda k: dt.datetime(2024, 1, k)
    # two by two pixels of one metre; each tile has one colour, the number of its column included
    tile = lambda area, i, j, fetched, x, y: (area, i, j, fetched, x, x + 2.0, y - 2.0, y, 2, 2, bytearray([200 + i, j, 255] * 4))
    tiles = spark.createDataFrame(
        [
            tile(1, 0, 0, day(3), 10.0, 20.0), tile(1, 1, 0, day(2), 11.0, 20.0),  # the earlier one lies below
            tile(1, 2, 0, day(2), 12.0, 20.0),  # fetched with the one before it: the larger i wins
            tile(1, 2, 1, day(2), 12.0, 19.0),  # and then the larger j
            tile(2, 0, 0, day(1), 50.0, 60.0),
        ],
        "area_id long, i int, j int, fetched_at timestamp, xmin double, xmax double, ymin double, ymax double, width int, height int, body binary",
    )
    mosaic = mosaic_of(tiles)
    found = {(r.area_id, r.gx, r.gy): (r.r, r.g, r.b) for r in mosaic.collect()}
    top = {(1, 0): (200, 0, 255), (1, 1): (200, 0, 255), (1, 2): (202, 0, 255), (1, 3): (202, 0, 255)}
    rows = {(*k, 0): v for k, v in top.items()} | {(*k, 1): v for k, v in top.items()}
    rows |= {(1, x, y): (202, 1, 255) for x in (2, 3) for y in (1, 2)}
    rows |= {(2, x, y): (200, 0, 255) for x in (0, 1) for y in (0, 1)}
    assert found == rows
    assert "SortAggregate" not in mosaic._jdf.queryExecution().executedPlan().toString()
