"""Roof stock of made-up buildings, worked out by hand."""

import math

import pytest

from heliotile.plans.roof_inventory import district_inventory, roof_planes, split_by_bounds

SURFACES = "source_file string, building_id string, building_seq long, surface_type string, ring_seq int, pos_list string"
DISTRICTS = "feature_index int, name string, sb_nummer string, geom_type string, geom array<array<array<struct<x:double,y:double>>>>, srid int"
X, Y = 690_000.0, 5_330_000.0


def _ring(*points):
    return " ".join(str(v) for p in points for v in (X + p[0], Y + p[1], *p[2:]))


def _square(x, y, side):
    return [[[(X + x, Y + y), (X + x + side, Y + y), (X + x + side, Y + y + side), (X + x, Y + y + side)]]]


def test_inventory_of_sloped_flat_and_misread_roofs(spark):
    # two planes of 10 x 5 m rise 5 m: 45 degrees, true area 50 * sqrt(2) each
    south = _ring((0, 0, 3), (10, 0, 3), (10, 5, 8), (0, 5, 8), (0, 0, 3))
    north = _ring((0, 5, 8), (10, 5, 8), (10, 10, 3), (0, 10, 3))
    flat = _ring((60, 0), (70, 0), (70, 10), (60, 10), (60, 0))  # pairs: height 0
    rows = [
        ("f", None, 1, "RoofSurface", 0, south), ("f", None, 1, "RoofSurface", 1, north), ("f", None, 1, "WallSurface", 2, south),
        ("f", None, 2, "RoofSurface", 0, flat), ("g", "x", 2, "RoofSurface", 0, _ring((100, 10, 5), (104, 10, 5), (104, 14, 5))),
        ("g", "x", 3, "RoofSurface", 0, _ring((95, 10, 5), (101, 10, 5), (101, 14, 5))),  # reaches out of the city
        ("g", "x", 3, "RoofSurface", 1, _ring((90, 0, 5), (90, 0, 6), (90, 0, 7))),  # no footprint
        ("g", "x", 4, "RoofSurface", 0, "1 2"),
    ]
    rows[4] = ("g", "x", 2, "RoofSurface", 0, _ring((96, 10, 5), (100, 10, 5), (100, 14, 5)))  # touches the city's edge
    districts = spark.createDataFrame(
        [(0, "a", "4", "Polygon", _square(0, 0, 50), 25832), (1, "b", None, "MultiPolygon", _square(50, 0, 50), 25832),
         (2, "c", "4", "Polygon", _square(90, 0, 10), 25832), (3, "d", "5", "Point", [[[(X + 500, Y + 500)]]], 25832)],
        DISTRICTS,
    )
    inside, outside = split_by_bounds(roof_planes(spark.createDataFrame(rows, SURFACES)), districts)
    assert [(r.source_file, r.building_seq, r.ring_seq) for r in outside.collect()] == [("g", 3, 0)]
    found = {r.district_number: r for r in district_inventory(inside, districts).collect()}
    assert set(found) == {"04", "N/A"}
    # the third district lies in the second, whose lower index wins
    gable, rest = found["04"], found["N/A"]
    assert (gable.buildings, gable.planes, rest.buildings, rest.planes) == (1, 2, 2, 2)
    assert gable.footprint_m2 == pytest.approx(100) and gable.roof_area_m2 == pytest.approx(100 * math.sqrt(2))
    assert gable.mean_tilt_deg == pytest.approx(45)
    assert rest.footprint_m2 == pytest.approx(108) and rest.roof_area_m2 == pytest.approx(108) and rest.mean_tilt_deg == pytest.approx(0, abs=1e-6)
