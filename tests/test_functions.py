"""Column functions: text cleaning, gate, clamps and the map projection."""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import functions as F

from heliotile.functions import projection as P
from heliotile.functions import scoring as SC
from heliotile.functions import text as T


def test_decimal_comma_and_coerce(spark):
    df = spark.createDataFrame([("3,8",), ("3",), (" 12,5\t",), (".",), ("-",), (None,), ("k.A.",)], "s string")
    got = [r[0] for r in df.select(T.decimal_comma(F.col("s"))).collect()]
    assert got == [3.8, 3.0, 12.5, None, None, None, None]


def test_zero_pad_never_cuts(spark):
    df = spark.createDataFrame([("4",), ("04",), ("123",), ("N/A",), (None,)], "s string")
    got = [r[0] for r in df.select(T.zero_pad(F.col("s"))).collect()]
    assert got == ["04", "04", "123", "N/A", None]


def test_area_labels(spark):
    df = spark.createDataFrame([(" 01 Altstadt\t",), ("12 - Schwabing",), ("Stadt insgesamt",), ("7 Ort",)], "s string")
    got = [(r[0], r[1]) for r in df.select(T.area_district_code(F.col("s")), T.area_label_name(F.col("s"))).collect()]
    assert got == [("01", "Altstadt"), ("12", "Schwabing"), ("00", "Stadt insgesamt"), ("00", "Ort")]


def test_year_of_formats(spark):
    df = spark.createDataFrame([("01.02.2019",), ("2020-05-06",), ("00.00.0000",), (None,)], "s string")
    assert [r[0] for r in df.select(T.year_of(F.col("s"))).collect()] == [2019, 2020, None, None]


def test_hurdle_gate_rule(spark):
    rows = [(0.6, 10.0), (0.5, 10.0), (0.4, 10.0), (0.2, 10.0), (None, 10.0)]
    df = spark.createDataFrame(rows, "p double, s double")
    out = df.select(SC.hurdle_gate(F.col("p"), F.col("s"), 0.5, 0.3, 0.5), SC.adoption_flag(F.col("p"))).collect()
    assert [r[0] for r in out] == [11.0, 5.0, 4.0, 0.0, None]
    assert [r[1] for r in out] == [1, 1, 0, 0, None]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(25.0,), (-1.0,), (None,)], "u double")
    assert [r[0] for r in df.select(SC.clamp(F.col("u"), "unemployment_rate")).collect()] == [20.0, 0.0, None]


def test_projection_central_meridian_and_round_trip(spark):
    df = spark.createDataFrame([(9.0, 48.0), (11.5, 48.14), (10.9, 47.9)], "lon double, lat double")
    u = P.to_utm(F.col("lon"), F.col("lat"))
    back = P.from_utm(u["x"], u["y"])
    rows = df.select("lon", "lat", u["x"].alias("x"), u["y"].alias("y"), back["lon"].alias("blon"), back["lat"].alias("blat")).collect()
    assert abs(rows[0]["x"] - 500000.0) < 1e-6
    # on the central meridian the northing is 0.9996 times the GRS80 meridian arc, integrated here numerically
    a, f = P.SEMI_MAJOR, P.FLATTENING
    e2 = f * (2 - f)
    phi = np.linspace(0.0, math.radians(48.0), 400001)
    arc = np.trapezoid(a * (1 - e2) / (1 - e2 * np.sin(phi) ** 2) ** 1.5, phi)
    assert abs(rows[0]["y"] - 0.9996 * arc) < 1e-3
    for r in rows:
        assert abs(r["blon"] - r["lon"]) < 1e-9 and abs(r["blat"] - r["lat"]) < 1e-9
    assert rows[1]["x"] > 600000 and rows[2]["x"] > 560000


def test_vertex_lists_and_repeats(spark):
    from heliotile.functions import geometry as G

    # made-up coordinate lists: triples, padded pairs, an odd count, empty, a bad token, null
    df = spark.createDataFrame(
        [(0, "1 2 3 4 5 6"), (1, "  1 2  3 4 "), (2, "1 2 3 4 5"), (3, ""), (4, "1 x 3 4 5 6"), (5, None)],
        "k int, p string",
    )
    got = {r["k"]: (r["verts"], r["kind"]) for r in G.with_vertices(df, "p").collect()}
    as_tuples = {k: (None if v is None else [tuple(p) for p in v], kind) for k, (v, kind) in got.items()}
    assert as_tuples == {
        0: ([(1.0, 2.0, 3.0), (4.0, 5.0, 6.0)], "xyz"),
        1: ([(1.0, 2.0, 0.0), (3.0, 4.0, 0.0)], "xy"),
        2: (None, "skip"),
        3: (None, "skip"),
        4: ([(1.0, None, 3.0), (4.0, 5.0, 6.0)], "xyz"),
        5: (None, "skip"),
    }
    same = df.select("k", G.parse_pos_list(F.col("p")).alias("v"), G.pos_list_kind(F.col("p")).alias("kind")).collect()
    assert {r["k"]: (r["v"], r["kind"]) for r in same} == got
    rings = spark.createDataFrame(
        [([(0.0, 0.0), (0.0, 0.0), (1.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)],), ([],), ([(None, 1.0), (None, 1.0), (2.0, 2.0)],)],
        "r array<struct<x:double,y:double>>",
    )
    out = [[tuple(p) for p in r[0]] for r in rings.select(G.drop_consecutive_repeats(F.col("r"))).collect()]
    assert out == [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)], [], [(None, 1.0), (2.0, 2.0)]]


def test_spread_rows_keeps_rows(spark):
    from heliotile.sources.tables import spread_rows

    slots = spark.sparkContext.defaultParallelism
    one = spark.range(0, 1000, 1, numPartitions=1)
    spread = spread_rows(one)
    assert spread.rdd.getNumPartitions() == slots
    assert sorted(r[0] for r in spread.collect()) == list(range(1000))
    many = spark.range(0, 1000, 1, numPartitions=slots)
    assert spread_rows(many) is many
