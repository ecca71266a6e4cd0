"""Shape measures read each ring once, and roof candidates and large boxes stay cheap on made-up layers."""

from __future__ import annotations

from pyspark.sql import functions as F

from heliotile.functions import geometry as G
from heliotile.operators import spatial as S

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def _square(x, y, side=10.0):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def _plan(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_centroid_works_out_ring_moments_once(spark):
    df = spark.createDataFrame([([[_square(0.0, 0.0)]],)], f"geom {GEOM}")
    found = df.select(G.geom_area_centroid(F.col("geom")).alias("c"))
    assert found.first().c.asDict() == {"area": 100.0, "cx": 5.0, "cy": 5.0}
    assert _plan(found).count("aggregate(") == 2  # over a ring's edges, and over the rings


def test_partners_of_a_large_box_are_found_in_several_tasks(spark):
    sides = "xmin double, xmax double, ymin double, ymax double"
    small = spark.createDataFrame([(i, i % 20 + 0.1, i % 20 + 0.6, i // 20 + 0.1, i // 20 + 0.6) for i in range(400)], f"b int, {sides}")
    large = spark.createDataFrame([(1, 0.0, 20.0, 0.0, 20.0)], f"a int, {sides}")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = S.box_pairs(large, ["a"], small, ["b"], 1.0).select("b", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.b for r in found) == list(range(400))
    assert len({r.task for r in found}) > 1
