"""Samples, scaling and predictions for tiles held out of training."""

import pytest
from pyspark.sql import functions as F

from heliotile.operators.scaling import MinMaxScaler
from heliotile.plans.unseen_tiles import STEP_COLUMNS, predict_unseen, survey_samples

SCHEMA = "tile string, year int, panel_area_m2 double, " + ", ".join(f"{c} {'string' if c == 'district_number' else 'double'}" for c in STEP_COLUMNS)


def test_samples_hold_the_rows_before_the_target(spark):
    row = lambda tile, k, number="04": (tile, 2000 + k * k, 10.0 * k, *[float(k + 100 * c) for c in range(6)], number)
    rows = [row("a", k) for k in range(7)] + [row("b", k) for k in range(5)] + [row("c", k, "N/A" if k == 0 else "05") for k in range(7)]
    rows += [(*row("d", k)[:2], None if k == 5 else 1.0, *row("d", k)[3:]) for k in range(7)]
    found = survey_samples(spark.createDataFrame(rows, SCHEMA)).orderBy("tile", "target_year").collect()
    assert [(r.tile, r.target_year, r.target_m2) for r in found] == [("a", 2025, 50.0), ("a", 2036, 60.0), ("c", 2036, 60.0), ("d", 2036, 1.0)]
    assert [found[1][f"total_rooftops_{k}"] for k in range(1, 6)] == [5.0, 4.0, 3.0, 2.0, 1.0]
    assert found[1].total_population_1 == 505.0 and found[2].district_number_5 == 5.0


def test_scaler_restores_what_it_scaled(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "x double, y double")
    scaler = MinMaxScaler.fit(rows, ["x", "y"])
    found = rows.select(scaler.scale("x").alias("sx"), scaler.scale("y").alias("sy"), scaler.restore("x", scaler.scale("x")).alias("x")).collect()
    assert [tuple(r) for r in found] == [(0.0, 0.0, 1.0), (1.0, 0.0, 3.0), (None, 0.0, None)]


def test_held_out_tiles_are_predicted_better_than_by_the_mean(spark):
    # made-up samples: area follows the roofs of the last survey
    samples = spark.range(1500).select(
        F.format_string("t%04d", F.floor(F.col("id") / 3)).alias("tile"), (2018 + 2 * (F.col("id") % 3)).cast("int").alias("target_year"),
        (F.pmod(F.xxhash64("id"), F.lit(50)) * 3.0 + F.pmod(F.hash("id"), F.lit(9))).alias("target_m2"),
        F.pmod(F.xxhash64("id"), F.lit(50)).cast("double").alias("total_rooftops_1"), F.lit(4.0).alias("district_number_1"),
    )
    found = predict_unseen(samples, trees=20).toPandas()
    assert len(found) == 300 and found.tile.min() == "t0400"
    train = samples.where("tile < 't0400'").toPandas().target_m2
    low, high = train.min(), train.max()
    assert found.prediction_m2.to_numpy() == pytest.approx((found.prediction_scaled * (high - low) + low).to_numpy())
    assert found.target_scaled.to_numpy() == pytest.approx(((found.target_m2 - low) / (high - low)).to_numpy())
    rmse = lambda guess: ((found.target_m2 - guess) ** 2).mean() ** 0.5
    assert rmse(found.prediction_m2) < 0.3 * rmse(train.mean())
    assert predict_unseen(samples.limit(1)).count() == 0 and predict_unseen(samples.limit(0)).count() == 0
