"""Boosting that stops by a validation set, and cross-validated scores, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from heliotile.plans.models import LABEL, assembler, best_round, cv_metrics, fit_with_patience


def test_stops_fifty_rounds_after_the_best_one():
    falling = [9.0, 5.0, 4.0]
    assert best_round([*falling, *[4.5] * 49, 1.0], 50) == 52  # the gain comes in time
    assert best_round([*falling, *[4.5] * 50, 1.0], 50) == 2
    assert best_round([*falling, *[4.0] * 60], 50) == 2  # an equal error is no gain
    assert best_round([3.0], 50) == 0


@pytest.fixture(scope="module")
def noisy(spark):
    pick = random.Random(2)
    rows = [(x := pick.random(), pick.random(), float(x > 0.5) + pick.gauss(0, 1), i % 3) for i in range(300)]
    return spark.createDataFrame(rows, f"a double, b double, {LABEL} double, fold int").coalesce(1).checkpoint()


def test_keeps_the_trees_up_to_the_best_round(noisy, tmp_path):
    booster = GBTRegressor(labelCol=LABEL, maxIter=12, maxDepth=4, stepSize=0.5, seed=1)
    train, held = noisy.where("fold > 0"), noisy.where("fold = 0")
    every = fit_with_patience(booster, ["a", "b"], train, held.limit(0)).stages[-1]
    errors = every.evaluateEachIteration(assembler(["a", "b"]).transform(held), "squared")
    best = int(np.argmin(errors))
    assert every.getNumTrees == 12 and best < 11  # noise is learned before the last round
    model = fit_with_patience(booster, ["a", "b"], train, held)
    assert model.stages[-1].getNumTrees == best + 1
    error = model.transform(held).agg(F.avg((F.col(LABEL) - F.col("prediction")) ** 2)).first()[0]
    assert error == pytest.approx(min(errors))
    model.write().save(str(tmp_path / "model"))
    again = type(model).load(str(tmp_path / "model"))
    assert again.transform(held).select("prediction").collect() == model.transform(held).select("prediction").collect()


def test_cross_validation_equals_fits_by_hand(spark, noisy):
    make = lambda: Pipeline(stages=[assembler(["a", "b"]), LinearRegression(labelCol=LABEL)])
    rows = np.array(noisy.select("a", "b", LABEL, "fold").collect(), dtype=float)
    scores = []
    for fold in range(3):
        train, held = rows[rows[:, 3] != fold], rows[rows[:, 3] == fold]
        lines = lambda m: np.c_[m[:, :2], np.ones(len(m))]
        error = held[:, 2] - lines(held) @ np.linalg.lstsq(lines(train), train[:, 2], rcond=None)[0]
        scores.append((1 - (error**2).mean() / held[:, 2].var(), np.sqrt((error**2).mean())))
    assert cv_metrics(spark, [make], noisy)[0] == pytest.approx(tuple(np.mean(scores, axis=0)))
