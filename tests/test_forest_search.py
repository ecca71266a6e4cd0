"""The forest search scores larger forests from the trees of smaller ones."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import RandomForestRegressor

from heliotile.plans.models import LABEL, Pipeline, assembler, forest_grid_search, forest_scores


def test_larger_forests_reuse_trees_and_weigh_them_equally(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(2 * a - b + e), i % 3) for i, (a, b, e) in enumerate(rng.normal(size=(90, 3)))]
    df = spark.createDataFrame(rows, f"u double, v double, {LABEL} double, fold int").coalesce(1).checkpoint()

    def forest(n, seed):
        return Pipeline(stages=[
            assembler(["u", "v"]),
            RandomForestRegressor(labelCol=LABEL, featuresCol="features", numTrees=n, maxDepth=4, seed=seed),
        ])

    got = forest_scores(df, 1, forest, (2, 5))
    held = df.where("fold = 1")
    first = forest(2, 0).fit(df.where("fold != 1")).transform(held).toPandas()
    added = forest(3, 1).fit(df.where("fold != 1")).transform(held).toPandas()
    y = first[LABEL]
    for r2, mean in zip(got, [first["prediction"], (2 * first["prediction"] + 3 * added["prediction"]) / 5]):
        assert np.isclose(r2, 1 - ((y - mean) ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_search_returns_every_setting_and_one_best(spark, small_dir):
    found = forest_grid_search(spark, small_dir, trees=(4, 8), depths=(2, 4), min_leaf=(1, 2)).toPandas()
    assert len(found) == 8 and not found.duplicated(["trees", "depth", "min_leaf"]).any()
    best = found.sort_values(["mean_r2", "trees", "depth"], ascending=[False, True, True]).iloc[0]
    assert found["best"].sum() == 1 and bool(best["best"])
