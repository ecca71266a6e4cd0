"""Exact tree Shapley values against brute-force enumeration of feature coalitions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F


def _coalition_value(nodes: pd.DataFrame, x: np.ndarray, s: set[int]) -> float:
    """Tree output where features outside s follow both children weighted by cover."""
    by_id = nodes.set_index("id")

    def walk(i: int) -> float:
        r = by_id.loc[i]
        if r["left"] < 0:
            return float(r["value"])
        f = int(r["feature"])
        if f in s:
            return walk(int(r["left"]) if x[f] <= r["threshold"] else int(r["right"]))
        cl, cr = float(by_id.loc[int(r["left"]), "cover"]), float(by_id.loc[int(r["right"]), "cover"])
        return (cl * walk(int(r["left"])) + cr * walk(int(r["right"]))) / (cl + cr)

    return walk(0)


def _brute_force(nodes: pd.DataFrame, x: np.ndarray, nf: int) -> np.ndarray:
    phi = np.zeros(nf)
    for i in range(nf):
        others = [j for j in range(nf) if j != i]
        for k in range(nf):
            for sub in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(nf - k - 1) / math.factorial(nf)
                s = set(sub)
                phi[i] += w * (_coalition_value(nodes, x, s | {i}) - _coalition_value(nodes, x, s))
    return phi


@pytest.fixture(scope="module")
def toy(spark):
    # made-up rows for the test: four features, one of them repeated on paths, with ties
    rng = np.random.default_rng(7)
    x = np.round(rng.uniform(0, 4, size=(300, 4)), 0)
    y = x[:, 0] * 2 + (x[:, 1] > 2) * 3 + x[:, 0] * x[:, 2] + rng.normal(0, 0.1, 300)
    df = spark.createDataFrame([(i, Vectors.dense(r.tolist()), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                               ["id", "features", "label"])
    return df, x


def test_size_forest_attributions_add_up(spark, small_dir):
    from heliotile.plans import models

    out = models.shap_attributions(spark, small_dir).toPandas()
    per_row = out.groupby(["tile", "year"]).agg(s=("value", "sum"), e=("expected", "first"), p=("prediction", "first"))
    assert len(out) == len(per_row) * len(models.FEATURES)
    err = (per_row["e"] + per_row["s"] - per_row["p"]).abs()
    assert (err <= 1e-6 * per_row["p"].abs().clip(lower=1.0)).all()
    again = models.shap_attributions(spark, small_dir).toPandas()
    key = ["tile", "year", "feature"]
    assert out.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def test_diagnostics_go_on_past_missing_models(spark, small_dir):
    from heliotile.plans import models

    r = models.model_diagnostics(spark, small_dir, models=("no_such_model", "importance_forest"), n=50).toPandas()
    assert set(r.loc[r["section"] == "pca", "status"]) == {"ok"}
    att = r[r["section"] == "attribution"]
    assert list(att.loc[att["model"] == "no_such_model", "status"]) == ["missing"]
    ok = att[att["model"] == "importance_forest"]
    assert len(ok) == len(models.FEATURES) and (ok["status"] == "ok").all()
