"""Column statistics on small made-up rows, compared with a sort of all values."""

from __future__ import annotations

import random

import numpy as np
import pytest

from heliotile.operators.ordering import with_position, with_running_total
from heliotile.operators.stats import correlations, describe, exact_quantiles, group_trends, quantile_cut


@pytest.fixture(scope="module")
def columns():
    pick = random.Random(3)
    mostly_zero = [0.0] * 900 + [pick.random() * 100 for _ in range(100)]
    return {"zeros": mostly_zero, "ties": [float(pick.randrange(7)) for _ in range(301)], "one": [4.5], "pair": [1.0, 2.0]}


def test_quantiles_equal_a_sort_of_all_values(spark, columns):
    rows = [(name, v) for name, values in columns.items() for v in values] + [("zeros", None), ("empty", None)]
    random.Random(1).shuffle(rows)
    probs = [0.0, 0.25, 0.5, 0.9, 0.905, 0.995, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "name string, v double").repartition(7), "name", "v", probs).collect()
    assert len(found) == len(columns) * len(probs)
    for r in found:
        assert np.isclose(r.quantile, np.quantile(columns[r.name], r.q), rtol=1e-12, atol=1e-12)


def test_description_of_columns(spark):
    table = spark.createDataFrame([(1, 5.0), (2, None), (3, None), (4, None)], "a int, b double")
    found = {r.column_name: r[1:] for r in describe(table, ["a", "b"]).collect()}
    assert found["a"] == pytest.approx((4, 2.5, np.std([1, 2, 3, 4], ddof=1), 1, 1.75, 2.5, 3.25, 4))
    assert found["b"] == (1, 5.0, None, 5, 5, 5, 5, 5)  # one value has no deviation
    assert quantile_cut(table, "a", 0.5).first().cut == 2.5


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1.0, 2.0, 7.0), (2.0, 1.0, 7.0), (3.0, 5.0, 7.0), (4.0, None, 7.0)]
    found = {(r.a, r.b): (r.corr, r.n) for r in correlations(spark.createDataFrame(rows, "x double, y double, c double"), ["x", "y", "c"]).collect()}
    assert len(found) == 9
    assert found["x", "y"] == found["y", "x"] == (pytest.approx(np.corrcoef([1, 2, 3], [2, 1, 5])[0, 1]), 3)
    assert found["x", "x"] == (1.0, 4)
    assert found["x", "c"] == (None, 4) and found["c", "c"] == (None, 4)  # a constant goes with nothing


def test_trends_need_two_points(spark):
    rows = [("t1", 2020, 1.0, 3.0), ("t1", 2022, 5.0, None), ("t2", 2020, 1.0, 1.0)]
    found = group_trends(spark.createDataFrame(rows, "tile string, year int, a double, b double"), "tile", "year", ["a", "b"]).collect()
    assert [(r.tile, r.feature, r.n, r.slope) for r in found] == [("t1", "a", 2, 2.0)]
    assert found[0].intercept == pytest.approx(1.0 - 2 * 2020)


def test_places_and_running_totals_cross_partitions(spark):
    values = spark.range(1000).repartition(9)
    placed = with_position(values, [values.id.desc()])
    assert sorted((r.position, r.id) for r in placed.collect()) == [(i + 1, 999 - i) for i in range(1000)]
    total = with_running_total(values, [values.id.asc()], "id", "upto").collect()
    assert all(r.upto == r.id * (r.id + 1) // 2 for r in total) and len(total) == 1000
