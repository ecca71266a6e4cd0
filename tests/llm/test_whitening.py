"""Whitening against numpy's eigenvalues."""

import numpy as np
import pytest

from heliotile.llm.whitening import eigenvalues_above, leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"  # the last name clashes with a result column


def test_counts_and_components_match_the_whole_spectrum():
    random = np.random.default_rng(2)
    for size in (1, 2, 7, 30):
        for _ in range(5):
            half = random.normal(size=(size, size + 2)) * np.geomspace(1, 1000, size + 2)
            both = half @ half.T
            values = np.linalg.eigvalsh(both)[::-1]
            for cut in (values[:-1] + values[1:]) / 2:
                assert eigenvalues_above(both, cut) == (values > cut).sum()
            found, vectors = leading_components(both, 8)
            assert np.allclose(found, values[: len(found)], rtol=1e-12)
            assert np.allclose(both @ vectors.T, vectors.T * found, atol=1e-11 * values[0])
    assert eigenvalues_above(np.array([[0.0, 2.0], [2.0, 0.0]]), 0) == 1


def test_equal_and_missing_eigenvalues():
    values, vectors = leading_components(np.diag([5.0, 5, 5, 2, 0, 0]), 8)
    assert np.allclose(values, [5, 5, 5, 2]) and np.allclose(vectors @ vectors.T, np.eye(4))
    assert len(leading_components(np.zeros((4, 4)), 8)[0]) == 0


def test_whitened_rows_follow_their_definition(spark):
    random = np.random.default_rng(4)
    data = (random.normal(size=(300, 12)) * np.linspace(0.05, 0.4, 12)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(300, [0.0] * 12, "x"), (None, data[0].tolist(), "x"), (5, data[5].tolist(), "x")]
    odd = [(900, None, "x"), (901, [None] + [1.0] * 11, "x"), (902, [float("nan")] * 12, "x"), (903, [float("-inf")] * 12, "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    x = np.floor(np.array([v for _, v, _ in rows], dtype=np.float32).astype(float) * 1024).astype(int) + 100_000
    n = len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == n * 8 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for number in range(1, 9):
        part = found[(found.component == number) & found.vec_id.between(0, 300)].drop_duplicates("vec_id").sort_values("vec_id")
        assert (part.deviation.to_numpy() == deviation[:301]).all()
        expected = (x - x.mean(axis=0))[:301] @ vectors[:, -number] / np.sqrt(values[-number])
        sign = np.sign(expected[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, sign * expected, atol=1e-9)
        assert part.explained.iloc[0] == pytest.approx(values[-number] / values.sum(), rel=1e-9)


def test_tables_without_variance_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whiten(empty).count() == 0 and "identity_error" in whiten(empty).columns
    assert whiten(spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], SCHEMA)).count() == 0
    two = whiten(spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, [2.0, 2.0], "x")], SCHEMA)).orderBy("vec_id").toPandas()
    assert two.component.tolist() == [1, 1] and np.allclose(two.whitened.abs(), 1) and two.explained.tolist() == [1.0, 1.0]
