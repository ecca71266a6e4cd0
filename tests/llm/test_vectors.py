"""Vector deduplication and search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliotile.llm.vector_dedup import near_duplicates
from heliotile.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, n_links string"  # the last name clashes with a result column


@pytest.fixture(scope="module")
def rows():
    """600 random vectors, near copies of some, exact copies, and rows that take no part."""
    random = np.random.default_rng(3)
    base = random.normal(size=(600, 24))
    near = base[:60] + random.normal(size=(60, 24)) * 0.12
    data = np.concatenate([base, near, base[:20]]).astype(np.float32)
    out = [(i * 3, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24]
    return out + [(10_000 + i, v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 24, "x"), out[5]]


def _matrix(rows):
    good = {i: v for i, v, _ in rows if i is not None and i < 10_000}
    return np.array(list(good)), np.array(list(good.values()))


def test_links_and_groups_match_brute_force(spark, rows):
    ids, vectors = _matrix(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = ids.copy()
    for _ in ids:
        root = np.where(linked, root, ids.max()).min(axis=1)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    by_id = {r.vec_id: r for r in found}
    assert [by_id[i].n_links for i in ids] == (linked.sum(axis=1) - 1).tolist()
    assert [by_id[i].component_id for i in ids] == root.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)
    assert by_id[10_000].n_links == 0 and by_id[10_000].kept and by_id[None].component_id is None


def test_search_finds_most_true_neighbours_with_exact_scores(spark, rows):
    ids, vectors = _matrix(rows)
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10).collect()
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        scores = vectors @ vectors[ids == query][0]
        true = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:10]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], [scores[ids == r.vec_id][0] for r in mine], rtol=1e-12)
        hits, total = hits + len({r.vec_id for r in mine} & set(true)), total + 10
    assert hits / total >= 0.95


def test_equal_scores_go_to_the_smaller_ids(spark):
    # every row but the query differs only where the query is 0, so all of them tie
    rows = [(i, [1.0, float((i * 37) % 50)], "x") for i in range(1, 50)] + [(0, [1.0, 0.0], "x")]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, k=5).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(k, k) for k in range(1, 6)]


def test_empty_and_tiny_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert nearest_neighbours(empty, F.col("vec_id") % 20 == 0).count() == 0
    two = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [2.0, 0.0], "x")], SCHEMA)
    assert [(r.vec_id, r.n_links, r.component_id) for r in near_duplicates(two).orderBy("vec_id").collect()] == [(0, 1, 0), (1, 1, 0)]
    assert [(r.query_id, r.vec_id, r.score) for r in nearest_neighbours(two, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 2.0)]
