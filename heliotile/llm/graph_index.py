"""A robust-pruned directed neighbour graph over one bounded shard of vectors.

The functions are small NumPy kernels that run inside Spark tasks.  Points are
inserted in random order and in growing batches: a greedy beam search over the
graph so far proposes neighbours, and pruning keeps an edge only when no kept
neighbour is closer to the candidate by the relaxation factor, which leaves
edges that point in different directions.
"""

from __future__ import annotations

import numpy as np


def lift_for_inner_product(vectors: np.ndarray) -> np.ndarray:
    """Append one coordinate so that nearest in distance means largest inner product.

    All lifted rows have the same length, so for a query with 0 in the added
    coordinate the ranking by distance equals the ranking by inner product.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    rest = np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0.0))
    return np.concatenate([vectors, rest[:, None]], axis=1).astype(np.float32)


def beam_search(
    points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, width: int, expand: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """Greedy searches of all queries in step: ids and squared distances of the best ``width`` found.

    Each step opens the ``expand`` nearest unopened entries of every beam; a
    search ends when its beam holds none.  Missing entries have id -1.
    """
    count = len(queries)
    rows = np.arange(count)
    seen = np.zeros((count, len(points) + 1), dtype=bool)  # the last column stands for missing edges
    seen[:, -1] = True
    seen[:, start] = True
    ids = np.full((count, width), -1, dtype=np.int64)
    far = np.full((count, width), np.inf, dtype=np.float32)
    opened = np.ones((count, width), dtype=bool)
    ids[:, 0] = start
    far[:, 0] = np.einsum("ij,ij->i", queries - points[start], queries - points[start])
    opened[:, 0] = False
    active = rows
    while len(active):
        order = np.argsort(np.where(opened[active], np.inf, far[active]), axis=1)[:, :expand]
        ready = ~opened[active[:, None], order]
        opened[active[:, None], order] = True
        found = np.where(ready[:, :, None], edges[ids[active[:, None], order]], -1).reshape(len(active), -1)
        fresh = ~seen[active[:, None], found]
        seen[active[:, None], found] = True
        seen[:, -1] = True
        r, c = np.nonzero(fresh)
        found_far = np.full(found.shape, np.inf, dtype=np.float32)
        gap = points[found[r, c]] - queries[active[r]]
        found_far[r, c] = np.einsum("ij,ij->i", gap, gap)
        # one step may reach the same new point from two opened entries
        by_id = np.argsort(np.where(fresh, found, -1), axis=1, kind="stable")
        ordered = np.take_along_axis(np.where(fresh, found, -1), by_id, axis=1)
        again = np.zeros(found.shape, dtype=bool)
        np.put_along_axis(again, by_id[:, 1:], (ordered[:, 1:] == ordered[:, :-1]) & (ordered[:, 1:] >= 0), axis=1)
        found_far[again] = np.inf
        all_ids = np.concatenate([ids[active], found], axis=1)
        all_far = np.concatenate([far[active], found_far], axis=1)
        all_open = np.concatenate([opened[active], ~np.isfinite(found_far)], axis=1)
        best = np.argpartition(all_far, width - 1, axis=1)[:, :width]
        ids[active] = np.take_along_axis(all_ids, best, axis=1)
        far[active] = np.take_along_axis(all_far, best, axis=1)
        opened[active] = np.take_along_axis(all_open, best, axis=1)
        active = active[~opened[active].all(axis=1)]
    order = np.argsort(far, axis=1, kind="stable")
    ids, far = np.take_along_axis(ids, order, axis=1), np.take_along_axis(far, order, axis=1)
    return np.where(np.isfinite(far), ids, -1), far


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, far: np.ndarray, degree: int, relax: float
) -> np.ndarray:
    """Diverse neighbours of each row's point among its candidates (nearest first, -1 for missing).

    ``far`` holds squared distances to the row's point.  A candidate goes when a
    kept neighbour is nearer to it, by the factor ``relax``, than the point is.
    """
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(far, order, axis=1)
    alive = (candidates >= 0) & np.isfinite(far)
    kept = np.full((len(candidates), degree), -1, dtype=np.int64)
    rows = np.arange(len(candidates))
    vectors = points[candidates]
    squares = np.einsum("ijk,ijk->ij", vectors, vectors)
    between = squares[:, :, None] + squares[:, None, :] - 2 * (vectors @ vectors.transpose(0, 2, 1))
    for k in range(degree):
        first = alive.argmax(axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        kept[:, k] = np.where(some, candidates[rows, first], -1)
        alive &= ~((relax * relax * between[rows, first] <= far) & some[:, None])
        alive[rows, first] = False
    return kept


def build_graph(
    points: np.ndarray, degree: int = 32, width: int = 64, relax: float = 1.2, seed: int = 7, batch: int = 256
) -> tuple[np.ndarray, int]:
    """Out-edges (rows of at most ``degree`` ids, -1 for missing) and the start point."""
    count = len(points)
    edges = np.full((count, degree), -1, dtype=np.int64)
    middle = points.mean(axis=0)
    start = int(np.argmin(np.einsum("ij,ij->i", points - middle, points - middle)))
    order = np.random.default_rng(seed).permutation(count)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < count:
        new = order[done : done + min(done, batch)]
        done += len(new)
        found, far = beam_search(points, edges, start, points[new], width)
        edges[new] = robust_prune(points, found, far, degree, relax)
        source = np.repeat(new, degree)
        target = edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        touched, first, sizes = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(touched), int(sizes.max())), -1, dtype=np.int64)
        incoming[np.repeat(np.arange(len(touched)), sizes), np.arange(len(target)) - np.repeat(first, sizes)] = source
        for at in range(0, len(touched), batch):
            node = touched[at : at + batch]
            both = np.concatenate([edges[node], incoming[at : at + batch]], axis=1)
            gap = points[both] - points[node][:, None, :]
            far = np.where(both >= 0, np.einsum("ijk,ijk->ij", gap, gap), np.inf)
            full = (both >= 0).sum(axis=1) > degree
            packed = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)[:, :degree]
            edges[node] = packed
            if full.any():
                edges[node[full]] = robust_prune(points, both[full], far[full], degree, relax)
    return edges, start
