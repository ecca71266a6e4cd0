"""Whitening of vectors with their leading principal components, found by slicing the covariance's spectrum.

How many eigenvalues lie above a value is the number of positive pivots of the
shifted covariance (inertia of its LDL' factors).  Halving intervals by that count
isolates each leading eigenvalue, Rayleigh quotient iteration sharpens it, and two
more counts confirm its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotile.llm.vectors import matrix

#: Tasks that sum products; each hands on one square matrix, so this bounds what is shuffled.
SUM_TASKS = 4096


def eigenvalues_above(symmetric: np.ndarray, value: float) -> int:
    """How many eigenvalues exceed ``value``: positive pivots of ``symmetric - value * I``.

    Pivots are the largest entry left: a diagonal one, or a block of two rows around
    an entry beside the diagonal, which counts once on each side of zero.
    """
    left = symmetric - value * np.eye(len(symmetric))
    above = 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        beside = np.abs(left - np.diag(np.diag(left)))
        if not diagonal.any() and not beside.any():
            break
        first = int(diagonal.argmax())
        if diagonal[first] >= 0.64 * beside.max():  # (1 + sqrt(17)) / 8 keeps the entries from growing
            pivot = [first]
            above += int(left[first, first] > 0)
        else:
            pivot = [*np.unravel_index(beside.argmax(), beside.shape)]
            above += 1
        rest = np.setdiff1d(np.arange(len(left)), pivot)
        border = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - border @ np.linalg.solve(left[np.ix_(pivot, pivot)], border.T)
    return above


def _sharpen(symmetric: np.ndarray, value: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, at right angles to the vectors ``found`` before."""
    vector = np.random.default_rng(len(found)).normal(size=len(symmetric))
    identity = np.eye(len(symmetric))
    for step in range(30):
        try:
            vector = np.linalg.solve(symmetric - value * identity, vector)
        except np.linalg.LinAlgError:  # the value is an eigenvalue to the last bit
            vector = np.linalg.solve(symmetric - (value + 1e-15 * scale) * identity, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        if step:  # the first solve only turns the random start towards the interval
            value = float(vector @ symmetric @ vector)
        if step > 1 and np.linalg.norm(symmetric @ vector - value * vector) <= 1e-14 * scale:
            break
    return value, vector


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero but for rounding are left out, so fewer than ``count``
    may come back.  Equal eigenvalues get vectors at right angles.
    """
    size = len(covariance)
    scale = float(np.abs(covariance).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    noise = 1e-13 * size * scale
    values, vectors = [], np.empty((0, size))
    for number in range(1, min(count, size) + 1):
        low, high = noise, scale + noise
        beyond_low, beyond_high = eigenvalues_above(covariance, low), 0
        if beyond_low < number:
            break
        while True:
            if high - low > noise:
                middle = (low + high) / 2
                beyond = eigenvalues_above(covariance, middle)
                if beyond >= number:
                    low, beyond_low = middle, beyond
                else:
                    high, beyond_high = middle, beyond
                if beyond_low - beyond_high > 1:
                    continue
            value, vector = _sharpen(covariance, (low + high) / 2, vectors, scale)
            right = eigenvalues_above(covariance, value - noise) >= number > eigenvalues_above(covariance, value + noise)
            if right or high - low <= noise:
                break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _summed_products(rows: DataFrame, centred: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all rows of ``y y'`` for ``y = centred(x)``: one ``width`` x ``width`` matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                y = centred(matrix(batch.column("x")))
                total += y.T @ y
        lists = pa.ListArray.from_arrays(np.arange(0, width * width + 1, width, dtype=np.int32), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), lists], ["row", "products"])

    parts = rows.select("x").coalesce(SUM_TASKS).mapInArrow(multiply, "row long, products array<double>")
    sums = parts.groupBy("row").agg(F.array(*[F.sum(F.col("products")[j]) for j in range(width)]).alias("products"))
    return np.array([r.products for r in sums.orderBy("row").collect()])


def whiten(embeddings: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whitened leading components of every vector, one row per vector and component.

    Vectors that are null or hold null or non-finite entries take no part; all others
    do, zero vectors, repeated rows and null ids included.  They must be equally long.
    Entries are first turned into whole numbers, ``floor(1024 * entry) + 100000``.

    ``n`` counts the vectors.  ``deviation`` is the exact sum of ``(n * x - S)**2`` over
    the dimensions, S being their sums; null if a long can't hold it.  ``whitened`` has
    variance 1 and no correlation between components; ``identity_error`` says how far
    the whitened rows are from that at most.  ``explained`` is the component's share of
    the variance.  A component without variance gives no rows, so a table of one
    vector or of equal ones gives none, nor does an empty table.
    """
    vector = F.col(vector_column).cast("array<double>")
    good = ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = embeddings.where(vector.isNotNull() & (F.size(vector) > 0)).where(good)
    rows = rows.select(F.col(id_column).alias("vec"), F.transform(vector, lambda c: F.floor(c * 1024) + 100_000).alias("x"))
    kind = dict(embeddings.dtypes)[id_column]
    schema = f"vec {kind}, component int, n long, deviation long, whitened double, explained double"
    first = rows.select(F.size("x")).first()
    n, width = 0, first[0] if first else 0
    if width:
        n, *sums = rows.agg(F.count("*"), *[F.sum(F.col("x")[j]) for j in range(width)]).first()
        totals = np.array(sums, dtype=np.int64)
        mean = totals / n
        covariance = _summed_products(rows, lambda x: x - mean, width) / n
        values, vectors = leading_components((covariance + covariance.T) / 2, components)
    if not width or not len(values):
        empty = embeddings.sparkSession.createDataFrame([], f"{schema}, identity_error double")
        return empty.withColumnRenamed("vec", id_column)
    project = (vectors / np.sqrt(values)[:, None]).T
    share = values / np.trace(covariance)
    kept = len(values)
    found = _summed_products(rows, lambda x: (x - mean) @ project, kept) / n
    error = float(np.abs(found - np.eye(kept)).max())

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(-1, width)
            apart = n * x - totals
            squares = (apart**2).sum(axis=1)
            too_large = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec").take(pa.array(np.repeat(np.arange(len(x)), kept))),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * kept, n)),
                    pa.array(np.repeat(squares, kept), mask=np.repeat(too_large, kept)),
                    pa.array(((x - mean) @ project).ravel()),
                    pa.array(np.tile(share, len(x))),
                ],
                ["vec", "component", "n", "deviation", "whitened", "explained"],
            )

    return rows.mapInArrow(transform, schema).withColumn("identity_error", F.lit(error)).withColumnRenamed("vec", id_column)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of all ``embeddings``."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
