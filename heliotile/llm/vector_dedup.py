"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), nearest
first.  An inverted list per pivot holds the vectors that name it.  Two vectors
are compared when they share enough pivots, and the comparison is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotile.llm.common import checkpointed
from heliotile.llm.components import connected_components, smallest_reachable
from heliotile.llm.vectors import fingerprint, matrix, usable

#: Vectors of one inverted list that are compared in one block.
BLOCK = 2048


def _spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows of ``sample``, each the farthest from those taken before it."""
    taken = [0]
    nearest = sample @ sample[0]
    while len(taken) < min(count, len(sample)):
        taken.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, sample @ sample[taken[-1]])
    return sample[taken]


def _block_links(table: pa.Table, threshold: float, min_shared: int) -> pa.Table:
    """Links inside one block pair of one pivot's list: counts per vector and its smallest linked id."""
    pivot, low, high = (table.column(c)[0].as_py() for c in ("pivot", "low", "high"))
    ids = table.column("vec_id").to_numpy()
    weight = table.column("copies").to_numpy()
    part = table.column("part").to_numpy()
    named = matrix(table.column("pivots")).astype(np.int64)
    vectors = matrix(table.column("vector"))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.argsort(ids, kind="stable")
    ids, weight, part, named, vectors = ids[order], weight[order], part[order], named[order], vectors[order]
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)

    shared = np.zeros((len(left), len(right)), dtype=np.int16)
    earlier = np.zeros(shared.shape, dtype=bool)  # pairs that an earlier pivot's list compares
    by_pivot = np.unique(named)
    for p in by_pivot:
        holds = (named == p).any(axis=1)
        cell = np.ix_(np.flatnonzero(holds[left]), np.flatnonzero(holds[right]))
        shared[cell] += 1
        if p < pivot:
            earlier[cell] = True
    linked = (vectors[left] @ vectors[right].T >= threshold) & (shared >= min_shared) & ~earlier
    links = np.zeros(len(ids), dtype=np.int64)
    if low == high:
        np.fill_diagonal(linked, False)
        links[left] += linked @ weight[right]
    else:
        links[left] += linked @ weight[right]
        links[right] += linked.T @ weight[left]
    root = smallest_reachable(linked, left, right, len(ids))
    some = links > 0
    names = {name: table.column(name).take(order[some]) for name in ("h1", "h2")}
    return pa.table({**names, "vec_id": ids[some], "links": links[some], "root": ids[root[some]]})


def near_duplicates(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    pivots_per_vector: int = 8,
    min_shared: int = 2,
    max_pivots: int = 65_536,
) -> DataFrame:
    """Link vectors of cosine >= ``threshold``: one row per input row.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (the vector is its component's smallest id).

    The number of pivots is the square root of the number of distinct vectors
    (at least 64, at most ``max_pivots``), taken far apart from a sample four
    times as large; the index holds every vector.  Exact copies are folded into
    one weighted vector first.  A long inverted list is cut into blocks that are
    compared pair by pair; tasks return counts and one tree per block, never
    pairs, so a large group of similar vectors stays cheap to move.

    Null, zero or non-finite vectors link with nothing (0 links, own component);
    a null id gives null ``component_id`` and ``kept``.  Repeated rows count as one
    vector; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), *fingerprint(vector))
    known = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    members = checkpointed(known.select("vec_id", "h1", "h2").distinct())
    classes = members.groupBy("h1", "h2").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = checkpointed(classes)
    count = classes.count()
    links = spark.createDataFrame([], "h1 long, h2 long, vec_id long, links long, root long")
    distinct = known.join(classes, ["vec_id", "h1", "h2"]).dropDuplicates(["h1", "h2"])
    wanted = max(64, min(max_pivots, math.isqrt(count)))
    sample = distinct.orderBy("h1", "h2").select("vector").limit(4 * wanted).toArrow().column("vector") if count > 1 else []
    if len(sample) > 1:
        points = matrix(sample)
        points = _spread_pivots(points / np.linalg.norm(points, axis=1, keepdims=True), wanted)
        near = min(pivots_per_vector, len(points))
        least = min(min_shared, near)
        shared_points = spark.sparkContext.broadcast(points)

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reference = shared_points.value
            for batch in batches:
                if batch.num_rows:
                    closeness = matrix(batch.column("vector")) @ reference.T
                    nearest = np.argsort(-closeness, axis=1, kind="stable")[:, :near].astype(np.int32)
                    lists = pa.ListArray.from_arrays(
                        np.arange(0, nearest.size + 1, near, dtype=np.int32), pa.array(nearest.ravel())
                    )
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "pivots"])

        kind = dict(distinct.dtypes)["vector"]
        described = checkpointed(
            distinct.select("h1", "h2", "vec_id", "copies", "vector").mapInArrow(
                describe, f"h1 long, h2 long, vec_id long, copies long, vector {kind}, pivots array<int>"
            )
        )
        listed = described.withColumn("pivot", F.explode("pivots"))
        sizes = described.select(F.explode("pivots").alias("pivot")).groupBy("pivot").count()
        blocks = sizes.select("pivot", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
        placed = (
            listed.join(F.broadcast(blocks), "pivot")  # one row per pivot, at most max_pivots
            .withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit("part")), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .drop("parts", "other")
        )
        links = checkpointed(
            placed.groupBy("pivot", "low", "high").applyInArrow(
                lambda table: _block_links(table, threshold, least), "h1 long, h2 long, vec_id long, links long, root long"
            )
        )
    direct = links.groupBy("h1", "h2").agg(F.sum("links").alias("links"))
    direct = classes.join(direct, ["h1", "h2"], "left").select(
        "h1", "h2", F.col("vec_id").alias("first_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = checkpointed(members.join(direct, ["h1", "h2"]).select("vec_id", "h1", "h2", "first_id", "n_links"))
    edges = links.select("vec_id", "root").unionByName(linked.select("vec_id", F.col("first_id").alias("root")))
    components = connected_components(edges, "vec_id", "root").withColumnRenamed("id", "vec_id")
    return (
        rows.select("vec_id", "h1", "h2")
        .join(linked.drop("first_id"), ["vec_id", "h1", "h2"], "left")
        .join(components, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``embeddings`` at cosine 0.9."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
