"""Approximate nearest neighbours with one robust-pruned graph per shard of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.llm.common import checkpointed
from heliotile.llm.graph_index import beam_search, build_graph, lift_for_inner_product
from heliotile.llm.vectors import fingerprint, matrix, usable

#: Distinct vectors in a shard, and queries answered by one task.
SHARD, QUERIES = 8192, 4096


def _search(index: pa.Table, queries: pa.Table, found: int, width: int) -> pa.Table:
    """The best ``found`` rows of one shard for one block of queries, and all that equal the last of them."""
    if not index.num_rows or not queries.num_rows:
        return pa.table({**{name: pa.array([], pa.int64()) for name in ("query_id", "h1", "h2")}, "score": pa.array([], pa.float64())})
    order = np.argsort(index.column("place").to_numpy(), kind="stable")
    vectors = matrix(index.column("vector"))[order]
    edges = matrix(index.column("edges"))[order].astype(np.int64)
    h1, h2 = (index.column(name).to_numpy()[order] for name in ("h1", "h2"))
    start = int(index.column("start")[0].as_py())
    points = lift_for_inner_product(vectors)
    wanted = matrix(queries.column("vector"))
    asked = queries.column("query_id").to_numpy()
    take = min(found, len(vectors))
    out = []
    for at in range(0, len(wanted), 256):
        block = wanted[at : at + 256]
        lifted = np.concatenate([block, np.zeros((len(block), 1))], axis=1).astype(np.float32)
        ids, _ = beam_search(points, edges, start, lifted, max(width, take))
        # scores of the whole beam in double precision, on the original vectors
        scores = np.einsum("ijk,ik->ij", vectors[ids], block)
        scores[ids < 0] = -np.inf
        last = np.sort(scores, axis=1)[:, -take]
        r, c = np.nonzero((scores >= last[:, None]) & np.isfinite(scores))
        out.append((asked[at : at + 256][r], h1[ids[r, c]], h2[ids[r, c]], scores[r, c]))
    return pa.table(dict(zip(("query_id", "h1", "h2", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    degree: int = 32,
    build_width: int = 64,
    search_width: int = 192,
) -> DataFrame:
    """The ``k`` rows of largest inner product for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner
    product in double precision), nearest first, ties to the smaller id; a row is
    never its own neighbour.  With fewer rows than ``k`` all are returned.

    Distinct vectors are dealt to shards of about ``SHARD``; each shard's graph
    is built once and saved, then every block of queries walks every shard.
    Exact copies share one graph point that stands for their smallest ids, which
    loses nothing because ties go to smaller ids.

    Null, zero or non-finite vectors and null ids take no part.  Repeated rows
    count once.  An empty table or no query gives an empty result.
    """
    vector = F.col(vector_column)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), *fingerprint(vector), is_query.alias("asks")
    ).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    copies = rows.select("vec_id", "h1", "h2").distinct()
    smallest = Window.partitionBy("h1", "h2").orderBy("vec_id")
    # the limit is applied before the shuffle as well, so a vector with many copies stays small
    copies = checkpointed(copies.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1))
    points = (
        rows.drop("asks")
        .join(copies.where("n = 1").drop("n"), ["vec_id", "h1", "h2"], "left_semi")
        .dropDuplicates(["h1", "h2"])
    )
    shards = max(1, -(-copies.where("n = 1").count() // SHARD))
    kind = dict(rows.dtypes)["vector"]

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("h1", "ascending"), ("h2", "ascending")])
        edges, start = build_graph(lift_for_inner_product(matrix(table.column("vector"))), degree, build_width)
        lists = pa.ListArray.from_arrays(np.arange(0, edges.size + 1, degree, dtype=np.int32), pa.array(edges.ravel().astype(np.int32)))
        return pa.table(
            {
                "shard": table.column("shard"),
                "place": np.arange(len(table), dtype=np.int32),
                "start": np.full(len(table), start, dtype=np.int32),
                "h1": table.column("h1"),
                "h2": table.column("h2"),
                "vector": table.column("vector"),
                "edges": lists,
            }
        )

    index = checkpointed(
        points.withColumn("shard", F.pmod(F.xxhash64("h1", F.lit("shard")), F.lit(shards)).cast("int"))
        .select("shard", "h1", "h2", "vector")
        .repartition(shards, "shard")
        .groupBy("shard")
        .applyInArrow(build, f"shard int, place int, start int, h1 long, h2 long, vector {kind}, edges array<int>")
    )
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector", "h1")
    asked = asked.groupBy("query_id").agg(F.min_by("vector", "h1").alias("vector"))
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit("block")), F.lit(blocks)).cast("int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    found = (
        index.withColumn("block", every(blocks))
        .groupBy("shard", "block")
        .cogroup(asked.withColumn("shard", every(shards)).groupBy("shard", "block"))
        .applyInArrow(
            lambda a, b: _search(a, b, k + 1, search_width), "query_id long, h1 long, h2 long, score double"
        )
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(copies.select("h1", "h2", "vec_id"), ["h1", "h2"])
        .where("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
