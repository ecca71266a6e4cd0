"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotile.llm.common import checkpointed


def _star(arcs: DataFrame) -> DataFrame:
    """Hang the far end of each arc (``node`` sees ``other``) on the smallest id its node sees.

    The smallest id per node is a partial aggregate, joined back to the arcs, so
    the arcs of one busy node may be split over tasks.
    """
    least = arcs.groupBy("node").agg(F.min("other").alias("seen")).select("node", F.least("node", "seen").alias("root"))
    return arcs.join(least, "node")


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """Smallest reachable id of every id in ``links``: columns ``id``, ``component_id``.

    ``links`` has one undirected link per row; null ends, loops and repeats are
    harmless.  Each pass lets every node hand its larger neighbours, then its
    smaller ones, to the smallest id it sees; the number of passes grows with
    the logarithm of the longest path.  The table is checkpointed after each
    pass and nothing but two sums reaches the driver.
    """
    a, b = F.col(first), F.col(second)
    edges = checkpointed(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _star(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("root").alias("other"))
            .distinct()
        )
        small = _star(large)
        edges = checkpointed(
            small.select(F.explode(F.array(F.struct("node", F.col("root").alias("other")), F.struct(F.col("other").alias("node"), F.col("root").alias("other")))).alias("e"))
            .select("e.*")
            .where("node != other")
            .distinct()
        )
    roots = edges.select(F.col("node").alias("id"), F.col("other").alias("component_id"))
    return roots.unionByName(edges.select(F.col("other").alias("id"), F.col("other").alias("component_id")).distinct())


def smallest_reachable(linked: np.ndarray, left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` rows the smallest row number that links reach inside one block.

    ``linked`` says which of the rows ``left`` link with which of the rows ``right``.
    With rows sorted by id this gives one tree of links per group instead of all pairs.
    """
    root = np.arange(count)
    while linked.any():
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(linked, root[right][None, :], count).min(axis=1))
        root[right] = np.minimum(root[right], np.where(linked, root[left][:, None], count).min(axis=0))
        root = root[root]
        if (root == before).all():
            break
    return root
