"""Mixing a corpus to target weights by hierarchical token budgets.

A token budget flows down a tree of levels, for example domain, language and
source.  A node that can't use its share passes the rest to its siblings, and only
what a whole branch can't use reaches the branches beside it.  Each leaf then
reads its documents in a seeded order per epoch and takes the longest prefix that
fits its budget.  All of it is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.llm.common import checkpointed, join_small

#: Slices of a leaf's order in which tokens are summed before single documents are looked at.
SLICES = 4096


def text_tokens(text: Column) -> Column:
    """Tokens of a text as budgets count them: runs of anything but white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` of each parent over its nodes by ``weight``, none above its ``room``.

    Nodes fill up in the order of room per weight.  A node is full exactly when its
    room is at most its part of what the nodes before it leave.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.greatest(F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0)), F.lit(0.0))
    level = F.col("left") / F.col("onward")
    full = F.col("room") <= F.col("weight") * level
    # all nodes after the first that isn't full share at its level
    first = F.min(F.when(~full, F.struct("spot", level.alias("level")))).over(Window.partitionBy(*parent))
    return (
        nodes.withColumns({"left": left, "onward": F.sum("weight").over(onward), "spot": F.row_number().over(order)})
        .withColumn("first", first)
        .withColumn("budget", F.when(full & (F.col("first").isNull() | (F.col("spot") < F.col("first.spot"))), F.col("room")).otherwise(F.col("weight") * F.col("first.level")))
        .drop("left", "onward", "spot", "first")
    )


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], budget: float, epochs: int
) -> DataFrame:
    """Tokens that each leaf may use: ``leaves`` (levels and ``tokens``) with ``budget``."""
    out = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs))).withColumn("budget", F.lit(float(budget)))
    for depth, (level, given) in enumerate(zip(levels, weights, strict=True)):
        path = list(levels[: depth + 1])
        table = F.create_map(*(F.lit(x) for pair in given.items() for x in pair)) if given else None
        weight = F.coalesce(table[F.col(level)], F.lit(1.0)) if given else F.lit(1.0)
        nodes = out.groupBy(*path).agg(F.sum("room").alias("room"), F.first("budget").alias("budget"))
        nodes = nodes.withColumns({"weight": weight.cast("double"), "node": F.col(level)}).where("weight > 0 and room > 0")
        shared = _share_out(nodes, path[:-1]).select(*path, "budget")
        out = checkpointed(out.drop("budget").join(shared, path))
    return out.drop("room")


def _covering_budget(leaves: DataFrame, level: str, weights: Mapping[str, float]) -> float:
    """The least budget whose split by weight gives each node of the top level all of its tokens."""
    sizes = leaves.groupBy(level).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))[F.col(level)] if weights else F.lit(None)
    nodes = sizes.withColumn("weight", F.coalesce(given.cast("double"), F.lit(1.0))).where("weight > 0")
    return nodes.agg(F.coalesce(F.sum("weight") * F.max(F.col("tokens") / F.col("weight")), F.lit(0.0))).first()[0]


def mix(
    documents: DataFrame,
    levels: Mapping[str, tuple[Column, Mapping[str, float]]],
    budget_share: float | None = 0.75,
    epochs: int = 4,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``epochs_read`` to every chosen row and drop the others.

    ``levels`` names the tree's levels from the top; each has the column that gives
    a row's node and target weights by node (1 for nodes not named; 0 shuts a node
    out).  The whole budget is ``budget_share`` times the corpus's tokens; None takes
    the least budget that gives each node of the top level all of its tokens.  No
    document is read more than ``epochs`` times.  A leaf with budget for two and a
    half epochs reads all of its documents twice and the first half, by tokens, of
    the third epoch's order.  The order is a hash of seed, epoch and id, so a rerun
    chooses the same rows.

    Null nodes form a node of their own, named ``(none)``.  Documents without tokens
    cost nothing and follow their place in the order.  Rows of one id share one
    place and are taken together or not at all; null ids are one such group.  Other
    columns pass unchanged, and an empty table gives an empty result.
    """
    names = [f"__{n}" for n in levels]
    node = [F.coalesce(c.cast("string"), F.lit("(none)")) for c, _ in levels.values()]
    rows = documents.withColumns(dict(zip(names, node, strict=True)))
    counted = checkpointed(
        rows.select(*names, F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), text_tokens(F.col(text_column)).alias("n"))
    )
    leaves = checkpointed(counted.groupBy(*names).agg(F.sum("n").alias("tokens")))
    weights = [w for _, w in levels.values()]
    if budget_share is None:
        budget = _covering_budget(leaves, names[0], weights[0])
    else:
        budget = budget_share * leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    budgets = leaf_budgets(leaves, names, weights, budget, epochs)
    whole = F.floor(F.col("budget") / F.col("tokens") + F.lit(1e-9))
    budgets = checkpointed(
        budgets.withColumn("__whole", whole.cast("int")).withColumn("rest", F.col("budget") - F.col("__whole") * F.col("tokens"))
    )

    place = lambda i: F.xxhash64(F.lit(seed), F.col("__whole"), i)
    slice_of = lambda p: F.shiftrightunsigned(p.bitwiseXOR(F.lit(-(2**63))), 52).cast("int")
    ordered = join_small(counted, budgets.select(*names, "__whole", "rest"), names, "inner")
    ordered = ordered.withColumn("place", place(F.col("id"))).withColumn("slice", slice_of(F.col("place")))
    slices = ordered.groupBy(*names, "slice", "rest").agg(F.sum("n").alias("n"))
    running = Window.partitionBy(*names).orderBy("slice")
    # the slice in which a leaf's budget ends, with what is left for it
    last = (
        slices.withColumn("upto", F.sum("n").over(running))
        .where("upto > rest")
        .groupBy(*names)
        .agg(F.min_by(F.struct("slice", (F.col("rest") - F.col("upto") + F.col("n")).alias("spare")), "slice").alias("end"))
        .select(*names, "end.slice", "end.spare")
    )
    last = checkpointed(last)
    ties = join_small(ordered, last, [*names, "slice"], "inner").groupBy(*names, "slice", "spare", "place").agg(F.sum("n").alias("n"))
    within = Window.partitionBy(*names, "slice").orderBy("place")
    stop = ties.withColumn("upto", F.sum("n").over(within)).where("upto > spare").groupBy(*names).agg(F.min("place").alias("__stop"))
    plan = checkpointed(budgets.select(*names, "__whole").join(stop, names, "left"))
    # a leaf without a stop has room for its whole partial epoch only if its budget is that large, i.e. never above tokens
    again = F.when(F.col("__stop").isNull(), 0).when(place(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) < F.col("__stop"), 1).otherwise(0)
    return (
        join_small(rows, plan, names, "inner")
        .withColumn("epochs_read", (F.col("__whole") + again).cast("int"))
        .where("epochs_read > 0")
        .drop(*names, "__whole", "__stop")
    )


#: Target weights of the standard mix: long documents, and languages other than English, count for more.
DOMAIN_WEIGHTS = {"long": 0.5, "medium": 0.4, "short": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def standard_levels() -> dict[str, tuple[Column, Mapping[str, float]]]:
    """Domain (by length of the document), then language, then source in equal parts."""
    length = F.coalesce(F.length("text"), F.lit(0))
    domain = F.when(length >= 8000, "long").when(length >= 1000, "medium").otherwise("short")
    return {"domain": (domain, DOMAIN_WEIGHTS), "language": (F.col("lang"), LANGUAGE_WEIGHTS), "source": (F.col("source"), {})}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen ``documents`` and how often each is read, for the standard mix."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(documents, standard_levels()).select("doc_id", "lang", "source", "epochs_read")
