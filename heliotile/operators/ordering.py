"""Global row numbers, ordered splits, seeded holdouts and samples without a single-task window.

An unpartitioned ``row_number()`` window moves every row into one task.
Instead :func:`with_position` sorts with range partitioning, writes the sorted
table once (so both passes below see identical partitions), counts rows per
partition, and adds each partition's offset from a small broadcast table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliotile.session import materialize


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` giving each row's place in ``order`` (which must be total)."""
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    stored = materialize(sorted_df, "ordered")
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # at most one row per partition: a window over it is a few thousand rows at most
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = stored.join(F.broadcast(offsets), "_pid").select(
        "*", (F.col("_off") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint").alias(name)
    )
    return out.drop("_pid", "_mid", "_first", "_off")


def with_running_total(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows up to and with this one in ``order`` (which must be total)."""
    stored = materialize(
        df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")), "ordered"
    )
    # one row per partition, as above
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_pid").agg(F.sum(amount).alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    return stored.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.sum(amount).over(inside)).drop(
        "_pid", "_mid", "_off"
    )


def dense_codes(values: DataFrame, col: str, name: str = "code") -> DataFrame:
    """Dense 0-based codes of the distinct values of ``col`` in binary string order."""
    d = values.select(col).distinct()
    return with_position(d, [F.col(col).asc()], "_pos").select(col, (F.col("_pos") - 1).cast("int").alias(name))


def seeded_hash(keys: list[str], seed: int) -> Column:
    """A deterministic pseudo-random sort key from the row keys and a seed."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def ordered_split(df: DataFrame, order: list[Column], train_fraction: float = 0.8) -> DataFrame:
    """'train' for the first floor(f * n) rows in ``order``, 'test' for the rest."""
    n = df.count()
    cut = int(train_fraction * n // 1)
    pos = with_position(df, order, "_pos")
    return pos.withColumn("split", F.when(F.col("_pos") <= cut, "train").otherwise("test")).drop("_pos")


def random_holdout(df: DataFrame, keys: list[str], test_share: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly ceil(share * n) rows marked 'test', chosen by a seeded hash of the keys."""
    import math

    n = df.count()
    k = math.ceil(test_share * n - 1e-9)
    h = seeded_hash(keys, seed)
    pos = with_position(df.withColumn("_h", h), [F.col("_h").asc(), *[F.col(c).asc() for c in keys]], "_pos")
    return pos.withColumn("split", F.when(F.col("_pos") <= k, "test").otherwise("train")).drop("_pos", "_h")


def sample_rows(df: DataFrame, keys: list[str], n: int, seed: int = 42) -> DataFrame:
    """min(n, rows) distinct rows chosen by a seeded hash of their keys (a top-n, not a scan of all)."""
    h = seeded_hash(keys, seed)
    return df.withColumn("_h", h).orderBy(F.col("_h").asc(), *[F.col(c).asc() for c in keys]).limit(n).drop("_h")
