"""Statistics operators: exact quantiles, describe, correlations and per-group trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotile.operators.ordering import with_running_total


def to_long(df: DataFrame, keys: list[str], cols: list[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` to (keys..., name, value) as doubles."""
    return df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
        ).alias("_s"),
    ).select(*keys, f"_s.{name}", f"_s.{value}")


def exact_quantiles(long: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """(group, q, quantile): exact quantiles with linear interpolation at position q * (n - 1).

    Equal values are counted first, so a column that is mostly one value stays
    small.  The distinct values are then sorted over all tasks with a running total
    of their counts, and each quantile picks the one or two values whose ranks it
    needs.  No group is ever gathered into one task.
    """
    counts = long.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    upto = with_running_total(counts, [F.col(group).asc(), F.col("_v").asc()], "_n", "_upto")
    size = upto.groupBy(group).agg(F.min(F.col("_upto") - F.col("_n")).alias("_start"), F.sum("_n").alias("_total"))
    need = size.select(group, "_start", "_total", F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q"))
    need = need.withColumn("_h", F.col("q") * (F.col("_total") - 1)).select(
        group, "q", (F.col("_h") - F.floor("_h")).alias("_part"),
        (F.col("_start") + F.floor("_h")).alias("_lo"), (F.col("_start") + F.ceil("_h")).alias("_hi"),
    )
    rank = need.select(group, F.explode(F.array("_lo", "_hi")).alias("_rank")).distinct()
    holds = (F.col("_rank") < F.col("_upto")) & (F.col("_rank") >= F.col("_upto") - F.col("_n"))
    picked = upto.join(rank, group).where(holds).select(group, "_rank", "_v")
    lo = picked.select(group, F.col("_rank").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(group, F.col("_rank").alias("_hi"), F.col("_v").alias("_vhi"))
    return need.join(lo, [group, "_lo"]).join(hi, [group, "_hi"]).select(
        group, "q", (F.col("_vlo") + F.col("_part") * (F.col("_vhi") - F.col("_vlo"))).alias("quantile")
    )


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, count, mean, std, min, q25, q50, q75, max) with exact interpolated quartiles."""
    long = to_long(df, [], cols, "column_name", "v")
    base = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = exact_quantiles(long, "column_name", "v", [0.25, 0.5, 0.75])
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    out = base.join(wide, "column_name", "left")
    return out.select(
        "column_name", F.col("count").cast("bigint"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """(a, b, corr, n) for every ordered pair: Pearson over pairwise complete rows.

    Built from ``regr_sxy``, ``regr_sxx`` and ``regr_syy`` (``corr`` raises on a
    constant column under ANSI mode); null for zero variance or fewer than two rows.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        x = F.col(a).cast("double")
        y = F.col(b).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n{k}"),
            F.regr_sxy(y, x).alias(f"sxy{k}"),
            F.regr_sxx(y, x).alias(f"sxx{k}"),
            F.regr_syy(y, x).alias(f"syy{k}"),
        ]
    w = df.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        n, sxy, sxx, syy = (F.col(f"{s}{k}") for s in ("n", "sxy", "sxx", "syy"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        c = F.when(defined, F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy))
        c = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))
        structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), c.alias("corr"), n.cast("bigint").alias("n")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), c.alias("corr"), n.cast("bigint").alias("n")))
    return w.select(F.inline(F.array(*structs)))


def group_trends(df: DataFrame, key: str, time: str, cols: list[str]) -> DataFrame:
    """(key, feature, n, slope, intercept): least-squares line of each column on ``time``
    per key over non-null points; only features with two or more points."""
    aggs = []
    for c in cols:
        y = F.col(c).cast("double")
        x = F.col(time).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"{c}__n"),
            F.regr_slope(y, x).alias(f"{c}__s"),
            F.regr_intercept(y, x).alias(f"{c}__i"),
        ]
    g = df.groupBy(key).agg(*aggs)
    s = g.select(
        key,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(f"{c}__n").cast("bigint").alias("n"),
                        F.col(f"{c}__s").alias("slope"),
                        F.col(f"{c}__i").alias("intercept"),
                    )
                    for c in cols
                ]
            )
        ),
    )
    return s.where(F.col("n") >= 2)


def quantile_cut(df: DataFrame, col: str, q: float) -> DataFrame:
    """One-row frame with the exact q-quantile of ``col`` (interpolated) as ``cut``."""
    long = df.select(F.lit("c").alias("_g"), F.col(col).cast("double").alias("_v"))
    return exact_quantiles(long, "_g", "_v", [q]).select(F.col("quantile").alias("cut"))
