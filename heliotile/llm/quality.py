"""Quality classifier by co-training of a text view and a metadata view.

Two logistic regressions see different features.  Over a few rounds each labels
the unlabelled documents it is sure of for the other.  Both are then calibrated on
labelled documents kept aside, and their log-odds are added up.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotile.llm.common import checkpointed, join_small

TEXT_FEATURES = ["symbols", "capitals", "digits", "marks", "variety", "word_length", "exclaims"]
METADATA_FEATURES = ["size", "lines", "line_size", *(f"source_{k}" for k in range(16)), *(f"language_{k}" for k in range(8))]


def _count(text: Column, characters: str) -> Column:
    """How often any of the characters occurs."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def with_views(documents: DataFrame) -> DataFrame:
    """Add the features of both views (``text_view``, ``metadata_view``) to ``text``, ``lang`` and ``source``.

    A null text counts as empty; null metadata has its own hash bucket.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    words = F.split(F.lower(text), r"\s+")
    n_words = F.size(words).cast("double")
    lines = (_count(text, "\n") + 1).cast("double")
    bucket = lambda c, n: F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit(""))), F.lit(n))
    text_view = {
        "symbols": F.sqrt(_count(text, "#$%&*+/<=>@[\\]^_`{|}~") / size),
        "capitals": F.sqrt(_count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size),
        "digits": F.sqrt(_count(text, "0123456789") / size),
        "marks": F.sqrt(_count(text, ".,;:?") / size),
        "exclaims": F.sqrt(_count(text, "!") / size),
        # distinct words against what a text of this length usually has
        "variety": F.log(F.size(F.array_distinct(words)) / F.pow(n_words, 0.85)),
        "word_length": F.log(size / n_words),
    }
    metadata = {"size": F.log(size), "lines": F.log(lines), "line_size": F.log(size / lines)}
    metadata |= {f"source_{k}": (bucket("source", 16) == k).cast("double") for k in range(16)}
    metadata |= {f"language_{k}": (bucket("lang", 8) == k).cast("double") for k in range(8)}
    view = lambda columns, order: F.array(*(columns[n] for n in order))
    return documents.withColumns(
        {"text_view": view(text_view, TEXT_FEATURES), "metadata_view": view(metadata, METADATA_FEATURES)}
    )


def _log_odds(model: LogisticRegressionModel, view: str) -> Column:
    """A fitted regression as a plain expression over an array column."""
    weights = F.array(*(F.lit(float(w)) for w in model.coefficients))
    total = F.aggregate(F.zip_with(view, weights, lambda x, w: x * w), F.lit(0.0), lambda s, x: s + x)
    return total + F.lit(float(model.intercept))


def _fit(rows: DataFrame, view: str, ridge: float = 1e-3) -> LogisticRegressionModel:
    training = rows.select(array_to_vector(F.col(view)).alias("features"), "label")
    return LogisticRegression(regParam=ridge, maxIter=25).fit(training)


def _chosen_ids(documents: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` labelled ids of ``documents`` and as many unlabelled ones, or all; ``label`` is null for the latter."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
    ids = documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).join(marks, "doc_id", "left")
    ids = checkpointed(ids)
    rows = {r.known: r.n for r in ids.groupBy(F.col("label").isNotNull().alias("known")).agg(F.sum("n").alias("n")).collect()}
    share = {known: int(min(1.0, sample / max(1, rows.get(known, 0))) * 1_000_000_000) for known in (True, False)}
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1_000_000_000))
    return ids.where(place < F.when(F.col("label").isNotNull(), share[True]).otherwise(share[False])).select("doc_id", "label")


def train(
    documents: DataFrame, labels: DataFrame, sample: int = 40_000, rounds: int = 3, sure: float = 0.97
) -> Column:
    """Fit both views by co-training; the result is the combined log-odds as an expression over them.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; repeated labels are averaged).
    About ``sample`` documents with a label take part, all if there are fewer: they
    train and, one in four, calibrate.  About ``sample`` others are the pool that the
    views label for each other when at least ``sure``.  Both are chosen by a hash of
    the id; rows without an id take no part.  With labels of one kind or none the
    result is a constant in favour of keeping.
    """
    ids = checkpointed(_chosen_ids(documents, labels, sample))
    seen = with_views(join_small(documents.select("doc_id", "text", "lang", "source"), ids, ["doc_id"], "inner"))
    seen = seen.select("doc_id", "text_view", "metadata_view", "label")
    seen = checkpointed(seen.withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(4)) == 0).repartition(4))
    known, pool = seen.where("label is not null"), seen.where("label is null")
    kinds = {(r.aside, r.label) for r in known.groupBy("aside", "label").count().collect()}
    if len(kinds) < 4:
        return F.lit(10.0)

    views = ["text_view", "metadata_view"]
    own = known.where("not aside").select(*views, "label")
    training = {view: own for view in views}
    limit = math.log(sure / (1 - sure))
    for _ in range(rounds):
        odds = {view: _log_odds(_fit(training[view], view), view) for view in views}
        for view, other in (views, views[::-1]):
            told = pool.withColumn("odds", odds[other]).where(F.abs("odds") >= limit)
            training[view] = own.unionByName(told.select(*views, (F.col("odds") > 0).cast("double").alias("label")))
    aside = known.where("aside")
    base = aside.agg(F.avg("label")).first()[0]
    combined = F.lit(-math.log(base / (1 - base)))
    for view in views:
        raw = _log_odds(_fit(training[view], view), view)
        scale = LogisticRegression(regParam=1e-2).fit(aside.select(array_to_vector(F.array(raw)).alias("features"), "label"))
        combined = combined + raw * float(scale.coefficients[0]) + float(scale.intercept)
    return combined


def score_quality(documents: DataFrame, log_odds: Column, least: float = 0.5) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``keep`` (score at least ``least``) to every row.

    Whole texts are scored; a null text counts as empty.  Existing columns of the two
    names are replaced, all others pass.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("quality_score", "keep")]
    rows = with_views(documents.select(F.struct(*kept).alias("row"), "text", "lang", "source"))
    scored = rows.withColumn("quality_score", 1 / (1 + F.exp(-log_odds)))
    return scored.select("row.*", "quality_score", (F.col("quality_score") >= least).alias("keep"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every row of ``documents``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    log_odds = train(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(documents.select("doc_id", "text", "lang", "source"), log_odds).drop("text")
