"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage is a function of (spark, documents, data folder).  All but the last
return rows with the columns of ``documents``; what a stage drops is gone for the
stages after it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotile.llm.bpe import encode_texts
from heliotile.llm.common import checkpointed
from heliotile.llm.language_id import identify, train_on_documents
from heliotile.llm.mixing import mix, standard_levels
from heliotile.llm.ngram_join import jaccard_groups
from heliotile.llm.quality import score_quality
from heliotile.llm.quality import train as train_quality
from heliotile.session import materialize


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no language fits better than all others together."""
    found = identify(documents, train_on_documents(documents))
    return found.where("lang_pred != 'und' and score >= 0.5").select(documents.columns)


def keep_good_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    log_odds = train_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(documents, log_odds).where("keep").select(documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group with 80 % equal five-word runs.

    Rows without an id can't be told apart and stay; of rows that share an id one stays.
    """
    groups = jaccard_groups(documents, words=5, percent=80)
    ids = groups.where("doc_id is not null").groupBy("doc_id", "component_id").agg(F.count("*").alias("copies"))
    gone = checkpointed(ids.where("doc_id != component_id or copies > 1"))
    left = documents.join(gone.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti")
    again = gone.where("doc_id = component_id").select("doc_id")
    if not again.isEmpty():
        left = left.unionByName(documents.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return left.select(documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that domains, languages and sources reach their target weights.

    A document that is read several times, four at most, comes as so many rows.  The
    budget gives every domain at least its own tokens, so no domain shrinks for the
    weights of the others.  Inside a domain, a language or source above its weight
    is read in part.
    """
    mixed = mix(documents, standard_levels(), budget_share=None)
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "epochs_read"))).select(documents.columns)


def encode_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(documents, path, with_text=False).drop("text")


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, sf_dir), name.lower().replace(" ", "-"))
    return documents
