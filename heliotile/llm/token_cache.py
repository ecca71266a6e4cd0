"""Token counts through a stored table of counts keyed by content and tokenizer version."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliotile.llm.common import checkpointed
from heliotile.session import output_path, run_key

#: Pieces of text whose counts a task remembers, and those it has met once; each memory is emptied when full.
REMEMBERED = 500_000

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does, remembering the counts of pieces that come again.

    Byte-level vocabularies of this kind start a new token at a space that follows a
    visible character, so a text may be cut there and each piece, with its space, be
    counted alone.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already keeps every core busy with a task of its own
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.remembered: dict[str, int] = {}
        self.met: set[str] = set()
        specials = {t.content for t in self.library.get_added_tokens_decoder().values()}
        # texts that may not be cut at every space: white space on both sides of one, or before a last one, or special strings
        self.whole = re.compile("|".join([r"\s \s", r"\s \Z", *map(re.escape, specials)]))

    def _ask(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        if self.whole.search(text):
            return self._ask([text])[0]
        first, *rest = text.split(" ")
        known = self.remembered
        new = [p for p in rest if p not in known]
        again = self.met.intersection(new)
        if again:
            if len(known) > REMEMBERED:
                known.clear()
                new = rest
            known.update(zip(again, self._ask([f" {p}" for p in again]), strict=True))
            self.met -= again
            new = [p for p in new if p not in known]
        if len(self.met) > REMEMBERED:
            self.met.clear()
        self.met.update(new)
        # pieces met for the first time are counted together; most never come again
        together = " ".join([first, *new])
        asked = [first, *[f" {p}" for p in new]] if self.whole.search(together) else [together]
        return sum(self._ask(asked)) + sum(map(known.get, rest, repeat(0)))


_counters: dict[str, TokenCounter] = {}


def _counter(tokenizer_json: str, digest: str) -> TokenCounter:
    """One counter per Python worker and tokenizer version."""
    if digest not in _counters:
        _counters[digest] = TokenCounter(tokenizer_json)
    return _counters[digest]


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    limit: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Token counts of every row: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Content is keyed by the SHA-256 of the text with null read as empty; nothing
    else is normalised, because the vocabulary tells all other texts apart.  The
    tokenizer's version is the SHA-256 of its file.  Counts found in the table at
    ``cache_path`` are used; each distinct missing content is encoded once, whole,
    and appended there, so a later run encodes only what is new.  A run that is
    repeated or interrupted leaves at most repeated rows of equal value, which
    reading folds.

    Every row gives one row, null ids included; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), text.alias("text"))
    keyed = checkpointed(rows.select("id", F.sha2("text", 256).alias("content"), F.octet_length("text").cast("long").alias("n_bytes")))
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    stored = stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    # one row stands for all copies of a content, so its text is neither gathered by content nor encoded twice
    missing = keyed.groupBy("content").agg(F.min("id").alias("id")).join(stored, "content", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value, version)
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    # a null id or one of several texts finds its row by the content
    texts = rows.withColumn("content", F.sha2("text", 256)).alias("t")
    wanted = missing.hint("shuffle_hash").alias("m")
    texts = texts.join(wanted, F.expr("t.id <=> m.id and t.content = m.content"), "left_semi")
    new = checkpointed(
        texts.select("content", "text").mapInArrow(encode, "content string, n_tokens long").groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    )
    new.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache_path)
    counts = stored.unionByName(new).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "content", "left").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all ``documents``; each data folder has its own cache below the output folder."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = output_path(spark, "token-counts", run_key(data_dir))
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, cache)
