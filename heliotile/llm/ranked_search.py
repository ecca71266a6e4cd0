"""Ranked lexical search: every task reads impact-sorted term lists of its documents until no rank can change.

The lists are read from the highest impact down (the no-random-access threshold
method).  Each document seen so far has a lower bound, the impacts read for it,
and an upper bound, which adds the last impact read from every list that has
not shown it yet.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.llm.common import checkpointed

#: Most pairs of an item and a term whose vocabulary is sent to the tasks at once; more are searched in further blocks.
BLOCK_TERMS = 1_000_000
#: Entries of term lists that a task holds at once; a task with more searches them part by part.
PART_ENTRIES = 4_000_000
#: Entries read from every list in the first round; each round reads four times as many as the one before.
FIRST_READ = 64

# A term is a run of digits, letters and non-ASCII characters; only A-Z are lower-cased.
_TERM_BYTES = bytes(
    code + 32 if 0x41 <= code <= 0x5A else code if code >= 0x80 or chr(code).isalnum() else 0x20 for code in range(256)
)


def _terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included; null has none."""
    return (text or b"").translate(_TERM_BYTES).split()


def _item_terms(items: DataFrame, item_column: str, text_column: str) -> DataFrame:
    """Distinct pairs of an item's id and one of its terms."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, term) for row, text in enumerate(batch.column("text").to_pylist()) for term in set(_terms(text))]
            rows = pa.array([row for row, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("item").take(rows), pa.array([t for _, t in found], pa.binary())], ["item", "term"])

    kind = dict(items.dtypes)[item_column]
    rows = items.select(F.col(item_column).alias("item"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(split, f"item {kind}, term binary").distinct()


def _entries(documents: DataFrame, vocabulary: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """Per document with a term: its number of terms, and which terms of the vocabulary it holds how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in batch.column("text"):
                terms = _terms(text.as_py())
                held = {known[t]: n for t, n in Counter(terms).items() if t in known}
                sizes.append(len(terms))
                numbers.append([*held])
                counts.append([*held.values()])
            columns = [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "terms", "counts"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc long, n long, terms array<int>, counts array<long>").where("n > 0")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``k`` best, and their exact scores.

    Each list has document numbers below ``size`` and their impacts, highest
    first.  All documents that tie with the last place are returned.  Scores stay
    below 2**53, so sums of doubles are exact.
    """
    lower, depth, step = np.zeros(size), 0, FIRST_READ
    read: list[tuple[np.ndarray, int]] = []
    while True:
        for number, (docs, impacts) in enumerate(lists):
            part = docs[depth : depth + step]
            lower += np.bincount(part, impacts[depth : depth + step], size)
            read.append((part, number))
        depth, step = depth + step, step * 4
        # no unread entry of a list exceeds the last one read
        frontier = np.array([impacts[depth - 1] if depth < len(impacts) else 0 for _, impacts in lists], dtype=float)
        last = np.partition(lower, size - k)[size - k] if size > k else 0.0
        if frontier.sum() < last or not frontier.any():
            break
    seen = np.zeros(size)
    for part, number in read:
        if frontier[number]:
            seen[part] += frontier[number]  # a list shows a document once
    open_ = (lower > 0) & (lower + frontier.sum() - seen >= last)
    # membership is down to the open documents; their intervals close as the lists are read to the end
    for docs, impacts in lists:
        rest = open_[docs[depth:]]
        lower[docs[depth:][rest]] += impacts[depth:][rest]
    chosen = np.flatnonzero(open_)
    if len(chosen) > k:
        chosen = chosen[lower[chosen] >= np.partition(lower[chosen], len(chosen) - k)[len(chosen) - k]]
    return chosen, lower[chosen].astype(np.int64)


def _search_part(batches: list[pa.RecordBatch], items: list[np.ndarray], weights: np.ndarray, totals: tuple[int, int], k: int) -> pa.RecordBatch:
    """The best documents of every item among the rows of ``batches``: ``row`` numbers the item."""
    table = pa.Table.from_batches(batches).combine_chunks()
    ids, sizes = table["doc"].combine_chunks(), table["n"].to_numpy()
    lengths = table["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(ids)), lengths)
    term = table["terms"].combine_chunks().flatten().to_numpy()
    count = table["counts"].combine_chunks().flatten().to_numpy()
    documents, terms = totals
    length = 50 + (50 * sizes * documents) // terms
    impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * length[doc]))
    order = np.lexsort((-impact, term))
    doc, impact = doc[order], impact[order]
    bounds = np.searchsorted(term[order], np.arange(len(weights) + 1))
    sort_ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for number, wanted in enumerate(items):
        lists = [(doc[bounds[t] : bounds[t + 1]], impact[bounds[t] : bounds[t + 1]]) for t in wanted if bounds[t] < bounds[t + 1]]
        if lists:
            chosen, score = best_documents(lists, len(ids), k)
            best = np.lexsort((sort_ids[chosen], -score))[:k]
            found.append((np.full(len(best), number), chosen[best], score[best]))
    row, chosen, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3
    return pa.RecordBatch.from_arrays([pa.array(row), ids.take(pa.array(chosen)), pa.array(score)], ["row", "doc_id", "score"])


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 50,
    item_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for each item: item id, ``rank``, ``doc_id``, ``score``.

    A term scores higher the rarer it is, the more often the document holds it and
    the shorter the document is; scores are whole numbers, so ranks don't depend on
    how the table is split.  Documents without a common term are left out, equal
    scores go by ascending id, a null id last.

    Items without terms give no rows.  Rows of ``items`` that share an id are one
    item with the terms of all of them.  Rows of ``documents`` that share an id are
    ranked one by one.  Empty tables give an empty result.
    """
    spark = documents.sparkSession
    kind = dict(items.dtypes)[item_column]
    schema = f"{item_column} {kind}, rank int, doc_id long, score long"
    wanted = checkpointed(_item_terms(items, item_column, text_column))
    blocks = -(-wanted.count() // BLOCK_TERMS)
    ranked = spark.createDataFrame([], schema)
    for block in range(blocks):
        pairs = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        ranked = ranked.unionByName(_rank_block(documents, pairs, k, id_column, text_column).select(F.col("item").alias(item_column), "rank", "doc_id", "score"))
    return ranked


def _rank_block(documents: DataFrame, pairs: pa.Table, k: int, id_column: str, text_column: str) -> DataFrame:
    """Rank all documents for the items of ``pairs`` (``item``, ``term``), a bounded number."""
    spark = documents.sparkSession
    vocabulary: dict[bytes, int] = {}
    for term in pairs["term"].to_pylist():
        vocabulary.setdefault(bytes(term), len(vocabulary))
    by_item: dict[object, list[int]] = {}
    for item, term in zip(pairs["item"].to_pylist(), pairs["term"].to_pylist(), strict=True):
        by_item.setdefault(item, []).append(vocabulary[bytes(term)])
    entries = checkpointed(_entries(documents, vocabulary, id_column, text_column))
    n_documents, n_terms = entries.agg(F.count("*"), F.sum("n")).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in entries.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    shared = spark.sparkContext.broadcast(([np.array(t) for t in by_item.values()], weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, weight = shared.value
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= PART_ENTRIES:
                yield _search_part(held, lists, weight, (n_documents, n_terms), k)
                held, size = [], 0
        if held:
            yield _search_part(held, lists, weight, (n_documents, n_terms), k)

    found = entries.mapInArrow(search, "row long, doc_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = pa.table({"row": pa.array(range(len(by_item)), pa.int64()), "item": pa.array([*by_item], pairs["item"].type)})
    return best.join(F.broadcast(spark.createDataFrame(names)), "row").select("item", "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents of all ``documents`` for each item of ``benchmark``."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
