"""Removal of passages that an earlier document already has.

Hashes only propose where documents repeat one another.  What is removed is found
by word automata: the proposed phrases are read from the earlier document, every
batch of documents gets an automaton of its phrases, and each text is streamed
through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.llm.common import checkpointed
from heliotile.llm.text_hash import CASED, mix, span_hashes, utf8, word_spans

#: Words of a run that stands for the phrases around it.
ANCHOR_WORDS = 5
#: Documents read to learn which runs are so common that their rows are dealt to several tasks.
SAMPLE_DOCUMENTS = 1000
#: A run is common from this many documents of the sample on.
COMMON_FROM = 20
#: Tasks that share the rows of a common run.
SHARES = 64

_U = np.uint64


def _run_hashes(word: np.ndarray, size: int, base: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    run = np.zeros(max(0, len(word) - size + 1), dtype=np.uint64)
    for k in range(size):
        run = run * _U(base) + word[k : k + len(run)]
    return mix(run)


def _words(text: np.ndarray) -> np.ndarray:
    return span_hashes(text, *word_spans(text), CASED)


def _anchors(word: np.ndarray, words: int) -> np.ndarray:
    """For each phrase of ``words`` words the smallest hash of a shorter run inside it.

    It depends on the phrase alone, so equal phrases have equal anchors, and neighbours
    mostly share one.
    """
    short = _run_hashes(word, min(ANCHOR_WORDS, words), 0x9E3779B97F4A7C15)
    count = max(0, len(word) - words + 1)
    anchor = short[:count].copy()
    for k in range(1, len(short) - count + 1 if count else 0):
        np.minimum(anchor, short[k : k + count], out=anchor)
    return anchor.view(np.int64)


def _phrases(word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes, of 64 and 31 bits, for each phrase of ``words`` words."""
    first, second = _run_hashes(word, words, 0xD1342543DE82EF95), _run_hashes(word, words, 0xAF251AF3B0F025B5)
    return first.view(np.int64), (second >> _U(33)).astype(np.int32)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of ``values`` the sorted array ``ordered`` holds."""
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values if len(ordered) else np.zeros(len(values), dtype=bool)


def _joined(parts: list[tuple[np.ndarray, ...]], names: dict[str, type]) -> pa.RecordBatch:
    """One Arrow batch of the columns of all ``parts``."""
    columns = zip(*parts, strict=True) if parts else [[]] * len(names)
    arrays = [pa.array(np.concatenate([*c, np.empty(0, kind)]).astype(kind)) for c, kind in zip(columns, names.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [*names])


def _shares(runs: np.ndarray, docs: np.ndarray, common: np.ndarray) -> np.ndarray:
    """0 for most runs; rows of common ones get a number from 1 on by their document."""
    return np.where(_among(runs, common), 1 + mix(docs.astype(np.uint64)) % _U(SHARES), 0)


def _common_runs(texts: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of anchors and phrases that many documents of a bounded sample hold."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in utf8(batch.column("text")):
                word = _words(text)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate([_anchors(word, words), _phrases(word, words)[0]])))], ["run"])

    every = max(1, texts.count() // SAMPLE_DOCUMENTS)
    sample = texts.where(F.pmod(F.xxhash64("doc"), F.lit(every)) == 0)
    counted = sample.select("text").mapInArrow(hashes, "run long").groupBy("run").count().where(F.col("count") >= COMMON_FROM)
    return np.sort(np.array([r.run for r in counted.orderBy(F.desc("count")).limit(100_000).collect()], dtype=np.int64))


def _copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier one has: ``doc``, ``original``.

    Ids that stand for several texts come with a null original.
    """
    content = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit("text"), "text").alias("h2")]
    known = texts.select("doc", *content).groupBy("doc").agg(*[f(h).alias(f"{n}_{h}") for n, f in (("low", F.min), ("high", F.max)) for h in ("h1", "h2")])
    known = checkpointed(known)
    one_text = F.expr("low_h1 = high_h1 and low_h2 = high_h2")
    several = known.where(~one_text).select("doc", F.lit(None).cast("long").alias("original"))
    known = known.where(one_text).select("doc", F.col("low_h1").alias("h1"), F.col("low_h2").alias("h2"))
    # the rows of one content are dealt to shares, each with an original; these have one among themselves
    share = Window.partitionBy("h1", "h2", F.pmod(F.xxhash64("doc"), F.lit(SHARES)))
    near = known.withColumn("original", F.min("doc").over(share))
    least = near.where("doc = original").withColumn("original", F.min("doc").over(Window.partitionBy("h1", "h2")))
    copies = near.where("doc > original").unionByName(least.where("doc > original")).select("doc", "original")
    return checkpointed(copies.unionByName(several))


def _cover(starts: np.ndarray, words: int) -> np.ndarray:
    """Positions in the sorted ``starts`` of few phrases that cover the same words as all of them."""
    chosen, at = [], 0
    while at < len(starts):
        chosen.append(at)
        at = max(at + 1, int(np.searchsorted(starts, starts[at] + words, side="right")) - 1)
    return np.array(chosen, dtype=np.int64)


def _repeats(texts: DataFrame, copies: DataFrame, words: int) -> DataFrame:
    """Phrases to look for in each document: ``doc``, and where an earlier one has them, ``source`` and ``start``."""
    common = texts.sparkSession.sparkContext.broadcast(_common_runs(texts, words))
    originals = texts.join(copies.where("original is not null"), "doc", "left_anti")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.unique(_anchors(_words(text), words)) for text in utf8(batch.column("text"))]
            run = np.concatenate([*runs, np.empty(0, np.int64)])
            doc = np.repeat(batch.column("doc").to_numpy(), [len(r) for r in runs])
            yield _joined([(run, _shares(run, doc, common.value), doc)], {"run": np.int64, "share": np.int32, "doc": np.int64})

    same_run = Window.partitionBy("run", "share")
    shared = (
        originals.mapInArrow(anchors, "run long, share int, doc long")
        .withColumns({"low": F.min("doc").over(same_run), "high": F.max("doc").over(same_run)})
        .where("share > 0 or low < high")
        .groupBy("doc")
        .agg(F.collect_list("run").alias("runs"))  # at most the document's own
    )

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, parts = batch.column("runs"), []
            for row, (doc, text) in enumerate(zip(batch.column("doc").to_pylist(), utf8(batch.column("text")), strict=True)):
                word = _words(text)
                start = np.flatnonzero(_among(_anchors(word, words), np.sort(runs[row].values.to_numpy())))
                first, second = _phrases(word, words)
                parts.append((first[start], second[start], _shares(first[start], np.full(len(start), doc), common.value), np.full(len(start), doc), start))
            yield _joined(parts, {"h1": np.int64, "h2": np.int32, "share": np.int32, "doc": np.int64, "start": np.int32})

    place = F.struct("doc", "start")
    held = texts.join(shared, "doc").mapInArrow(phrases, "h1 long, h2 int, share int, doc long, start int")
    held = held.withColumn("first", F.min(place).over(Window.partitionBy("h1", "h2", "share")))
    # each share of a common phrase has an earliest place; all but one of these come after another share's
    # (one condition, so that the rows are filtered after the shuffle, which both branches then share)
    least = held.where(F.when(F.col("doc") == F.col("first.doc"), F.col("share")) > 0)
    least = least.withColumn("first", F.min(place).over(Window.partitionBy("h1", "h2")))
    later = held.unionByName(least).where(F.col("doc") > F.col("first.doc"))
    found = later.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "first"))).alias("found"))
    several = copies.where("original is null").select("doc", F.lit(True).alias("several"))
    found = found.join(several, "doc", "left")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            ends = found.offsets.to_numpy()
            places = found.values
            starts = places.field("start").to_numpy()
            # positions of several texts can't cover for one another
            all_ = batch.column("several").is_valid().to_pylist()
            picked = [
                np.arange(low, high) if every else low + _cover(starts[low:high], words)
                for low, high, every in zip(ends[:-1], ends[1:], all_, strict=True)
            ]
            rows = pa.array(np.concatenate(picked))
            docs = batch.column("doc").take(pa.array(np.repeat(np.arange(len(picked)), [len(p) for p in picked])))
            first = places.field("first").take(rows)
            yield pa.RecordBatch.from_arrays([docs, first.field("doc"), first.field("start")], ["doc", "source", "start"])

    return found.mapInArrow(cover, "doc long, source long, start int")


def _read_phrases(texts: DataFrame, repeats: DataFrame, words: int) -> DataFrame:
    """The words of every place that ``repeats`` names: ``source``, ``start``, ``phrase``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, starts in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "starts")), strict=True):
                split = text.encode().split()
                out += [(doc, start, b" ".join(split[start : start + words])) for start in starts if start + words <= len(split)]
            columns = [*zip(*out, strict=True)] or [(), (), ()]
            kinds = [pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["source", "start", "phrase"])

    places = repeats.groupBy(F.col("source").alias("doc")).agg(F.collect_set("start").alias("starts"))
    return texts.join(places, "doc").mapInArrow(read, "source long, start int, phrase binary")


def _split(phrase: bytes, words: int) -> list[bytes]:
    """Phrases of ``words`` words that together cover a whole text."""
    split = phrase.split()
    last = len(split) - words
    return [b" ".join(split[at : at + words]) for at in [*range(0, last, words), last]] if last >= 0 else []


def _removed(texts: list[list[bytes]], docs: list[int | None], known: dict[bytes, int]) -> Iterator[np.ndarray]:
    """For each split text which of its words an earlier document's phrase covers.

    ``known`` has phrases with the smallest id of a document they were read from.
    """
    numbers = {word: n for n, word in enumerate({word for phrase in known for word in phrase.split()}, 1)}
    # the automaton looks through a node's branches one by one, so a word is spelled with three digits of their own ranges
    base = 2 + int(len(numbers) ** (1 / 3))
    spell = lambda n: chr(1 + n % base) + chr(1 + base + n // base % base) + chr(1 + 2 * base + n // base**2)
    spelled, unknown = {word: spell(n) for word, n in numbers.items()}, spell(0)
    automaton = ahocorasick.Automaton()
    for phrase, source in known.items():
        split = phrase.split()
        automaton.add_word("".join([spelled[word] for word in split]), (len(split), source))
    automaton.make_automaton()
    for split, doc in zip(texts, docs, strict=True):
        edges = np.zeros(len(split) + 1, dtype=np.int64)
        if known and doc is not None:
            for end, (length, source) in automaton.iter("".join([spelled.get(word, unknown) for word in split])):
                if source < doc:
                    edges[end // 3 + 1 - length] += 1
                    edges[end // 3 + 1] -= 1
        yield np.cumsum(edges[:-1]) > 0


def remove_repeats(documents: DataFrame, words: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the passages that a document of smaller id has.

    A word goes if it lies in a run of ``words`` words that also stands, word for
    word, somewhere in a document of smaller id.  Words are parted by white space and
    compared unchanged.  Columns: the id, ``n_words``, ``n_removed``, ``kept`` (the words
    left, with one space between them) and ``removed`` (spans of removed words, as
    first word and word after the last).

    Every row gives one row.  A null text is empty.  Rows with a null id lose nothing
    and take nothing from others.  Rows that share an id don't count as earlier than
    one another.  An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts, nameless = rows.where("doc is not null"), rows.where("doc is null")
    copies = _copies(texts)
    repeats = _repeats(texts, copies, words)
    phrases = repeats.join(_read_phrases(texts, repeats, words), ["source", "start"])
    wanted = phrases.groupBy("doc").agg(F.collect_list(F.struct("source", "phrase")).alias("phrases"))  # at most the document's words

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, originals = batch.column("doc").to_pylist(), batch.column("original").to_pylist()
            texts = [text.encode() for text in batch.column("text").to_pylist()]
            known: dict[bytes, int] = {}
            given = batch.column("phrases").flatten()
            found = [*zip(given.field("phrase").to_pylist(), given.field("source").to_pylist(), strict=True)]
            # a copy has its original's words, so that one's phrases are read from it
            found += [(p, o) for text, o in zip(texts, originals, strict=True) if o is not None for p in _split(text, words)]
            for phrase, source in found:
                known[phrase] = min(source, known.get(phrase, source))
            split = [text.split() for text in texts]
            sizes, gone, kept, spans = [], [], [], []
            for terms, removed in zip(split, _removed(split, docs, known), strict=True):
                sizes.append(len(terms))
                gone.append(int(removed.sum()))
                edge = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
                spans.append([{"start": a, "end": b} for a, b in zip(edge[::2], edge[1::2], strict=True)])
                left, at = [], 0
                for a, b in zip(edge[::2], edge[1::2], strict=True):
                    left += terms[at:a]
                    at = b
                kept.append(b" ".join(left + terms[at:]).decode())
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string()), pa.array(spans, span)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_words", "n_removed", "kept", "removed"])

    nothing: list[Column] = [F.lit(None).cast("array<struct<source:bigint,phrase:binary>>").alias("phrases"), F.lit(None).cast("long").alias("original")]
    given = texts.join(wanted, "doc", "left").join(copies, "doc", "left").unionByName(nameless.select("*", *nothing))
    schema = "doc long, n_words long, n_removed long, kept string, removed array<struct<start:int,end:int>>"
    return given.mapInArrow(strip, schema).withColumnRenamed("doc", id_column)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without repeated passages of 13 words and more; kept text as its SHA-256."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")
