"""Language identification with unigram pieces, summed over all ways to cut a word.

Each language has one probability per piece of a fixed public vocabulary.  A
word's probability is the sum over all its segmentations of the product of their
pieces' probabilities, found by the forward recursion; the piece probabilities
are fitted by expectation maximisation over the same segmentations.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotile.llm.common import checkpointed, join_small
from heliotile.llm.text_hash import span_hashes, word_spans

#: Longest word, and longest piece, in bytes; longer runs of letters count as several words.
LONGEST_WORD, LONGEST_PIECE = 24, 12
#: Bytes of text that are worked on at once; a longer text is worked on alone.
CHUNK = 500_000
#: Numbers that scoring holds at once: those of the forward recursion over all languages, or of the pieces looked up.
FORWARD_CELLS = 2_000_000
_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[97:123] = False
_NOT_LETTER[128:] = False
_LETTER = re.compile(r"[^\W\d_]")


def _has_letter(text: str) -> bool:
    """Whether a text holds a letter; the pattern also finds signs such as fractions and raised digits."""
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


class Pieces:
    """The vocabulary's pieces that can occur inside one word, found by hash."""

    def __init__(self, ranks: str) -> None:
        pieces = [base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line.strip()]
        letters = lambda p: p[:1] + b"x" if p == b" " else p.removeprefix(b" ")
        pieces = [p for p in pieces if len(p) <= LONGEST_PIECE and not _NOT_LETTER[np.frombuffer(letters(p)[:1] if p == b" " else letters(p), np.uint8)].any() or p == b" "]
        text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        end = np.cumsum([len(p) for p in pieces])
        self.keys = np.sort(span_hashes(text, np.append(0, end[:-1]), end))
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    def find(self, words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Every piece in every word as (start, end, word rows, piece numbers), by rising end.

        ``words`` holds one word per row, longest first, a space before each.
        """
        count, width = words.shape
        flat = words.ravel()
        row = np.arange(count) * width
        found = []
        for end in range(1, width + 1):
            rows = row[: np.searchsorted(-lengths, -end, side="right")]
            for start in range(max(0, end - LONGEST_PIECE), end):
                found.append((start, end, rows))
        starts = np.concatenate([r + s for s, _, r in found])
        ends = np.concatenate([r + e for _, e, r in found])
        keys = span_hashes(flat, starts, ends)
        out, at = [], 0
        for start, end, rows in found:
            key = keys[at : at + len(rows)]
            at += len(rows)
            here = np.flatnonzero(self.maybe[key >> np.uint64(42)])
            place = np.minimum(np.searchsorted(self.keys, key[here]), len(self.keys) - 1)
            same = self.keys[place] == key[here]
            if same.any():
                out.append((start, end, here[same], place[same]))
        return out


_pieces: dict[int, Pieces] = {}


def _loaded(ranks: str) -> Pieces:
    """One piece table per Python worker and vocabulary."""
    key = hash(ranks)
    if key not in _pieces:
        _pieces[key] = Pieces(ranks)
    return _pieces[key]


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of the texts (rows, longest first), their lengths, and (text, word) of each occurrence."""
    data = np.frombuffer(" \n".join(texts).lower().encode(), dtype=np.uint8)
    start, end = word_spans(data, _NOT_LETTER)
    parts = -(-(end - start) // LONGEST_WORD)
    if (parts > 1).any():
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, end = np.repeat(start, parts) + step * LONGEST_WORD, np.repeat(end, parts)
        end = np.minimum(end, start + LONGEST_WORD)
    breaks = np.flatnonzero(data == 10)
    if len(breaks) != len(texts) - 1:  # line breaks inside the texts don't part them
        sizes = np.array([len(t.lower().encode()) for t in texts]) + 2
        breaks = np.cumsum(sizes)[:-1] - 1
    owner = np.searchsorted(breaks, start)
    _, first, word = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
    lengths = end[first] - start[first] + 1
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    column = np.arange(LONGEST_WORD)
    rows = np.full((len(first), LONGEST_WORD + 1), 32, dtype=np.uint8)
    rows[:, 1:] = data[np.minimum(start[first][:, None] + column, max(len(data) - 1, 0))] if len(data) else 32
    rows[:, 1:][column >= (lengths - 1)[:, None]] = 32
    return rows, lengths, owner, place[word]


def _portions(column: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Runs of texts that are worked on at once, ``CHUNK`` bytes at most unless one text is longer.

    Only these texts are held as strings; a null is empty.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + CHUNK, side="right")))
        yield slice(at, stop), [t or "" for t in column.slice(at, stop - at).to_pylist()]
        at = stop


def word_log_probabilities(pieces: Pieces, probability: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log probability of each word (row) in each language, over all segmentations."""
    step = max(1, FORWARD_CELLS // ((words.shape[1] + 1) * max(LONGEST_PIECE, probability.shape[1])))
    if len(words) > step:
        parts = [slice(at, at + step) for at in range(0, len(words), step)]
        return np.concatenate([word_log_probabilities(pieces, probability, words[p], lengths[p]) for p in parts])
    forward = np.zeros((words.shape[1] + 1, len(words), probability.shape[1]))
    forward[0] = 1.0
    for start, end, rows, piece in pieces.find(words, lengths):
        forward[end, rows] += forward[start, rows] * probability[piece]
    return np.log(np.maximum(forward[lengths, np.arange(len(words))], 1e-300))


def expected_pieces(
    pieces: Pieces, probability: np.ndarray, words: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Expected uses of each piece in words seen ``counts`` times, for one language."""
    found = pieces.find(words, lengths)
    forward = np.zeros((words.shape[1] + 1, len(words)))
    backward = np.zeros_like(forward)
    forward[0] = 1.0
    every = np.arange(len(words))
    backward[lengths, every] = 1.0
    for start, end, rows, piece in found:
        forward[end, rows] += forward[start, rows] * probability[piece]
    for start, end, rows, piece in reversed(found):
        backward[start, rows] += backward[end, rows] * probability[piece]
    scale = counts / np.maximum(forward[lengths, every], 1e-300)
    uses = np.zeros(len(probability))
    for start, end, rows, piece in found:
        np.add.at(uses, piece, forward[start, rows] * probability[piece] * backward[end, rows] * scale[rows])
    return uses


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each portion of texts with their number, by language; a word may come again in the next portion."""
    for batch in batches:
        languages = batch.column("language")
        for language in sorted(set(languages.to_pylist())):
            for _, texts in _portions(batch.column("text").filter(pc.equal(languages, language))):
                words, lengths, _, word = _words(texts)
                spelled = [w[1:n].tobytes() for w, n in zip(words, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([language] * len(words), pa.string()),
                        pa.array(spelled, pa.binary()),
                        pa.array(np.bincount(word, minlength=len(words)), pa.int64()),
                    ],
                    ["language", "word", "n"],
                )


def train(
    labelled: DataFrame, vocabulary_path: str, sample: int = 10_000, rounds: int = 3
) -> tuple[list[str], np.ndarray, str]:
    """Fit piece probabilities on rows of ``text`` and ``language``.

    About ``sample`` rows of each language, chosen by a hash of all their columns,
    are used, and all rows of a language that has fewer.  Word counts per language
    are gathered by Spark; each round sums expected piece counts over them and
    brings back one number per piece and language.
    """
    with open(vocabulary_path, encoding="ascii") as file:
        ranks = file.read()
    shared = labelled.sparkSession.sparkContext.broadcast(ranks)
    labelled = labelled.where("text is not null and language is not null")
    sizes = checkpointed(labelled.groupBy("language").agg((F.lit(float(sample)) / F.count("*")).alias("share")))
    place = F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_000_000)) / 1e9
    chosen = join_small(labelled.withColumn("place", place), sizes, ["language"], "inner").where("place < share")

    counts = chosen.select("language", "text").mapInArrow(count_words, "language string, word binary, n long")
    tasks = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a stated number of partitions, because the rows are few bytes but much work
    counts = checkpointed(counts.repartition(tasks, "word").groupBy("language", "word").agg(F.sum("n").alias("n")))
    languages = [r[0] for r in counts.select("language").distinct().orderBy("language").collect()]
    size = len(_loaded(ranks).keys)
    probability = np.full((size, len(languages)), 1 / size)
    for _ in range(rounds):
        now = labelled.sparkSession.sparkContext.broadcast(probability)

        def expect(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            pieces = _loaded(shared.value)
            uses = np.zeros((size, len(languages)))
            for batch in batches:
                language = np.array(batch.column("language").to_pylist(), dtype=object)
                spelled = np.array([b" " + w for w in batch.column("word").to_pylist()], dtype=object)
                n = batch.column("n").to_numpy()
                for k, name in enumerate(languages):
                    mine = np.flatnonzero(language == name)
                    if len(mine):
                        lengths = np.array([len(w) for w in spelled[mine]])
                        order = np.argsort(-lengths, kind="stable")
                        padded = b"".join(w.ljust(LONGEST_WORD + 1) for w in spelled[mine][order])
                        words = np.frombuffer(padded, dtype=np.uint8).reshape(len(mine), -1)
                        uses[:, k] += expected_pieces(pieces, now.value[:, k], words, lengths[order], n[mine][order])
            piece, k = np.nonzero(uses > 1e-6)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(k), pa.array(uses[piece, k])], ["piece", "k", "uses"])

        summed = counts.mapInArrow(expect, "piece long, k long, uses double").groupBy("piece", "k").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.full(probability.shape, 0.1)
        uses[summed.column("piece").to_numpy(), summed.column("k").to_numpy()] += summed.column("uses").to_numpy()
        probability = uses / uses.sum(axis=0)
    return languages, probability, ranks


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray, str], text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (posterior with equal priors, 0 to 1) to every row.

    Whole texts are scored, whatever their length.  A null text or one without a
    letter is ``und`` with score 0.  Equal scores go to the first language in
    alphabetical order.  Existing columns of the two names are replaced.
    """
    languages, probability, ranks = model
    shared = documents.sparkSession.sparkContext.broadcast((languages, probability, ranks))
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    rows = documents.select(*(F.col(f"`{c}`") for c in kept), F.col(text_column).cast("string").alias("__text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, chance, spelled = shared.value
        pieces = _loaded(spelled)
        for batch in batches:
            total, known = np.zeros((batch.num_rows, len(names))), np.zeros(batch.num_rows, dtype=bool)
            for part, texts in _portions(batch.column("__text")) if names else ():
                words, lengths, owner, word = _words(texts)
                logs = word_log_probabilities(pieces, chance, words, lengths)
                for k in range(len(names)):
                    total[part, k] = np.bincount(owner, weights=logs[word, k], minlength=len(texts))
                known[part] = [_has_letter(t) for t in texts]
            best = total.argmax(axis=1) if names else np.zeros(batch.num_rows, dtype=int)
            odds = np.exp(total - total.max(axis=1, keepdims=True)) if names else np.ones((batch.num_rows, 1))
            score = np.where(known, 1 / odds.sum(axis=1), 0.0)
            answer = [names[b] if k else "und" for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(answer, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"]
            )

    return rows.mapInArrow(run, ", ".join([fields, "lang_pred string, score double"]))


def held_out(identifier: Column) -> Column:
    """True for the third of the ids that training never sees; a null id is not held out."""
    return F.coalesce(F.crc32(identifier.cast("string")) % 3 == 1, F.lit(False))


def train_on_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> tuple[list[str], np.ndarray, str]:
    """Train on the labelled documents outside the held-out third; a null id isn't used."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    usable = documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return train(usable.select("doc_id", "text", F.col("lang").alias("language")), path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(documents.select("doc_id", "text"), train_on_documents(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
