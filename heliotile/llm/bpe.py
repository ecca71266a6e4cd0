"""Exact byte-pair encoding by backtracking over longest token matches, and table-driven decoding.

A word's encoding is the one token sequence in which every neighbouring pair is
compatible: encoding the pair's own text would give that pair.  So the encoder
takes the longest token at each position, checks it against the token before,
and falls back to shorter tokens, or to the word's earlier tokens, only when the
pair is incompatible.  Each position fails at most once, which keeps the time
linear in the length of the word.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose encodings a task remembers; the memory is emptied when full.
REMEMBERED = 300_000
#: Offset that marks a word's last letter, so that word-final tokens are ordinary strings.
_FINAL = 0xE000
#: Text for which white space, letters and lower case are the same in every Unicode version, and NFC changes nothing.
_PLAIN = re.compile(r"[\t\n\r -~\xa1-ſ]*")
#: The vocabulary's split pattern, for plain text without white space.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_\xb2\xb3\xb9\xbc-\xbe]+|[\d\xb2\xb3\xb9\xbc-\xbe]|(?:_|[^\s\w])+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies."""
    keep = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in keep else next(spare)) for b in range(256)]


class WordEncoder:
    """Encoder and decoder for a vocabulary whose ids rise in the order of its merges."""

    def __init__(self, tokenizer_json: str) -> None:
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(tokenizer_json)
        self.specials = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.suffix = config["model"]["end_of_word_suffix"]
        vocabulary = config["model"]["vocab"]
        letters = _byte_letters()
        self.to_letters = {i: c for i, c in enumerate(letters)}
        self.ids = {self._final(t): i for t, i in vocabulary.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in config["model"]["merges"]:
            pair = vocabulary[left], vocabulary[right]
            self.merged[pair] = whole = vocabulary[left + right]
            self.halves[whole] = pair
        self.length = {i: len(t) for t, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.text = {i: t for t, i in self.ids.items()}
        self.shorter: dict[int, int | None] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.remembered: dict[str, bytes] = {}
        # decoding: every token's text, followed by the space that parts tokens, in one array
        size = max([*vocabulary.values(), *self.specials.values()]) + 1
        texts = [b""] * size
        for t, i in [*vocabulary.items(), *self.specials.items()]:
            texts[i] = t.encode() + b" "
        self.widths = np.array([len(t) for t in texts])
        self.offsets = np.concatenate([[0], np.cumsum(self.widths)[:-1]])
        self.spelled = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")")

    def _final(self, token: str) -> str:
        """A token's text with a word's last letter marked."""
        if not token.endswith(self.suffix):
            return token
        token = token[: -len(self.suffix)]
        return token[:-1] + chr(_FINAL + ord(token[-1]))

    def _fits(self, left: int, right: int) -> bool:
        """True when merging keeps ``left`` and ``right`` apart.

        The two tokens are unmerged along their common border, latest merge
        first.  If some facing pair has a merge that comes before the merges
        which closed it off, that merge would have crossed the border.
        """
        known = self.compatible.get((left, right))
        if known is None:
            a, b, bound, known = left, right, float("inf"), True
            while True:
                if self.merged.get((a, b), bound) < bound:
                    known = False
                    break
                # among equals the left-hand merge is made first
                if a > b and a in self.halves:
                    bound, a = a, self.halves[a][1]
                elif b in self.halves:
                    bound, b = b + 1, self.halves[b][0]
                elif a in self.halves:
                    bound, a = a, self.halves[a][1]
                else:
                    break
            self.compatible[left, right] = known
        return known

    def _prefix(self, token: int) -> int | None:
        """The longest token that begins ``token`` and is shorter."""
        if token not in self.shorter:
            text = self.text[token]
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        return self.shorter[token]

    def encode_letters(self, letters: str) -> list[int]:
        """Token ids of one word given in byte letters."""
        word = letters[:-1] + chr(_FINAL + ord(letters[-1]))
        longest: list[int | None] = [None] * len(word)
        length = self.length
        for end, token in self.automaton.iter(word):
            longest[end - length[token] + 1] = token  # ends rise, so the last match at a start is its longest
        tokens: list[int] = []
        dead = bytearray(len(word) + 1)
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None and (dead[at + length[token]] or (tokens and not self._fits(tokens[-1], token))):
                token = self._prefix(token)
            if token is not None:
                tokens.append(token)
                at += length[token]
                token = longest[at] if at < len(word) else None
            else:  # no way on from here: give up the token before and try a shorter one
                dead[at] = 1
                token = tokens.pop()
                at -= length[token]
        return tokens

    def _chunk(self, chunk: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of plain lower-case text without white space."""
        out = []
        for word in _WORDS.findall(chunk):
            known = self.words.get(word)
            if known is None:
                letters = word if word.isascii() else "".join(map(self.to_letters.__getitem__, word.encode()))
                known = self.words[word] = struct.pack(f"<{len(ids := self.encode_letters(letters))}I", *ids)
            out.append(known)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers; special strings count as their tokens."""
        if any(s in text for s in self.specials):
            parts = self.cut.split(text)
            return b"".join(
                np.array([self.specials[p]], dtype="<u4").tobytes() if i % 2 else self.encode(p) for i, p in enumerate(parts)
            )
        if _PLAIN.fullmatch(text):
            if len(self.remembered) > REMEMBERED:
                self.remembered.clear()
                self.words.clear()
            known = self.remembered
            chunks = text.lower().split()
            try:
                return b"".join(map(known.__getitem__, chunks))
            except KeyError:
                for chunk in {*chunks}.difference(known):
                    known[chunk] = self._chunk(chunk)
                return b"".join(map(known.__getitem__, chunks))
        # other scripts: normalise and split as the vocabulary's file says, then encode each word
        words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return np.array([i for word, _ in words for i in self.encode_letters(word)], dtype="<u4").tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts, parted by spaces, gathered from the offset table."""
        if not len(ids):
            return b""
        width = self.widths[ids]
        ends = np.cumsum(width)
        place = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - ends + width, width)
        return self.spelled[place[:-1]].tobytes()


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def encode_texts(
    documents: DataFrame, tokenizer_path: str, text_column: str = "text", with_ids: bool = True, with_text: bool = True
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` plus their digests and ``n_tokens`` to every row.

    The vocabulary is a ``tokenizers`` file of the word-end kind, read on the
    driver (a few megabytes) and broadcast.  ``n_tokens``, ``ids_sha256`` (of the
    ids as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8) are always there; ``with_ids`` and ``with_text`` add the
    ids and the decoded text themselves.  Columns of these names are replaced.

    Whole texts are encoded, whatever their length; a null text is empty and gives
    no tokens.  Every row gives one row; an empty table gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    added = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    added |= {"token_ids": "array<int>"} if with_ids else {}
    added |= {"decoded": "string"} if with_text else {}
    kept = [c for c in documents.columns if c not in added]
    rows = documents.select(*(F.col(f"`{c}`") for c in kept), F.col(text_column).cast("string").alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]), *(f"{n} {t}" for n, t in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            columns: dict[str, list] = {n: [] for n in added}
            for value in batch.column("__text"):
                ids = encoder.encode(value.as_py() or "")
                decoded = encoder.decode(np.frombuffer(ids, dtype="<u4"))
                columns["n_tokens"].append(len(ids) // 4)
                columns["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                columns["decoded_sha256"].append(hashlib.sha256(decoded).hexdigest())
                if with_ids:
                    columns["token_ids"].append(np.frombuffer(ids, dtype="<i4"))
                if with_text:
                    columns["decoded"].append(decoded.decode())
            kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
            made = [pa.array(columns[n], kinds[t]) for n, t in added.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*kept, *added])

    return rows.mapInArrow(run, schema)


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of all ``documents``; the vocabulary folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, path, with_ids=False, with_text=False)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
