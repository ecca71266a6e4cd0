"""Removal of repeated passages against a comparison of all phrases."""

import random

import pytest

from heliotile.llm import repeated_passages
from heliotile.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, kept string"  # the last name clashes with a result column


def _expected(documents, words):
    phrases = lambda split: [tuple(split[i : i + words]) for i in range(len(split) - words + 1)]
    first = {}
    for doc, text in documents:
        if doc is not None:
            for phrase in phrases((text or "").encode().split()):
                first[phrase] = min(doc, first.get(phrase, doc))
    out = []
    for doc, text in documents:
        split = (text or "").encode().split()
        gone = set()
        for at, phrase in enumerate(phrases(split)):
            if doc is not None and first[phrase] < doc:
                gone.update(range(at, at + words))
        out.append((-1 if doc is None else doc, len(split), len(gone), b" ".join(w for i, w in enumerate(split) if i not in gone).decode()))
    return sorted(out)


def _documents(seed):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["The", "the", "é", "\x1c", " x", "a b"]
    prose = lambda n: pick.choices(words, k=n)
    passages = [prose(n) for n in (13, 14, 20, 45, 120, 12)]
    texts = []
    for _ in range(120):
        parts = prose(pick.randrange(0, 40))
        for _ in range(pick.randrange(0, 3)):
            passage = pick.choice(passages)
            cut = pick.randrange(0, len(passage) // 2)
            parts += passage[cut:] + prose(pick.randrange(0, 9))
        texts.append(pick.choice([" ", "\n", " \t "]).join(parts))
    texts += texts[:25] + [texts[3].upper(), None, "", "one", " ".join(passages[4] * 3), "again " * 5000]
    ids = pick.sample(range(1000), len(texts))
    return [*zip(ids, texts, strict=True), (None, texts[0]), (ids[1], texts[1]), (ids[2], " ".join(passages[3] + passages[4]))]


@pytest.mark.parametrize(("words", "common_from"), [(13, 20), (13, 2), (4, 5)])
def test_removed_words_match_brute_force(spark, monkeypatch, words, common_from):
    monkeypatch.setattr(repeated_passages, "COMMON_FROM", common_from)
    documents = _documents(words + common_from)
    found = remove_repeats(spark.createDataFrame([(i, t, "x") for i, t in documents], SCHEMA), words).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == _expected(documents, words)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in found)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
