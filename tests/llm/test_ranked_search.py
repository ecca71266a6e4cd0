"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from heliotile.llm import ranked_search
from heliotile.llm.ranked_search import best_documents, rank_documents

SCHEMA = "doc_id long, text string, score string"  # the last name clashes with a result column
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def _expected(documents, items, k):
    counted = [(i, Counter(_terms(t))) for i, t in documents if _terms(t)]
    total = sum(c.total() for _, c in counted)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        wanted = {t for i, text in items if i == item for t in _terms(text)}
        scored = []
        for doc, held in counted:
            length = 50 + 50 * held.total() * len(counted) // total
            score = 0
            for term in wanted & held.keys():
                holders = sum(term in c for _, c in counted)
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holders + 1)))
                score += weight * (10**9 * held[term] // (1000 * held[term] + 20 * length))
            if score > 0:
                scored.append((-score, math.inf if doc is None else doc, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("part", [4_000_000, 50])
def test_ranks_and_scores_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(ranked_search, "PART_ENTRIES", part)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    pick = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "ÄRGER", "it's", "x_y", "日本", "A-B"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(pick.choices(words, weights, k=pick.randrange(1, 90))) for _ in range(250)]
    texts += [texts[0], texts[0], None, "", " .,;", "W1 " * 30_000]
    documents = [*enumerate(texts), (None, texts[0]), (7, texts[7])]
    items = [(n, " ".join(pick.choices(words, k=6))) for n in range(12)] + [(20, None), (21, "unheard"), (None, "w3 w4"), (3, "w5"), (0, "W1")]
    found = rank_documents(
        spark.createDataFrame([(i, t, "x") for i, t in documents], SCHEMA), spark.createDataFrame(items, "item_id int, text string"), k=9
    )
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted((tuple(r) for r in found.collect()), key=order) == sorted(_expected(documents, items, 9), key=order)


def test_items_are_searched_in_blocks(spark, monkeypatch):
    documents = spark.createDataFrame([(1, "red fox", "x"), (2, "grey fox", "x"), (3, "owl", "x")], SCHEMA)
    items = spark.createDataFrame([(i, "a grey or red fox") for i in range(9)], "item_id int, text string")
    whole = sorted(rank_documents(documents, items).collect())
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 10)
    assert sorted(rank_documents(documents, items).collect()) == whole and len(whole) == 18
    assert rank_documents(documents.limit(0), items).count() == 0
    assert rank_documents(documents, items.limit(0)).count() == 0


def test_reading_stops_early_and_keeps_ties_of_the_last_place():
    random_ = np.random.default_rng(0)
    for _ in range(50):
        size, lists, scores = 400, [], np.zeros(400, np.int64)
        for _ in range(5):
            docs = random_.permutation(size)[: random_.integers(1, size)]
            impacts = np.sort(random_.integers(1, 9, len(docs)) ** 4)[::-1]
            lists.append((docs, impacts))
            scores[docs] += impacts
        chosen, found = best_documents(lists, size, 10)
        last = np.sort(scores)[-10]
        assert set(chosen) == set(np.flatnonzero(scores >= last)) and (found == scores[chosen]).all()
