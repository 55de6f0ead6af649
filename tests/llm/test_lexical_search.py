"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from stockpile.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plainly(docs, items, top=10):
    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    every, held = sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * n + 1))) for t, n in held.items()}
    found = []
    for item, text in set(items):
        scores = []
        for i, c in counted:
            length = 25 + 75 * c.total() * len(counted) // every
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        found += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top])]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"w{i}" for i in range(300)] + ["Ünï", "THE", "the"])
    odds = 1 / np.arange(1, len(vocabulary) + 1)
    draw = lambda n: " ".join(rng.choice(vocabulary, n, p=odds / odds.sum()))
    docs = [(i, draw(int(rng.integers(1, 120)))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(5, "w1 w299"), (2000, None), (2001, " .,"), (2002, "w299 " * 30_000), (None, "w298")]
    items = [(i, draw(12)) for i in range(20)] + [(20, None), (21, "nowhere"), (22, docs[7][1]), (22, docs[7][1]), (22, "w298"), (None, "w3, W3")]
    fields = ("doc_id bigint, text string, score int, rank int", "item_id bigint, text string, doc_id int")
    frames = [spark.createDataFrame([(*r, *[1] * n) for r in rows], f) for rows, f, n in ((docs, fields[0], 2), (items, fields[1], 1))]
    return docs, items, *frames


@pytest.mark.parametrize("at_once", [5000, 3])
def test_ranking_equals_scoring_all(tables, monkeypatch, at_once):
    docs, items, documents, questions = tables
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "BUCKET", 16)
    found = sorted(map(tuple, lexical_search.search(documents.repartition(3), questions).collect()), key=str)
    assert found == plainly(docs, items)


def test_empty_tables(tables):
    _, _, documents, questions = tables
    assert lexical_search.search(documents.limit(0), questions).count() == 0
    assert lexical_search.search(documents, questions.limit(0)).count() == 0
