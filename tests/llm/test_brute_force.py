"""Text operators against plain versions of the same rules, on the small tables and on odd ones."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from stockpile.llm import license_templates, personal_data, quality_rules, source_mixing, sparse_suffixes
from stockpile.llm.texts import read_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def documents(request, spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/{request.param}"
    docs = read_documents(spark, folder)
    return docs, {r["doc_id"]: r["text"] for r in docs.collect()}, folder


def rows_of(found, *names):
    return {r["doc_id"]: tuple(r[n] for n in names) for r in found.collect()}


def test_statistics(documents):
    docs, texts, _ = documents
    expected = {}
    for i, text in texts.items():
        words, text = WORDS.findall(text or ""), text or ""
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[i] = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed,
        )
    found = quality_rules.judge_documents(docs)
    assert rows_of(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected


def test_license_phrases(documents):
    docs, texts, _ = documents
    expected = {}
    for i, text in texts.items():
        words = TERMS.findall(lower(text))
        places = [
            (k, label) for phrase, label in license_templates.PHRASES.items()
            for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split()
        ]
        at = [k for k, _ in places]
        expected[i] = len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))
    assert rows_of(license_templates.scan_licenses(docs), "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, documents):
    _, texts, folder = documents
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(d := re.sub("[^0-9]", "", t)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
    }
    expected = {}
    for i, text in texts.items():
        spans = [
            (m.start(), k, kind, m.end()) for k, (kind, (pattern, holds)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "") if holds(m[0])
        ]
        digest = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[i] = (*(sum(s[2] == kind for s in spans) for kind in kinds), hashlib.sha256(digest.encode()).hexdigest())
    found = personal_data.document_personal_data(spark, folder)
    assert rows_of(found, "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


def test_passages(documents):
    docs, texts, _ = documents
    held, sets = {}, {}
    for i, text in texts.items():
        words = WORDS.findall(lower(text))
        sets[i] = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        for window in set(sets[i]):
            held.setdefault(window, set()).add(i)
    expected = set()
    for i, windows in sets.items():
        shared = [k for k, window in enumerate(windows) if len(held[window]) > 1]
        start = None
        for k, after in zip(shared, [*shared[1:], 10**9]):
            start = k if start is None else start
            if after > k + 50:
                expected.add((i, start, k + 50, min(min(held[windows[j]]) for j in shared if start <= j <= k)))
                start = None
    found = sparse_suffixes.repeated_passages(docs.repartition(5))
    assert {(r["doc_id"], r["start_word"], r["end_word"], r["first_doc_id"]) for r in found.collect()} == expected


def test_documents_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = spark.createDataFrame([(None, text), (3, text), (3, text), (4, "short")], "doc_id bigint, text string")
    found = sparse_suffixes.repeated_passages(rows).collect()
    assert sorted((r["doc_id"] or 0, r["start_word"], r["end_word"]) for r in found) == [(0, 0, 80), (3, 0, 80), (3, 0, 80)]


def test_epochs_have_their_own_order(spark):
    rows = [(i, "w " * 10, "de" if i < 40 else "en", "web", "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, epoch string")
    drawn = source_mixing.draw(docs).collect()
    # German weighs half of what English does: 1,333 of 4,000 tokens, or its 40 documents three and a third times over.
    german = [r for r in drawn if r["lang"] == "de"]
    assert Counter(r["epoch"] for r in german) == {0: 40, 1: 40, 2: 40, 3: 13}
    orders = [[r["doc_id"] for r in sorted(german, key=lambda r: r["place"]) if r["epoch"] == e] for e in range(4)]
    assert len(set(map(tuple, orders))) == 4 and abs(len(drawn) - 400) <= 2
    assert drawn == source_mixing.draw(docs).collect()


def test_sources_of_any_size_are_judged_alike(spark):
    rng = np.random.default_rng(2)
    page = lambda: " ".join("".join(rng.choice(list("abcdest"), 5)) for _ in range(70))
    fields = "doc_id bigint, text string, lang string, source string"
    copied = " ".join(f"alpha{k} beta{k}" for k in range(90)) + "\nsee also here" * 20
    distances = []
    for n in (190, 210):
        rows = [(i, page(), "en", "big") for i in range(300)] + [(1000 + i, page(), "en", "small") for i in range(n)]
        found = quality_rules.judge_documents(spark.createDataFrame([*rows, (-1, copied, "en", "small")], fields))
        kept = {r["doc_id"]: (r["kept"], r["distance"]) for r in found.collect()}
        assert not kept[-1][0] and all(k for i, (k, _) in kept.items() if i >= 0)
        distances.append(kept[-1][1])
    assert distances[0] == pytest.approx(distances[1], rel=0.1)
