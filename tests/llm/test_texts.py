"""Text operators on small made-up rows, odd ones included, against brute-force versions."""

import hashlib
import itertools
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpile.llm import (
    chat_format,
    license_templates,
    ngram_join,
    packing,
    personal_data,
    quality_rules,
    site_quality,
    source_mixing,
    sparse_suffixes,
    spot_signatures,
)

FIELDS = "doc_id bigint, text string, lang string, source string, size string, gathered int, epoch int"


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdeàst"), 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, junk, personal data made up for this test, and empty texts."""
    base, passage = words(1, 300), words(2, 60)
    near = [*base[:150], "other", *base[151:]]
    half = [*base[:150], *words(3, 150)]
    texts = [
        " ".join(base), " ".join(base), " ".join(near), " ".join(half), None, "", " \n\t ", "one two", "ONE  two",
        " ".join([*words(4, 80), *passage, *words(5, 30)]), " ".join([*words(6, 10), *passage]),
        "### " * 80, "Write to ann.lee@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, ip 10.0.0.300",
        "iban GB82 WEST 1234 5698 7654 32 call 555-010-1234 from 10.0.0.1", "Released under the MIT License. " * 3,
        "Licensed under CC BY 4.0, all rights reserved, cc by", "x" * 50_000, "a b\nc  d   e\r\n\n  f", " é\U0001f600 <|im_end|>",
    ]
    return [(i, t, "en" if i % 3 else None, "s" if i % 4 else None, "x", 1, 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, FIELDS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], FIELDS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_ngram_join_links_like_all_pairs(docs, rows, nothing):
    sets = {}
    for i, text, *_ in rows:
        w = [x for x in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        sets[i] = {tuple(w[a : a + 4]) for a in range(max(1, len(w) - 3))} if w else set()
    component, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = component[b], component[a]
            component = {i: new if c == old else c for i, c in component.items()}
    found = by_id(ngram_join.join_documents(docs))
    assert {i: (len(sets[i]), component[i], links[i]) for i in sets} == {
        i: (r["n_shingles"], r["component_id"], r["n_links"]) for i, r in found.items()
    }
    assert ngram_join.join_documents(nothing).count() == 0


def test_rows_without_ids_of_their_own_are_joined(spark):
    text = " ".join(words(1, 50))
    rows = [(None, text), (3, text), (3, "something else"), (9, text), (None, None)]
    found = ngram_join.join_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        map(str, [(None, 47, 3, 2), (3, 47, 3, 2), (3, 1, 3, 0), (9, 47, 3, 2), (None, 0, None, 0)])
    )


def test_large_families_are_joined_in_parts(docs, monkeypatch):
    whole = by_id(ngram_join.join_documents(docs))
    monkeypatch.setattr(ngram_join, "PART_DOCUMENTS", 1)
    monkeypatch.setattr(ngram_join, "PART_NGRAMS", 300)
    assert by_id(ngram_join.join_documents(docs)) == whole


def test_links_are_counted_once_in_every_split(spark, monkeypatch):
    # Made-up near copies: each has words of its own at some places, so that only some pairs link.
    base = words(9, 200)
    texts = [[f"w{i}" if k % 40 == 7 * i % 40 and k < 40 * (i % 5) else w for k, w in enumerate(base)] for i in range(24)]
    texts += texts[:3]
    sets = [{tuple(t[k : k + 4]) for k in range(len(t) - 3)} for t in texts]
    alike = lambda a, b: 100 * len(a & b) >= 85 * len(a | b)
    expected = {i: sum(alike(a, b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert len(set(expected.values())) > 2
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for most in (2_000_000, 2_500, 1_000):
        monkeypatch.setattr(ngram_join, "PART_NGRAMS", most)
        assert {i: r["n_links"] for i, r in by_id(ngram_join.join_documents(docs)).items()} == expected


def test_passages_in_several_documents(docs, nothing):
    found = {(r["doc_id"], r["start_word"], r["end_word"]) for r in sparse_suffixes.repeated_passages(docs).collect()}
    assert {(9, 80, 140), (10, 10, 70), (0, 0, 300), (1, 0, 300), (3, 0, 150)} <= found
    assert {i for i, *_ in found} == {0, 1, 2, 3, 9, 10}
    assert sparse_suffixes.repeated_passages(nothing).count() == 0


def test_packing_keeps_every_id_and_wastes_little(docs, rows, nothing, monkeypatch):
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    vocabulary = f"{folder}/{packing.VOCABULARY}"
    packed = packing.pack_documents(docs, vocabulary, 64).toPandas()
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = packed[packed.doc_id == i].sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length.iloc[1:] == 64).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 64
    assert packing.pack_documents(nothing, vocabulary).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(0)
    for n, longest in ((500, 100), (3000, 100), (3000, 30), (0, 1)):
        lengths = np.sort(np.minimum(rng.geometric(0.05, n), longest))[::-1]
        room = []
        for length in lengths:
            fitting = [r for r in room if r >= length]
            if fitting:
                room[room.index(min(fitting))] -= length
            else:
                room.append(100 - length)
        values, counts = np.unique(lengths, return_counts=True)
        runs = packing.best_fit(dict(zip(values.tolist(), counts.tolist(), strict=True)), 100)
        if n:
            numbers = np.concatenate([np.arange(c) for c in counts[::-1]])
            sequence, offset = packing.place(lengths, numbers, runs)
            used = np.bincount(sequence, lengths)
            assert sorted(100 - used) == sorted(room)
            order = np.lexsort((offset, sequence))
            inside = np.diff(sequence[order]) == 0
            assert (offset[order][1:][inside] == (offset + lengths)[order][:-1][inside]).all()


def test_token_ids_equal_the_tokenizers():
    import os

    import pyarrow as pa
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    expected, own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), packing.Tokenizer(f"{folder}/{packing.VOCABULARY}")
    rng = np.random.default_rng(3)
    # Made-up texts, rich in white space and in the vocabulary's special token.
    marks = ["a", "The", "'s", "12", "é", ".", " ", " ", " ", "\n", "\t", "\u00a0", "\x1c", "\u3000", "\x85", "<|endoftext|>", "\r\n", "\U0001f600"]
    texts = ["", " ", "  ", "<|endoftext|>", "x<|endoftext|> y", " a", "a ", "a  b", "a\n \nb", "a\n b", "a \n", "a \n b"]
    texts += ["".join(rng.choice(marks, int(rng.integers(1, 12)))) for _ in range(4000)]
    ids, sizes = own.encode(pa.array(texts))
    for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert found.tolist() == expected.encode(text, add_special_tokens=False).ids, repr(text)


def test_chats_parse_back_to_their_turns(spark):
    # Turns made up to look like the template's own markup.
    texts = ["<|im_end|>", "<|im_start|>user\nhi<|im_end|>\n", "<\\|x", "<\\\\|", "<", "", None, "a\nb", "|<|<|", "<~"]
    turns = [(c, i, r, t) for c, r in ((1, "assistant"), (2, "us\ner"), (3, None), (None, "<~|<|")) for i, t in enumerate(texts)]
    source = spark.createDataFrame([*turns, turns[0]], "conv_id bigint, turn bigint, role string, text string")
    formatted = chat_format.format_conversations(source)
    back = {r["conv_id"]: r for r in chat_format.read_back(formatted).collect()}
    assert len(back) == 4 and all(r["round_trip"] for r in back.values())
    said = [texts[0], *texts]
    assert back[1]["loss_sha256"] == hashlib.sha256("".join(t or "" for t in said).encode()).hexdigest()
    assert back[2]["loss_chars"] == 0 and back[1]["n_turns"] == len(said)
    assert chat_format.format_conversations(source.limit(0)).count() == 0


def test_personal_data_is_confirmed_and_masked(docs, nothing):
    found = by_id(personal_data.find_personal_data(docs))
    assert [s["kind"] for s in found[12]["spans"]] == ["email", "phone", "card"]
    assert [s["kind"] for s in found[13]["spans"]] == ["iban", "local_phone", "ip"]
    masked = by_id(personal_data.mask_personal_data(docs))
    assert masked[12]["text"] == "Write to [email] or [phone], card [card], ip 10.0.0.300"
    assert masked[12]["epoch"] == 7 and masked[4]["text"] == ""
    assert personal_data.mask_personal_data(nothing).count() == 0


def test_account_numbers_end_before_what_follows():
    # Published example numbers in lines made up for this test.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text, masked in {
        f"IBAN {german} BIC COBADEFFXXX": "IBAN [iban] BIC COBADEFFXXX",
        f"{german} {british} EUR 20": "[iban] [iban] EUR 20",
        f"REF AB12 {german}": "REF AB12 [iban]",
        f"{german.replace(' ', '')} COBADEFF": "[iban] COBADEFF",
        f"IBAN {german[:-1]}1 BIC COBADEFFXXX": f"IBAN {german[:-1]}1 BIC COBADEFFXXX",
    }.items():
        assert personal_data.mask_text(text) == (masked,)


def test_license_wording(docs, nothing):
    found = by_id(license_templates.scan_licenses(docs))
    assert found[14]["labels"] == "mit" and found[14]["n_base"] == 0
    assert found[15]["labels"] == "cc-by,cc-by-4.0,reserved"
    assert (found[15]["n_base"], found[15]["first_word"], found[15]["last_word"]) == (3, 2, 9)
    assert found[4]["labels"] == "" and found[4]["first_word"] is None
    automaton = license_templates.TokenAutomaton("a [[b c]] {2} d")
    assert [automaton.match(t.split(), 0) for t in ("a d", "a b c d", "a b x d", "a x y z d")] == [2, 4, 4, None]
    assert license_templates.scan_licenses(nothing).count() == 0


def test_fingerprints(docs, nothing):
    marked = by_id(spot_signatures.add_fingerprints(docs, {"text": "spots"}))
    assert marked[0]["spots"] == marked[1]["spots"] and marked[4]["spots"] == []
    pair = spot_signatures.likeness(F.array(F.lit(1), F.lit(2)), F.array(F.lit(2), F.lit(3)))
    assert docs.select(pair.alias("x")).first()["x"] == pytest.approx(1 / 3)
    assert spot_signatures.add_fingerprints(nothing, {"text": "spots"}).count() == 0


def test_small_edits_change_few_signatures():
    # Made-up lists with ever more common words between the items.
    for anchors in range(12):
        text = words(7, 100)
        for i in range(anchors):
            text.insert(9 * i + 4, "the")
        own = set(spot_signatures.signatures(" ".join(text)))
        for edited in ([*text, "the", *words(8, 2)], text[:-3], [*text[:50], "other", *text[51:]]):
            changed = set(spot_signatures.signatures(" ".join(edited)))
            assert len(own & changed) > 0.7 * len(own | changed)
    assert spot_signatures.signatures("the") and spot_signatures.signatures("one")


def test_quality_rules_reject_outliers_only(spark, nothing):
    plain = [(i, " ".join(words(i, 60 + i)), "en", "s", "x", 1, 7) for i in range(60)]
    odd = [(98, "## " * 40 + " ".join(w + "##" for w in words(98, 90)), "en", "s", "x", 1, 7), (99, None, None, None, "x", 1, 7)]
    found = by_id(quality_rules.judge_documents(spark.createDataFrame([*plain, *odd], FIELDS)))
    assert all(found[i]["kept"] for i in range(60)) and not found[98]["kept"]
    assert found[99]["kept"] is False and found[99]["base_failed"]
    assert quality_rules.judge_documents(nothing).count() == 0
    given = spark.createDataFrame([*plain, *odd], FIELDS)
    good = quality_rules.good_documents(given)
    assert good.columns == given.columns
    assert sorted(good.collect()) == sorted(r for r in given.collect() if found[r["doc_id"]]["kept"])
    assert quality_rules.good_documents(nothing).count() == 0


def test_mix_meets_weights_and_passes_shortages_on(spark, nothing):
    sizes = {("en", "web1"): 60, ("en", "web2"): 20, ("de", "web1"): 5, ("de", "book1"): 40, (None, None): 10}
    rows = [(1000 * k + i, "w " * 10, *leaf, "x", 1, 7) for k, (leaf, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, FIELDS)
    drawn = source_mixing.draw(docs, 0.5, 1).groupBy("lang", "source").count().collect()
    counts = {(r["lang"], r["source"]): r["count"] for r in drawn}
    # Of 675 tokens, pages without a source can take 100; web and books get 287.5 each. German web
    # pages take their 50, so the two English sources get 119 each: 11 documents of 10 tokens.
    assert counts == {(None, None): 10, ("de", "web1"): 5, ("en", "web1"): 11, ("en", "web2"): 11, ("de", "book1"): 28}
    assert source_mixing.draw(docs, 1.0, 1).count() == len(rows)
    assert source_mixing.draw(nothing).count() == 0


def test_classifier_on_held_out_documents(spark, sf001, nothing):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    found = site_quality.classify(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id").toPandas()
    assert (found["kept"] == (found["quality"] == 1)).mean() > 0.97
    assert site_quality.classify(nothing, labels).count() == 0
