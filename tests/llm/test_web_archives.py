"""Archives read back against a plain reading of the same rows."""

import hashlib
import pathlib
import tempfile

import pytest

from stockpile.llm import web_archives

FIELDS = "page_id bigint, url string, html string, digest string"
# Made-up pages; one holds a whole record and others come close to the archive's own markup.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
LONG = "<p>é\U0001f600</p>" * 30
PAGES = [
    (5, "http://a.example/", LONG, "x"), (3, "http://b.example/\r\nWARC-Type: revisit", LONG, "x"), (9, None, LONG, None),
    (1, "", "short", "x"), (2, "u", "short", "x"), (4, "u", None, "x"), (6, "u", "", "x"), (7, "u", RECORD * 3, "x"),
    (8, "u", "\r\n\r\n" * 40, "x"), (10, "u", "\r\n\r\n" * 40, "x"), (11, "u", RECORD * 3, "x"), (12, "u", "y" * 300_000, "x"),
    (None, "u", LONG, "x"), (13, "u", "z" * 99, "x"), (14, "u", "z" * 99, "x"), (15, "u", "z" * 100, "x"), (16, "u", "z" * 100, "x"),
]


def expected(pages):
    first, found = {}, {}
    for key, _, html, _ in pages:
        payload = (html or "").encode()
        if key is not None and len(payload) >= 100:
            first[payload] = min(first.get(payload, key), key)
    for key, _, html, _ in pages:
        payload = (html or "").encode()
        original = first.get(payload, key)
        kind = ("response", None) if original == key else ("revisit", str(original))
        found[None if key is None else str(key)] = (len(payload), hashlib.sha256(payload).hexdigest(), *kind)
    return found


def resolved(spark, path):
    rows = web_archives.resolve_revisits(web_archives.read_archive(spark, path)).collect()
    return {r["key"]: (r["payload_bytes"], r["digest"], r["record_type"], r["original_key"]) for r in rows}


@pytest.fixture(scope="module")
def folder():
    return tempfile.mkdtemp(prefix="archives-", dir="/tmp")


def test_archives_give_back_every_page(spark, folder):
    pages = spark.createDataFrame(PAGES, FIELDS)
    web_archives.write_archive(web_archives.page_records(pages), f"{folder}/first")
    assert resolved(spark, f"{folder}/first") == expected(PAGES)
    read = {r["key"]: r for r in web_archives.read_archive(spark, f"{folder}/first").collect()}
    assert all(r["whole"] for r in read.values())
    assert bytes(read["7"]["payload"]).decode() == RECORD * 3 and read["5"]["payload"] is None
    assert read["3"]["uri"] == "http://b.example/%0D%0AWARC-Type: revisit"
    assert read["5"]["refers_to"] == read["3"]["record_id"]
    files = b"".join(f.read_bytes() for f in pathlib.Path(folder, "first").glob("part-*"))
    assert files.count(LONG.encode()) == 1


def test_files_are_read_in_parts(spark, folder):
    whole = web_archives.read_archive(spark, f"{folder}/first").select("key", "digest", "whole").collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (500, 997):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            parts = web_archives.read_archive(spark, f"{folder}/first").select("key", "digest", "whole").collect()
            assert sorted(parts, key=str) == sorted(whole, key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_archives_are_written_anew(spark, folder):
    first = web_archives.read_archive(spark, f"{folder}/first")
    web_archives.write_archive(first, f"{folder}/again")
    found = resolved(spark, f"{folder}/again")
    # Keys are strings now, but revisits have no payload and so stay revisits.
    assert found == expected(PAGES)
    # An original that is missing leaves a revisit with its digest and the record it named.
    web_archives.write_archive(first.where("key = '5'"), f"{folder}/lone")
    lone = web_archives.read_archive(spark, f"{folder}/lone").first()
    assert (lone["record_type"], lone["refers_to"]) == ("revisit", first.where("key = '5'").first()["refers_to"])
    assert resolved(spark, f"{folder}/lone")["5"][0] is None


def test_archives_of_other_origin(spark, folder):
    # Made-up records as a crawler writes them.
    other = "".join(
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        for i, (kind, block) in enumerate([("warcinfo", "a: b"), ("response", "HTTP/1.1 200 OK\r\nA: b\r\n\r\nhello"), ("request", "GET /")])
    )
    with open(f"{folder}/other.warc", "w", newline="") as out:
        out.write(other)
    [row] = web_archives.read_archive(spark, f"{folder}/other.warc").collect()
    assert (row["key"], bytes(row["payload"]), row["whole"]) == ("<urn:1>", b"hello", True)


def test_no_pages(spark, folder):
    web_archives.write_archive(web_archives.page_records(spark.createDataFrame([], FIELDS)), f"{folder}/none")
    assert web_archives.resolve_revisits(web_archives.read_archive(spark, f"{folder}/none")).count() == 0
