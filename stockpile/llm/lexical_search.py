"""Ranked lexical search: the documents that score highest for each of a set of items.

A document's score for an item is a sum over the item's terms: the term's
weight, which grows with its rarity, times the term's impact on the document,
which grows with its count and shrinks with the document's length. That is the
inner product of an item vector and a document vector, so the search is for
the largest inner products. It works on buckets of documents with vectors of
similar length:

1. Document vectors are ordered by length, longest first, and cut into buckets.
2. An item passes over a bucket, and all later ones, once the product of its
   own and the bucket's greatest length can't reach its tenth-best score yet.
3. Inside a bucket, the item's heaviest coordinates are multiplied out, and the
   lengths of what remains of both vectors bound the rest. Documents whose bound
   is too low are passed over.
4. The others are scored exactly, in integers.

Each task orders and searches the documents it holds, and hands on at most ten
for each item. Terms are runs of ASCII letters, digits and non-ASCII
characters, with A-Z lower-cased.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpile.llm.license_templates import _TO_WORDS
from stockpile.llm.texts import read_documents, written

TOP = 10
#: Items searched for in one pass over the documents; more take further passes.
ITEMS_AT_ONCE = 5_000
#: Document vectors that a task orders by length together.
ORDERED_AT_ONCE = 32_768
BUCKET = 512
#: Coordinates of a bucket's documents that a task holds at a time.
HELD_AT_ONCE = 1 << 23
#: The heaviest terms of an item, multiplied out before the rest is bounded.
HEAVIEST = 8
#: Bounds are computed in doubles; this covers their rounding.
SLACK = 1 + 1e-9


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and the counts of those that ``numbers`` names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                terms = terms_of(text.as_py() or "")
                counts = Counter(map(numbers.get, terms))
                counts.pop(None, None)
                sizes.append(len(terms))
                found.append(counts)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(ends, pa.array([x for counts in found for x in side(counts)], pa.int32()))
                for side in (dict.keys, dict.values)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "times"]
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(run, "doc_id bigint, n_terms bigint, terms array<int>, times array<int>")


class Item:
    """An item's terms, ascending, with their weights times their repeats."""

    def __init__(self, terms: list[int], weights: np.ndarray):
        counts = Counter(terms)
        self.terms = np.array(sorted(counts), np.int64)
        self.gains = weights[self.terms] * np.array([counts[t] for t in self.terms.tolist()], np.int64)
        # Each coordinate of a document vector is an impact times the root of the term's weight.
        coordinates = self.gains / np.sqrt(np.maximum(weights[self.terms], 1))
        self.length = math.sqrt(np.square(coordinates).sum())
        heavy = np.argsort(-coordinates, kind="stable")[:HEAVIEST]
        self.heavy, self.heavy_coordinates = self.terms[heavy], coordinates[heavy]
        self.rest = math.sqrt(max(0.0, self.length**2 - np.square(self.heavy_coordinates).sum()))
        self.best: list[tuple[int, int, int]] = []

    @property
    def least(self) -> int:
        """The score that a document needs to be listed."""
        return self.best[-1][0] if len(self.best) == TOP else 1

    def add(self, scores: np.ndarray, doc_ids: list, places: np.ndarray) -> None:
        listed = np.flatnonzero(scores >= self.least)
        if len(listed) > TOP:
            listed = listed[scores[listed] >= np.partition(scores[listed], -TOP)[-TOP]]
        found = [(int(scores[i]), doc_ids[places[i]]) for i in listed]
        self.best = sorted([*self.best, *found], key=lambda x: (-x[0], x[1] is None, x[1] or 0))[:TOP]


def _impacts(sizes: np.ndarray, times: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """Impact of a term that stands ``times`` times in a document of ``sizes`` terms."""
    length = 100 - 75 + (75 * sizes * documents) // all_terms
    return (1_000_000_000 * times) // (1000 * times + 8 * length)


def search_vectors(vectors: pa.Table, items: list[Item], weights: np.ndarray, documents: int, all_terms: int) -> None:
    """Search a block of documents and note the best of them in ``items``."""
    lists = [vectors.column(name).combine_chunks() for name in ("terms", "times")]
    terms, times = (part.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for part in lists)
    counts = lists[0].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    impacts = _impacts(vectors.column("n_terms").to_numpy()[owner], times, documents, all_terms)
    roots = np.sqrt(weights)
    squares = np.bincount(owner, np.square(impacts * roots[terms]), len(counts))
    order = np.argsort(-squares, kind="stable")
    order = order[: np.count_nonzero(squares)]
    doc_ids = vectors.column("doc_id").to_pylist()
    open_ = items
    rows = max(1, min(BUCKET, HELD_AT_ONCE // len(weights)))
    for at in range(0, len(order), rows):
        bucket = order[at : at + rows]
        longest = math.sqrt(squares[bucket[0]]) * SLACK
        open_ = [item for item in open_ if longest * item.length >= item.least]
        if not open_:
            break
        sizes = counts[bucket]
        held = np.repeat(starts[bucket] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        exact = np.zeros((len(weights), len(bucket)), np.int64)
        exact[terms[held], np.repeat(np.arange(len(bucket)), sizes)] = impacts[held]
        for item in open_:
            heavy = exact[item.heavy] * roots[item.heavy, None]
            rest = np.sqrt(np.maximum(squares[bucket] - np.square(heavy).sum(axis=0), 0))
            bound = (item.heavy_coordinates @ heavy + item.rest * rest) * SLACK + 1
            near = np.flatnonzero(bound >= item.least)
            if len(near):
                item.add(item.gains @ exact[item.terms[:, None], near], doc_ids, bucket[near])


def _search_block(docs: DataFrame, texts: list[str | None]) -> DataFrame:
    """The best documents for a bounded number of texts, as (item, doc_id, score); items count from 0."""
    terms = [terms_of(text or "") for text in texts]
    numbers: dict[bytes, int] = {}
    numbered = [[numbers.setdefault(t, len(numbers)) for t in own] for own in terms]
    counted = written(term_counts(docs, numbers), "term-counts")
    documents, all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    held_by = dict.fromkeys(range(len(numbers)), 0) | {
        r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    }
    weights = np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by[t] + 1))) for t in range(len(numbers))], np.int64
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [Item(own, weights) for own in numbered]
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ORDERED_AT_ONCE:
                search_vectors(pa.Table.from_batches(held), items, weights, documents, all_terms)
                held = []
        if held:
            search_vectors(pa.Table.from_batches(held), items, weights, documents, all_terms)
        found = [(i, doc_id, score) for i, item in enumerate(items) for score, doc_id in item.best]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)],
            ["item", "doc_id", "score"],
        )

    return counted.where(F.size("terms") > 0).mapInArrow(run, "item int, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ten documents with the highest scores above 0 for each item, ranked from 1.

    Equal scores rank by ascending ``doc_id``, NULL last. A NULL or blank text
    has no terms: as an item it finds nothing, as a document it isn't found.
    Repeated documents rank each; an item that is repeated with the same text
    counts once, and one with several texts has a ranking for each. Empty
    tables give an empty result.
    """
    items = written(items.select("item_id", "text").distinct(), "search-items")
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids = docs.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        best = _search_block(docs, [r["text"] for r in rows])
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
        ranked = ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder's corpus that score highest for each item of its ``benchmark`` table."""
    return search(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
