"""N-gram Jaccard join: groups of documents whose sets of word n-grams overlap enough.

Documents are the rows and n-grams the columns of a sparse incidence matrix;
its product with its transpose counts the n-grams two documents share. The
product is taken in blocks, and bounds that follow from sizes alone keep
almost all of it from being computed:

1. Documents with equal sets are one row.
2. Sets that overlap enough share one of their first few n-grams, in any order
   common to all documents; how many follows from the set's size. N-grams that
   many documents hold come last in that order.
3. Columns fall into groups by hash, more for larger sets. The differences
   between two documents' counts per group add up to no more than the n-grams in
   which they differ, which discards nearly all pairs that share an n-gram by
   chance.
4. What remains are families of similar documents. In each, all pairs are
   compared, by the n-grams in which they depart from what most of the family
   holds. Families beyond a fixed size are split, and each pair of parts is a
   block.

A block only returns to which of its documents each is connected and to how many
it links, never pairs. Each pair is counted in one block.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm.components import connected
from stockpile.llm.shingles import run_hashes
from stockpile.llm.texts import MAX_BROADCAST_IDS, only_listed, read_documents, small_side, with_own_ids, written

WORDS = 4
#: Documents link when 100 * shared >= PERCENT * union.
PERCENT = 85
#: A set's columns fall into 2**bits groups, at least this many and enough to hold few n-grams each.
LEAST_GROUP_BITS = 7
NGRAMS_PER_GROUP = 4

#: N-grams counted in at least so many documents are put last, the most common ones at the very end.
COMMON = 50
#: Bounds the table of common n-grams that every task holds; the order of the others is still valid.
MAX_COMMON = 500_000

#: Documents, and n-grams of documents, that one block holds of each of its two parts.
PART_DOCUMENTS = 4_000
PART_NGRAMS = 2_000_000


def ngram_set(text: str, words: int) -> np.ndarray:
    return np.unique(run_hashes(text, words))


def _common_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """The most common n-grams, in order of their hashes, each with its place by frequency.

    Each batch reports the n-grams it holds more than once. This finds all very
    common ones; the result only decides an order, never what is compared.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t.as_py() or "", words) for t in batch.column(0)]
            ngrams, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
            twice = counts > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ngrams[twice].view(np.int64)), pa.array(counts[twice].astype(np.int64))], ["ngram", "n"]
            )

    found = docs.select("text").mapInArrow(count, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))
    found = found.where(F.col("n") >= COMMON).orderBy(F.desc("n"), "ngram").limit(MAX_COMMON).toPandas()
    table = np.empty(len(found), [("ngram", "u8"), ("place", "u8")])
    table["ngram"] = found["ngram"].to_numpy(np.int64).view(np.uint64)
    table["place"] = np.arange(len(found), 0, -1)
    return np.sort(table, order="ngram")


def _in_order(ngrams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The n-grams by the order common to all documents: by hash, then common ones by frequency."""
    if not len(common):
        return ngrams
    at = np.minimum(np.searchsorted(common["ngram"], ngrams), len(common) - 1)
    place = np.where(common["ngram"][at] == ngrams, common["place"][at], 0)
    return ngrams[np.lexsort((ngrams, place))]


def _rows(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: set size, a digest of the set, its first n-grams and its counts per column group."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, firsts, groups = [], [], [], []
            for text in batch.column(1):
                ngrams = ngram_set(text.as_py() or "", words)
                n = len(ngrams)
                bits = max(LEAST_GROUP_BITS, (n // NGRAMS_PER_GROUP).bit_length())
                counts = np.bincount((ngrams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
                sizes.append(n)
                digests.append(blake2b(ngrams.tobytes(), digest_size=16).digest())
                needed = -(-percent * n // 100)
                firsts.append(_in_order(ngrams, shared.value)[: n - needed + 1 if n else 0].view(np.int64))
                groups.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(firsts, pa.list_(pa.int64())), pa.array(groups, pa.binary()),
                ],
                ["doc_id", "size", "digest", "firsts", "counts"],
            )

    fields = "doc_id bigint, size bigint, digest binary, firsts array<bigint>, counts binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, fields)


def grow(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each element's component; ``near(i, others)`` says which others link to i.

    Elements already reached are never compared again.
    """
    root, unseen = np.arange(n), np.arange(n)
    while len(unseen):
        first, unseen = unseen[0], unseen[1:]
        reached = [first]
        while reached and len(unseen):
            linked = near(reached.pop(), unseen)
            found, unseen = unseen[linked], unseen[~linked]
            root[found] = first
            reached.extend(found)
    return root


def _alike_counts(sizes: np.ndarray, values: list[bytes], percent: int, *_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components of documents that could link, judged by their counts per column group.

    Sets of nearly equal size have as many groups or twice as many; then the
    finer counts are added up in pairs. No links are counted yet.
    """
    groups = np.array([len(v) for v in values])
    tables, places = {}, {}
    for n in np.unique(groups).tolist():
        fine, coarse = np.flatnonzero(groups == 2 * n), np.flatnonzero(groups == n)
        read = lambda rows, width: np.frombuffer(b"".join(values[i] for i in rows), np.uint8).reshape(-1, width)
        folded = read(fine, 2 * n).astype(np.int16).reshape(-1, n, 2).sum(axis=2, dtype=np.int16)
        tables[n] = np.concatenate([read(coarse, n).astype(np.int16), folded])
        places[n] = np.zeros(len(sizes), np.int64)
        places[n][np.concatenate([coarse, fine])] = np.arange(len(tables[n]))

    def near(i: int, others: np.ndarray) -> np.ndarray:
        allowed = (100 - percent) * (sizes[others] + sizes[i]) // (100 + percent)
        close = np.abs(sizes[others] - sizes[i]) <= allowed
        found = np.zeros(len(others), bool)
        common = np.minimum(groups[others], groups[i])
        for n in np.unique(common[close]).tolist():
            left, table, place = np.flatnonzero(close & (common == n)), tables[n], places[n]
            for some in (slice(0, n // 8), slice(0, n)):
                differ = np.abs(table[place[others[left]], some] - table[place[i], some]).sum(axis=1, dtype=np.int64)
                left = left[differ <= allowed[left]]
            found[left] = True
        return found

    return grow(len(sizes), near), np.zeros(len(sizes), np.int64)


def _overlapping(
    sizes: np.ndarray, values: list[bytes], percent: int, copies: np.ndarray, part: np.ndarray, home: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Components of documents that link, and to how many others each links, copies included.

    Pairs within a part count only where ``home`` is set. Two sets differ in
    as many n-grams as their differences from a third set do; with the n-grams
    that most documents hold as the third, near copies leave little to compare.
    """
    n = len(sizes)
    columns, held = np.unique(np.frombuffer(b"".join(values), np.uint64), return_inverse=True, return_counts=True)[1:]
    rows = np.repeat(np.arange(n), sizes)
    usual = np.flatnonzero(2 * held > n)
    place = np.full(len(held), -1)
    place[usual] = np.arange(len(usual))
    at = place[columns]
    lacks = np.ones((n, len(usual)), bool)
    lacks[rows[at >= 0], at[at >= 0]] = False
    lacking, lacked = np.nonzero(lacks)
    rows, columns = np.concatenate([rows[at < 0], lacking]), np.concatenate([columns[at < 0], usual[lacked]])
    differs = np.bincount(rows, minlength=n)

    shared = np.bincount(columns, minlength=len(held))[columns] > 1
    rows, columns = rows[shared], columns[shared]
    holders = rows[np.argsort(columns, kind="stable")]
    ends = np.cumsum(np.bincount(columns, minlength=len(held)))
    starts = np.concatenate([[0], ends[:-1]])
    own = np.split(columns[np.argsort(rows, kind="stable")], np.cumsum(np.bincount(rows, minlength=n))[:-1])

    linked, links = np.zeros((n, n), bool), np.zeros(n, np.int64)
    for i in range(n):
        apart = differs + differs[i]
        if len(own[i]):
            found = [holders[start:end] for start, end in zip(starts[own[i]], ends[own[i]], strict=True)]
            apart -= 2 * np.bincount(np.concatenate(found), minlength=n)
        both = sizes + sizes[i]
        linked[i] = 100 * (both - apart) >= percent * (both + apart)
        linked[i, i] = False
        links[i] = copies[linked[i] & (home[i] | (part != part[i]))].sum()
    return grow(n, lambda i, others: linked[i, others]), links


def _links(rows: DataFrame, weight: Column, most: int, find: Callable, percent: int) -> DataFrame:
    """Links (a, b) among the rows of each ``gathered`` key, found in blocks of at most two parts of ``most`` weight.

    Rows are (gathered, doc_id, size, value, copies); ``find`` takes the columns
    of a block and returns each row's component and its number ``n`` of links.
    Every pair of parts is a block. Pairs within a part meet in several; they
    count in the one with the next part, the part's home.
    """
    totals = rows.groupBy("gathered").agg(F.ceil(F.sum(weight) / most).alias("parts"), F.count("*").alias("n"))
    totals = totals.where("n > 1").drop("n")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda p: p != F.col("part"))
    pairs = F.transform(
        others,
        lambda p: F.struct(
            (F.least(p, "part") * F.col("parts") + F.greatest(p, "part")).alias("block"),
            (p == (F.col("part") + 1) % F.col("parts")).alias("home"),
        ),
    )
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("block"), F.lit(True).alias("home")))
    dealt = rows.join(totals, "gathered").withColumn("part", part)
    dealt = dealt.select("*", F.inline(F.when(F.col("parts") == 1, whole).otherwise(pairs)))
    keys = ["gathered", "block"]
    dealt = dealt.select(*keys, "doc_id", "size", "copies", "part", "home", "value").repartition(*keys).sortWithinPartitions(*keys, "doc_id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks follow one another; the last of a batch may go on in the next one."""
        held = None
        for batch in itertools.chain(batches, [None]):
            given = [b for b in (held, batch) if b is not None and b.num_rows]
            if not given:
                continue
            table = pa.Table.from_batches(given).combine_chunks()
            gathered, block, ids, sizes, *others = (table.column(i).to_numpy() for i in range(7))
            change = (gathered[1:] != gathered[:-1]) | (block[1:] != block[:-1])
            bounds = [0, *(np.flatnonzero(change) + 1).tolist()]
            if batch is None:
                bounds.append(len(ids))
            values = table.column(7).slice(0, bounds[-1]).to_pylist()
            a, b, n = [], [], []
            for start, end in itertools.pairwise(bounds):
                # A repeated row stands here once; its copies are counted.
                once = start + np.unique(ids[start:end], return_index=True)[1]
                if len(once) > 1:
                    own = ids[once]
                    root, links = find(sizes[once], [values[i] for i in once], percent, *(x[once] for x in others))
                    told = (own != own[root]) | (links > 0)
                    a.append(own[told])
                    b.append(own[root][told])
                    n.append(links[told])
            if a:
                columns = [pa.array(np.concatenate(x), pa.int64()) for x in (a, b, n)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n"])
            held = table.slice(bounds[-1]).combine_chunks().to_batches() if batch is not None else None
            held = held[0] if held else None

    return dealt.mapInArrow(link, "a bigint, b bigint, n bigint")


def _candidates(rows: DataFrame) -> DataFrame:
    """Documents that share one of their first n-grams, gathered under the smallest doc_id of each such n-gram."""
    firsts = rows.select("doc_id", F.explode("firsts").alias("ngram"))
    shared = firsts.groupBy("ngram").agg(F.min("doc_id").alias("gathered"), F.max("doc_id").alias("last"))
    return firsts.join(shared.where("gathered != last").drop("last"), "ngram").select("gathered", "doc_id").distinct()


def join_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included; ``n_links`` is the number of other documents that
    it links to itself, copies included. A text with fewer than ``words`` words is one
    n-gram; NULL, empty and blank texts have an empty set and link with
    nothing. Rows with a NULL or repeated doc_id are documents of their own; a
    component of which no doc_id is known has none either. An empty table gives an
    empty result. ``percent`` must be 50 or more.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    rows = with_own_ids(docs.select("doc_id", "text"))
    found = join_rows(rows, words, percent).withColumnRenamed("doc_id", "row_id")
    given = rows.select(F.col("doc_id").alias("row_id"), F.col("given_id").alias("doc_id"))
    if rows.where("NOT doc_id <=> given_id").isEmpty():
        return found.withColumnRenamed("row_id", "doc_id")
    named = written(found.join(given, "row_id"), "joined-rows")
    least = named.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component_id").select("doc_id", "n_shingles", F.col("least").alias("component_id"), "n_links")


def join_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """:func:`join_documents` for rows whose doc_id is their own."""
    measured = written(_rows(docs, words, percent, _common_ngrams(docs, words)), "ngram-rows")
    classes = written(
        measured.where("size > 0").groupBy("size", "digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")),
        "equal-sets",
    )
    firsts = classes.select(F.col("first").alias("doc_id"))
    rows = only_listed(measured, firsts)

    counted = rows.select("doc_id", "size", F.col("counts").alias("value"), F.lit(1).cast("bigint").alias("copies"))
    gathered = written(_candidates(rows), "ngram-candidates").join(counted, "doc_id")
    families = written(connected(_links(gathered, F.lit(1), PART_DOCUMENTS, _alike_counts, percent)), "families")

    members = families.join(classes, families["node"] == classes["first"])
    members = written(members.select(F.col("node").alias("doc_id"), "component", "copies"), "members")
    members = small_side(members, MAX_BROADCAST_IDS)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(members, "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_set(t.as_py() or "", words) for t in batch.column(1)]
            sizes, values = pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), sizes, values],
                ["doc_id", "gathered", "copies", "size", "value"],
            )

    incidence = texts.mapInArrow(sets, "doc_id bigint, gathered bigint, copies bigint, size bigint, value binary")
    incidence = written(incidence, "incidence")
    weight = F.greatest("size", F.lit(PART_NGRAMS // PART_DOCUMENTS))
    links = written(_links(incidence, weight, PART_NGRAMS, _overlapping, percent), "links")
    counted = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    links = connected(links.select("a", "b"))

    named = classes.join(counted, "first", "left").join(links, F.col("first") == links["node"], "left").select(
        "size",
        "digest",
        F.coalesce("component", "first").alias("component_id"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return measured.join(named, ["size", "digest"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near-equal documents in a folder's corpus."""
    return join_documents(read_documents(spark, folder))
