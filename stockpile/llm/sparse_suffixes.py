"""Suffix-array dedup: passages that stand word for word in more than one document.

A full suffix array has an entry for every word. This one retains only suffixes
that start at content-selected positions, minimisers, chosen so that any
passage of ``PASSAGE`` words holds one with its first ``HEAD`` words inside.
They are sorted over the cluster by the hash of these words, so that suffixes with
equal heads are neighbours, and compared with their neighbours. Each match is then
extended to the left and right: all stretches of ``PASSAGE`` words around it are
sorted and compared in the same way, and overlapping ones are joined to the longest
passages. Suffixes that very many documents share take up several sorted parts;
where one part ends and the next begins, what both hold is compared by itself.

Words are separated by ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpile.llm.shingles import run_hashes
from stockpile.llm.texts import read_documents, with_own_ids, written

PASSAGE = 50
HEAD = 16

#: Positions that may be broadcast to the texts they belong to; more are joined by shuffle.
MAX_BROADCAST_POSITIONS = 5_000_000


def selected_positions(heads: np.ndarray, passage: int, head: int) -> np.ndarray:
    """The smallest hash of each passage-sized stretch, as positions; none if the text is shorter."""
    reach = passage - head + 1
    if len(heads) < reach:
        return np.empty(0, np.int64)
    stretches = np.lib.stride_tricks.sliding_window_view(heads, reach)
    return np.unique(stretches.argmin(axis=1) + np.arange(len(stretches)))


def _suffixes(docs: DataFrame, passage: int, head: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_hashes(text.as_py() or "", head) for text in batch.column(1)]
            at = [selected_positions(heads, passage, head) for heads in found]
            hashes = [heads[a].view(np.int64) for heads, a in zip(found, at, strict=True)]
            owner = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(a) for a in at])
            columns = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (hashes, at)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (owner, *columns)], ["doc_id", "head", "at"]
            )

    return docs.mapInArrow(run, "doc_id bigint, head bigint, at bigint")


def _stretches(texts: DataFrame, passage: int, head: int) -> DataFrame:
    """All passage-sized stretches around the matched positions of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, at in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                hashes = run_hashes(text.as_py(), passage)
                around = np.array(at.as_py())[:, None] - np.arange(passage - head + 1)
                starts = np.unique(around[(around >= 0) & (around < len(hashes))])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(starts), doc_id.as_py()), pa.int64()),
                        pa.array(hashes[starts].view(np.int64)), pa.array(starts, pa.int64()),
                    ],
                    ["doc_id", "stretch", "start"],
                )

    return texts.select("doc_id", "text", "positions").mapInArrow(run, "doc_id bigint, stretch bigint, start bigint")


def _shared(key: str, columns: list[str]):
    """A function over sorted parts: rows whose key stands beside another document's.

    ``first_doc_id`` and ``last`` are the ends of the run of rows with the same
    key. A part's first and last run may go on in the next one, so they are kept
    whatever they hold, with ``edge`` set.
    """
    at, doc = columns.index(key), columns.index("doc_id")

    def found(run: np.ndarray, edge: bool) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(run[:, at], prepend=run[0, at] - 1))
        sizes = np.diff(starts, append=len(run))
        first, last = (np.repeat(run[ends, doc], sizes) for ends in (starts, starts + sizes - 1))
        kept = edge | (first != last)
        values = [*run[kept].T, first[kept], last[kept]]
        return pa.RecordBatch.from_arrays(
            [*[pa.array(v) for v in values], pa.array(np.full(kept.sum(), edge))], [*columns, "first_doc_id", "last", "edge"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[np.ndarray] = []
        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            changes = np.flatnonzero(np.diff(rows[:, at], prepend=open_[-1][-1, at] if open_ else rows[0, at]))
            if len(changes):
                yield found(np.concatenate([*open_, rows[: changes[0]]]), first)
                if len(changes) > 1:
                    yield found(rows[changes[0] : changes[-1]], False)
                open_, first = [], False
                rows = rows[changes[-1] :]
            open_.append(rows)
        if open_:
            yield found(np.concatenate(open_), True)

    return compare


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key stands in more than one document, with the smallest doc_id that has it."""
    order = [key, "doc_id"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    fields = ", ".join(f"{c} bigint" for c in [*rows.columns, "first_doc_id", "last"])
    found = written(ordered.mapInArrow(_shared(key, rows.columns), f"{fields}, edge boolean"), "neighbours")
    runs = found.where("edge").groupBy(key).agg(F.min("first_doc_id").alias("first_of_run"), F.max("last").alias("last"))
    # At most two runs for each sorted part.
    runs = F.broadcast(runs.where("first_of_run != last").drop("last"))
    joined = found.join(runs, key, "left").where("NOT edge OR first_of_run IS NOT NULL")
    return joined.select(*rows.columns, F.coalesce("first_of_run", "first_doc_id").alias("first_doc_id"))


def repeated_passages(docs: DataFrame, passage: int = PASSAGE, head: int = HEAD) -> DataFrame:
    """One row per document and passage of at least ``passage`` words that another document has too.

    ``start_word`` and ``end_word`` (exclusive) count words from 0;
    ``first_doc_id`` is the smallest document that holds a part of the passage
    of full length, and may be the document itself. Texts that are NULL or
    shorter than a passage have no rows. Rows with a NULL or repeated doc_id are
    documents of their own; of those, ``first_doc_id`` names the one delivered
    first. An empty table gives an empty result.
    """
    rows = with_own_ids(docs.select("doc_id", "text"))
    found = passages_of_rows(rows.select("doc_id", "text"), passage, head)
    if rows.where("NOT doc_id <=> given_id").isEmpty():
        return found
    found = written(found.withColumnsRenamed({"doc_id": "row_id", "first_doc_id": "first_row"}), "passages-of-rows")
    names = lambda row, name: rows.select(F.col("doc_id").alias(row), F.col("given_id").alias(name))
    return found.join(names("row_id", "doc_id"), "row_id").join(names("first_row", "first_doc_id"), "first_row").select(
        "doc_id", "start_word", "end_word", "first_doc_id"
    )


def passages_of_rows(docs: DataFrame, passage: int, head: int) -> DataFrame:
    """:func:`repeated_passages` for rows whose doc_id is their own."""
    texts = docs.where("text IS NOT NULL")
    suffixes = written(_suffixes(texts, passage, head), "sparse-suffixes")
    positions = _in_several(suffixes, "head").groupBy("doc_id").agg(F.collect_set("at").alias("positions"))
    positions = written(positions, "matched-positions")
    if (positions.agg(F.sum(F.size("positions"))).first()[0] or 0) <= MAX_BROADCAST_POSITIONS:
        positions = F.broadcast(positions)
    stretches = written(_stretches(texts.join(positions, "doc_id"), passage, head), "stretches")

    order = Window.partitionBy("doc_id").orderBy("start")
    apart = F.col("start") > F.lag("start", 1, -passage - 1).over(order) + passage
    return (
        _in_several(stretches, "stretch")
        .withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start_word"),
            (F.max("start") + passage).alias("end_word"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .drop("span")
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that documents of a folder's corpus share."""
    return repeated_passages(read_documents(spark, folder))
