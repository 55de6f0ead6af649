"""Best-fit packing: documents as token sequences of a fixed length with little left empty.

Each document's token ids, closed by an end-of-text id, form one piece, or
several if they exceed a sequence. Pieces are placed longest first, each into
the open sequence with the least room that still fits; a segment tree over
the possible remainders finds it in a number of steps that depends only on
the sequence length.

Where a piece goes depends only on its length and on how many pieces there are
of each length. So the plan for the whole corpus is made from one count for
each length, and every task looks up the places of its own pieces in it.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpile.llm.texts import read_documents, small_side, written

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2
PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The byte-level vocabulary's pattern for splitting text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands in the vocabulary after all byte sequences, and for itself in texts.
SPECIAL_TOKEN = "<|endoftext|>"
WHITE_SPACE = r"[\s\pZ\x{1c}-\x{1f}\x{85}\v]"
#: Texts in which a space may belong to a longer token, or that hold the special one.
NEEDS_CONTEXT = rf"{WHITE_SPACE} (?:{WHITE_SPACE}|\z)|<\|endoftext\|>"
#: Text encoded together by a task.
BYTES_AT_ONCE = 1 << 24


class Tokenizer:
    """Token ids of many texts at a time, each different word of them encoded once.

    A space starts a new token unless white space stands on both its sides or it
    ends the text after white space. Elsewhere texts are cut at spaces, and all
    their different words are encoded in a single call.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {SPECIAL_TOKEN: len(ranks)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.space_first = np.zeros(len(ranks) + 1, bool)
        self.space_first[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the number of each text's ids."""
        whole = pc.match_substring_regex(texts, NEEDS_CONTEXT)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        ends = words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        index, different = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        # Words that begin with white space or are empty need a call each, and so do a text's first word,
        # which has no space before it, and a text that can't be cut.
        plain = ~pc.match_substring_regex(different, f"^(?:{WHITE_SPACE}|\\z)").to_numpy(zero_copy_only=False)
        joined = self.ids("".join(f" {word}" for word in different.filter(pa.array(plain)).to_pylist()))
        alone = [self.ids(f" {word}") for word in different.filter(pa.array(~plain)).to_pylist()]
        alone += map(self.ids, pc.if_else(whole, texts, pc.list_element(words, 0)).to_pylist())
        sizes = np.empty(len(different) + len(texts), np.int64)
        place = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain), np.arange(len(different), len(sizes))])
        starts_word = np.flatnonzero(self.space_first[joined])
        sizes[place] = [*np.diff(starts_word, append=len(joined)), *map(len, alone)]
        starts = np.empty_like(sizes)
        starts[place] = np.cumsum(sizes[place]) - sizes[place]
        index[ends[:-1]] = np.arange(len(different), len(sizes))
        taken = sizes[index]
        before = np.cumsum(taken) - taken
        places = np.repeat(starts[index] - before, taken) + np.arange(taken.sum())
        return np.concatenate([joined, *alone])[places], np.add.reduceat(taken, ends[:-1])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one if any is needed."""
    first = length % most or most
    return [(0, first), *((at, most) for at in range(first, length, most))]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, length) of stretches of texts that are encoded together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield start, end - start
        start = end


def token_pieces(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of every document: place, length and checksum of its ids.

    ``task`` and ``number`` tell pieces of the same length apart: each task
    counts its own from 0.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")))
    schema = StructType.fromDDL(f"{PIECE}, task int, number bigint")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = _tokenizer(vocabulary), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            for at, n in _slices(batch.column(1)):
                ids, sizes = tokenizer.encode(batch.column(1).slice(at, n))
                pieces, first = [], 0
                for doc_id, size in zip(batch.column(0).slice(at, n).to_pylist(), sizes.tolist(), strict=True):
                    own = ids[first : first + size].tobytes() + END_OF_TEXT.to_bytes(4, "little")
                    first += size
                    for i, (start, length) in enumerate(cut(size + 1, most)):
                        crc = zlib.crc32(own[4 * start : 4 * (start + length)])
                        pieces.append((doc_id, i, start, length, crc, task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, f.type) for v, f in zip(zip(*pieces, strict=True), arrow, strict=True)], schema=arrow
                )

    return rows.mapInArrow(run, schema)


class OpenSequences:
    """Ranges (first, number) of sequences by the room left in each, with a segment tree over the remainders."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.filled = [False] * (2 * self.size)
        self.by_room: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def _mark(self, room: int, filled: bool) -> None:
        node = room + self.size
        self.filled[node] = filled
        while node > 1:
            node //= 2
            now = self.filled[2 * node] or self.filled[2 * node + 1]
            if self.filled[node] == now:
                break
            self.filled[node] = now

    def add(self, sequences: tuple[int, int], room: int) -> None:
        if not self.by_room[room]:
            self._mark(room, True)
        self.by_room[room].append(sequences)

    def take_tightest(self, length: int) -> tuple[tuple[int, int], int] | None:
        """Remove and return a range of sequences with the least room of at least ``length``, and that room."""
        node = length + self.size
        if not self.filled[node]:
            while node > 1 and (node % 2 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.filled[2 * node])
        room = node - self.size
        sequences = self.by_room[room].pop()
        if not self.by_room[room]:
            self._mark(room, False)
        return sequences, room


@dataclass(frozen=True)
class Run:
    """Where consecutive pieces of one length go: ``each`` to a sequence, from ``first`` on, starting at ``offset``."""

    length: int
    number: int
    each: int
    first: int
    offset: int


def best_fit(counts: dict[int, int], most: int) -> list[Run]:
    """Best-fit decreasing for any number of pieces, given how many there are of each length.

    Pieces of one length are alike, so sequences with equal contents are kept
    as one range and filled together. The work depends on the number of
    different lengths, not on the number of pieces.
    """
    open_, runs, sequences = OpenSequences(most), [], 0
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            left = counts[length] - placed
            found = open_.take_tightest(length)
            if found is None:
                needed = -(-left // (most // length))
                found = (sequences, needed), most
                sequences += needed
            (first, size), room = found
            each = room // length
            used = min(size, -(-left // each))
            if used < size:
                open_.add((first + used, size - used), room)
            runs.append(Run(length, placed, each, first, most - room))
            now = min(left, used * each)
            full, rest = divmod(now, each)
            if full and room > each * length:
                open_.add((first, full), room - each * length)
            if rest:
                open_.add((first + full, 1), room - rest * length)
            placed += now
    return runs


def place(lengths: np.ndarray, numbers: np.ndarray, runs: list[Run]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, given their lengths and their numbers among those of the same length."""
    table = np.array([astuple(run) for run in runs], np.int64)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    step = int(max(table[:, 1].max(), numbers.max())) + 1
    at = np.searchsorted(table[:, 0] * step + table[:, 1], lengths * step + numbers, "right") - 1
    _, number, each, first, offset = table[at].T
    return first + (numbers - number) // each, offset + (numbers - number) % each * lengths


def pack_documents(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    A NULL or empty text is a piece of one end-of-text id. Repeated rows are
    packed each. An empty table gives an empty result.
    """
    pieces = written(token_pieces(docs, vocabulary, most), "token-pieces")
    counts = written(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "length-counts")
    runs = best_fit({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, most)
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    before = small_side(written(counts.select("task", "length", earlier.alias("before")), "piece-numbers"))
    numbered = pieces.join(before, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sequence, offset = place(batch.column(3).to_numpy(), batch.column(5).to_numpy(), runs)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                    [*batch.schema.names[:5], "sequence_id", "offset"],
                )

    return numbered.mapInArrow(run, f"{PIECE}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """A folder's corpus packed with the vocabulary in ``tokenizers`` (default: ``TOKENIZER_DIR``)."""
    folder_of = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, folder), os.path.join(folder_of, VOCABULARY))
