"""Vector code compression: vectors as one byte per part, the number of the nearest entry in that part's codebook.

Components become integers, and each vector is cut into equal consecutive
parts with a codebook each. The codebooks start from the vectors with the
smallest ids. In every round each part goes to its nearest entry, and each
entry moves to the mean of its parts.

The nearest entry is found by slicing and intersecting. For each dimension,
the entries are sorted by their coordinate, and every place in that order has a
bitmask of the entries before it. The entries whose coordinate lies within a
radius of the part's are then the difference of two masks, and those near it in
every dimension are the intersection over all dimensions. Only they are
measured. If the nearest of them lies beyond the radius, or none is left, the
search is repeated with a radius that settles it, so the result is exact.

All vectors are read once for each round. A task adds up its own parts per
entry, so that only one row per entry and task is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpile.llm.texts import small_side, written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Scaled components beyond this count as this, so that squared distances fit into 64 bits.
MOST = 1 << 26
#: Components of entries that parts are compared with at a time; bounds a task's memory.
COMPARED_AT_ONCE = 1 << 22


class NearestEntry:
    """Exact search for the nearest row of one codebook, by sorted coordinates and prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.ascontiguousarray(np.take_along_axis(entries, order, axis=0).T)
        # before[d, k] has the bits of the k entries with the smallest coordinates in dimension d.
        member = np.zeros((width, n + 1, -(-n // 64) * 64), bool)
        for d in range(width):
            member[d, np.arange(1, n + 1), order[:, d]] = True
        member = np.logical_or.accumulate(member, axis=1)
        self.before = np.packbits(member, axis=2, bitorder="little").view(np.uint64)
        self.radius = self._usual_distance()

    def _usual_distance(self) -> int:
        """Half the median distance between an entry and the nearest different one."""
        apart = [np.square(self.entries - e).sum(axis=1) for e in self.entries]
        nearest = [d[d > 0].min() for d in apart if d.any()]
        return int(np.sqrt(np.median(nearest)) / 2) + 1 if nearest else 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A mask per part of the entries that no coordinate puts further away than ``radius``."""
        left = None
        for d, (coordinates, before) in enumerate(zip(self.sorted, self.before, strict=True)):
            low = np.searchsorted(coordinates, parts[:, d] - radius, "left")
            high = np.searchsorted(coordinates, parts[:, d] + radius, "right")
            near = before[high] ^ before[low]
            left = near if left is None else left & near
        return left

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each part's nearest entry; of equally near ones, the first."""
        index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        open_, radius = np.arange(len(parts)), np.full(len(parts), self.radius)
        while len(open_):
            masks = self.within(parts[open_], radius)
            bits = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little", count=len(self.entries))
            row, entry = np.nonzero(bits)
            apart = parts[open_].take(row, axis=0)
            apart -= self.entries.take(entry, axis=0)
            squares = np.einsum("ij,ij->i", apart, apart)
            found, first = np.unique(row, return_index=True)
            least = np.minimum.reduceat(squares, first) if len(first) else squares
            best = np.full(len(open_), -1)
            best[found] = least
            nearest = squares == best[row]
            # Later assignments replace earlier ones, so the first of equally near entries stays.
            index[open_[row[nearest][::-1]]] = entry[nearest][::-1]
            distance[open_] = best
            settled = (best >= 0) & (best <= radius * radius)
            # Rounded up, so that the next search surely holds the entry found now and all nearer ones.
            radius = np.where(best >= 0, np.sqrt(np.maximum(best, 0)).astype(np.int64) + 1, 4 * radius)[~settled]
            open_ = open_[~settled]
        return index, distance


@dataclass(frozen=True)
class Codebooks:
    """Entries by part: an integer array of shape (parts, entries, width)."""

    entries: np.ndarray
    #: Components of the vectors, before the last part is filled up with zeros.
    length: int

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decode(self, code: str) -> list[float]:
        """The vector that a code stands for."""
        parts = [book[entry] for book, entry in zip(self.entries, bytes.fromhex(code), strict=True)]
        return (np.concatenate(parts)[: self.length] / SCALE).tolist()


def _as_parts(vectors: pa.Array, length: int, parts: int) -> np.ndarray:
    """Vectors of equal length as integers, of shape (vectors, parts, width)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), length)
    whole = np.clip(np.floor(values * SCALE), -MOST, MOST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -length % parts))).reshape(len(vectors), parts, -1)


def _nearest(batch: pa.RecordBatch, column: int, books: list[NearestEntry], length: int) -> Iterator[tuple]:
    """Blocks of a batch: where they start, their parts, and each part's entry and squared distance."""
    step = max(1, COMPARED_AT_ONCE // books[0].entries.size)
    for start in range(0, batch.num_rows, step):
        parts = _as_parts(batch.column(column).slice(start, step), length, len(books))
        found = [book.find(parts[:, p]) for p, book in enumerate(books)]
        yield start, parts, np.stack([i for i, _ in found], 1), np.stack([d for _, d in found], 1)


def whole_vectors(vectors: DataFrame, vector: str = "embedding", length: int | None = None) -> DataFrame:
    """Rows whose vector has components, all of them finite numbers, and ``length`` of them if given."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    size = F.size(vector)
    return vectors.where(usable & (size > 0 if length is None else size == length))


def train_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
    vector_id: str = "vec_id", vector: str = "embedding",
) -> Codebooks | None:
    """Codebooks fitted to all usable vectors; None if there are none.

    The vector with the smallest id sets the length; vectors of other lengths
    are left out. If fewer vectors than ``entries`` exist, so do entries. Of
    repeated ids, the smaller vector comes first; a NULL id comes last. If
    ``parts`` doesn't divide the length, zeros fill up the last part.
    """
    usable = whole_vectors(vectors, vector).select(vector_id, vector)
    order = [F.col(vector_id).asc_nulls_last(), F.col(vector)]
    first = usable.orderBy(*order).select(F.size(vector)).first()
    if first is None:
        return None
    length = first[0]
    usable = whole_vectors(usable, vector, length)
    start = usable.orderBy(*order).limit(entries).select(vector).toArrow().column(0).combine_chunks()
    books = _as_parts(start, length, parts).transpose(1, 0, 2)
    width = books.shape[2]

    def add_up(given: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = [NearestEntry(book) for book in given]
            sums, counts = np.zeros((parts, len(given[0]), width), np.int64), np.zeros((parts, len(given[0])), np.int64)
            for batch in batches:
                for _, rows, index, _ in _nearest(batch, 0, search, length):
                    for p in range(parts):
                        np.add.at(sums[p], index[:, p], rows[:, p])
                        counts[p] += np.bincount(index[:, p], minlength=len(counts[p]))
            part, entry = np.nonzero(counts)
            columns = [part, entry, counts[part, entry], *sums[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        names = ["part", "entry", "n", *[f"sum_{i}" for i in range(width)]]
        return run, ", ".join(f"{name} bigint" for name in names)

    for _ in range(rounds):
        run, fields = add_up(list(books))
        moved = usable.select(vector).mapInArrow(run, fields).groupBy("part", "entry")
        moved = moved.agg(F.sum("n"), *[F.sum(f"sum_{i}") for i in range(width)])
        table = np.array([tuple(r) for r in moved.collect()], np.int64)
        books = books.copy()
        books[table[:, 0], table[:, 1]] = table[:, 3:] // table[:, 2:3]
    return Codebooks(books, length)


def encode(
    vectors: DataFrame, codebooks: Codebooks, keep: tuple[str, ...] = ("vec_id",), vector: str = "embedding"
) -> DataFrame:
    """The columns of ``keep``, each usable vector's ``code`` (two hexadecimal digits a part), and its ``error``.

    The error is the squared distance, in scaled components, between the
    vector and what its code stands for.
    """
    rows = whole_vectors(vectors, vector, codebooks.length).select(*keep, F.col(vector).alias("_vector"))
    schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL("code string, error bigint")])
    arrow, books, length = to_arrow_schema(schema), list(codebooks.entries), codebooks.length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(book) for book in books]
        for batch in batches:
            for start, _, index, distance in _nearest(batch, len(keep), search, length):
                kept = [batch.column(i).slice(start, len(index)).cast(arrow.field(i).type) for i in range(len(keep))]
                codes = pa.array([bytes(row).hex() for row in index.astype(np.uint8)], pa.string())
                yield pa.RecordBatch.from_arrays([*kept, codes, pa.array(distance.sum(axis=1))], schema=arrow)

    return rows.mapInArrow(run, schema)


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all usable vectors, with the errors summed by ``label`` and a digest of the codebooks.

    Vectors need ``vec_id``, ``embedding`` and ``label``. Those that are NULL,
    empty, of another length than the first, or hold a NULL or non-finite
    component are left out. Repeated rows are coded each. NULL labels count as
    one label. A table without usable vectors gives an empty result.
    """
    codebooks = train_codebooks(vectors)
    if codebooks is None:
        codebooks = Codebooks(np.zeros((PARTS, 1, 1), np.int64), PARTS)
    coded = written(encode(vectors, codebooks, ("vec_id", "label")), "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    labels = small_side(written(labels.withColumnRenamed("label", "_label"), "label-errors"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.digest()).alias("codebooks_sha256")
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors in a folder's ``embeddings`` table."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
