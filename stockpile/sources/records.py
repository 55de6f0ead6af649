"""Delimited text read record by record, where quoted fields may hold line breaks.

A line break belongs to a field if an odd number of quotes stands before it in
its file. Files are read in blocks, side by side. A first pass counts the lines
and quotes of each block, which tells in what state the next block starts. The
second joins the lines of each record. A record that runs on into the next
block is put together from its pieces, at most two for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockpile.storage import fresh_dir

WHOLE, STARTS, GOES_ON = 0, 1, 2
_FIELDS = ["block", "line_no", "record", "piece"]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each block in order, from lines with their block and its state at the start."""
    lines, block, line_no, inside = pa.array([], pa.string()), None, 1, False

    def batch(records: pa.Array, numbers: np.ndarray, pieces: np.ndarray) -> pa.RecordBatch:
        blocks = pa.array(np.full(len(records), block), pa.int32())
        return pa.RecordBatch.from_arrays([blocks, pa.array(numbers, pa.int64()), records, pa.array(pieces, pa.int32())], _FIELDS)

    def rest() -> Iterator[pa.RecordBatch]:
        if len(lines):
            text = "\n".join(lines.to_pylist())
            yield batch(pa.array([text]), np.array([line_no]), np.array([GOES_ON if inside else STARTS]))

    for given in batches:
        blocks = given.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if blocks[start] != block:
                yield from rest()
                lines, block = lines[:0], int(blocks[start])
                line_no, inside = given.column(1)[start].as_py() + 1, given.column(2)[start].as_py()
            lines = pa.concat_arrays([lines, given.column(3).slice(start, end - start)])
            quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside
            ends = np.flatnonzero(quotes % 2 == 0) + 1
            if len(ends):
                starts = np.concatenate([[0], ends[:-1]])
                offsets = pa.array(np.concatenate([starts, ends[-1:]]), pa.int32())
                pieces = np.full(len(ends), WHOLE)
                pieces[0] = GOES_ON if inside else WHOLE
                yield batch(pc.binary_join(pa.ListArray.from_arrays(offsets, lines[: ends[-1]]), "\n"), line_no + starts, pieces)
                lines, line_no, inside = lines[ends[-1] :], line_no + int(ends[-1]), False
    yield from rest()


def _numbered_blocks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The lines of text files, and a small written table with one row per block of a file.

    A block's rows are read consecutively by one task, so ``before``, the number
    of lines in earlier blocks, and ``first``, the block's smallest row id, give
    each line its number. ``inside`` tells whether the block starts inside a
    quoted field, ``torn`` whether any of its lines ends inside one, and ``cut``
    whether it starts or ends inside one.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("source_file"), F.input_file_block_start().alias("start"),
        F.monotonically_increasing_id().alias("id"), "value",
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = lines.groupBy("source_file", "start").agg(
        F.min("id").alias("first"), F.count("*").alias("lines"), F.sum(quotes).alias("quotes"),
        (F.max(quotes % 2) == 1).alias("torn"),
    )
    earlier = Window.partitionBy("source_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0))
    blocks = blocks.select(
        F.row_number().over(Window.orderBy("source_file", "start")).alias("block"), "source_file", "start", "first",
        before("lines").alias("before"), (before("quotes") % 2 == 1).alias("inside"), "torn",
        ((before("quotes") % 2 == 1) | ((before("quotes") + F.col("quotes")) % 2 == 1)).alias("cut"),
    )
    kept = fresh_dir(spark, "text-blocks")
    blocks.write.parquet(kept)
    # Blocks are so few that each task can hold them all at any size of input.
    return lines, F.broadcast(spark.read.schema(blocks.schema).parquet(kept))


def _as_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    number = (F.col("before") + F.col("id") - F.col("first") + 1).cast("long")
    return lines.join(blocks, ["source_file", "start"]).select("source_file", number.alias("line_no"), F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files as ``(source_file, line_no, line)``; quotes have no meaning."""
    return _as_lines(*_numbered_blocks(spark, path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of text files as ``(source_file, line_no, line)``, line breaks inside quotes included.

    ``line_no`` is the number of the record's first line, from 1. Quotes
    inside quoted fields are doubled. A quote that is never closed makes the
    rest of its file one record. Where no field holds a line break, lines are
    taken as they are.
    """
    lines, blocks = _numbered_blocks(spark, path)
    if blocks.where("torn").isEmpty():
        return _as_lines(lines, blocks)
    rows = lines.join(blocks, ["source_file", "start"]).select("block", "before", "inside", "value")
    records = rows.mapInArrow(_joined, "block int, line_no bigint, record string, piece int")
    records = records.join(blocks.select("block", "source_file"), "block")
    if blocks.where("cut").isEmpty():
        return records.select("source_file", "line_no", F.col("record").alias("line"))
    # Read twice below, so that lines are joined once.
    kept = fresh_dir(spark, "records")
    records.write.parquet(kept)
    records = spark.read.schema(records.schema).parquet(kept)
    order = Window.partitionBy("source_file").orderBy("block", "line_no")
    first = F.sum((F.col("piece") == STARTS).cast("int")).over(order)
    pieces = records.where(F.col("piece") != WHOLE).withColumn("first", first).groupBy("source_file", "first").agg(
        F.min("line_no").alias("line_no"), F.array_sort(F.collect_list(F.struct("block", "record"))).alias("parts")
    )
    whole = records.where(F.col("piece") == WHOLE).select("source_file", "line_no", F.col("record").alias("line"))
    return whole.unionByName(pieces.select("source_file", "line_no", F.array_join("parts.record", "\n").alias("line")))


def read_delimited_records(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", malformed: str = "malformed_line"
) -> DataFrame:
    """Typed rows of delimited text with a header line in each file.

    An empty field is NULL and "" is empty text. A record that doesn't fit the
    schema stands as it is in the column ``malformed``, which is NULL for all
    others.
    """
    options = {
        "sep": sep, "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd", "mode": "PERMISSIVE", "multiLine": "true",
        # A text that no field holds: only a field without any text, not even quotes, is missing.
        "nullValue": "\x00", "columnNameOfCorruptRecord": malformed,
    }
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*schema, StructField(malformed, StringType())])
    record = F.regexp_replace("line", r"\r\z", "")
    rows = read_records(spark, path).where("line_no > 1").select(F.from_csv(record, fields, options).alias("row"))
    return rows.select("row.*")
