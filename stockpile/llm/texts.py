"""Steps shared by the text operators: per-document functions and scratch tables.

Documents are rows with an integer ``doc_id`` and a ``text``; other columns
are ignored, so an input may carry any extra ones. A NULL text counts as
empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpile.storage import fresh_dir

#: Texts turned into Python objects at a time; batches arrive from Spark larger.
TEXTS_AT_ONCE = 256

#: Groups described by one small row each may be broadcast up to this many rows.
MAX_BROADCAST_ROWS = 200_000
#: Plain lists of ids may be broadcast up to this many, some 50 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def per_text(
    docs: DataFrame,
    measure: Callable[[str], tuple],
    fields: str,
    keep: tuple[str, ...] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One row per document: the columns of ``keep``, then what ``measure`` returns for its text."""
    rows = docs.select(*keep, text)
    kept = StructType([rows.schema[name] for name in keep])
    schema = StructType([*kept, *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                values = zip(*[measure(t or "") for t in part.column(len(keep)).to_pylist()], strict=True)
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                columns += [pa.array(v, arrow.field(len(keep) + i).type) for i, v in enumerate(values)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return rows.mapInArrow(run, schema)


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once to the cluster's shared scratch folder.

    Later steps read the files instead of repeating the work, and a lost
    executor costs only its own tasks.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast if it has at most ``most`` rows; a longer one is joined by shuffle."""
    return F.broadcast(df) if df.count() <= most else df


def only_listed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in a written list of ids."""
    return rows.join(small_side(ids.select("doc_id"), MAX_BROADCAST_IDS), "doc_id", "left_semi").select(*rows.columns)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """The documents with a ``doc_id`` that no other row has, and the one they came with as ``given_id``.

    Where no id is NULL or repeated, ids stay as they are and nothing is written.
    """
    given = F.col("doc_id").cast("bigint")
    rows = docs.withColumn("given_id", given)
    repeated = rows.groupBy("given_id").agg(F.count("*").alias("n")).where("given_id IS NULL OR n > 1")
    if repeated.isEmpty():
        return rows.withColumn("doc_id", given)
    return written(rows.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")
