"""Exact-size resizing of a table, seeded and independent of partitioning.

Every input row gets a pseudo-random 64-bit key from the seed, its values
and its occurrence number among identical rows (identical rows are counted
once by a grouping, then numbered), so the key does not depend on row
order or partitioning. A row repeated more than ``CHUNK_ROWS`` times is
numbered in chunks of occurrence ranges that are hashed across tasks, so
one heavily repeated row never lands in a single task. Rows are then given
a dense index in key order without a global sort: keys fall into buckets of
about a million rows, each bucket is ranked on its own, and a small table
of bucket sizes gives each bucket's offset.

Shrinking keeps the rows whose index is below ``n``: a uniform sample
without replacement.

Growing needs no index. The ``n`` draws with replacement are split by seeded
binomial numbers, first over regions of buckets, then over a region's buckets,
then over a bucket's rows, each time in proportion to the input rows below. A
row therefore learns how often it was drawn where it lies, and is copied there.
Copies beyond ``CHUNK_ROWS`` of one row lie in other buckets, so the draws of a
heavily repeated row are spread as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpile.storage import fresh_dir

BUCKET_ROWS = 1_000_000
CHUNK_ROWS = 100_000
#: Input rows per bucket of draws, which a task holds at once, and buckets per region.
DRAW_ROWS = 100_000
REGION_BUCKETS = 10_000


def _occurrences(counted: DataFrame, cols: list, chunk_rows: int) -> DataFrame:
    """One row per copy, numbered 1..count within each distinct row.

    Distinct rows with at most ``chunk_rows`` copies are numbered where they
    were counted. Larger groups become one row per chunk of ``chunk_rows``
    occurrence numbers; the chunks are hash-partitioned (an explicit count,
    which adaptive execution keeps) before each is expanded in its own task.
    """
    c = F.col("_c")
    one = F.lit(1).cast("long")
    small = counted.where(c <= chunk_rows).select(*cols, F.explode(F.sequence(one, c)).alias("_occ"))
    size = F.lit(chunk_rows).cast("long")
    chunks = counted.where(c > chunk_rows).select(
        *cols, c, F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c - 1) / size))).alias("_j")
    )
    spark = counted.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    first = F.col("_j") * size + 1
    big = chunks.repartition(tasks, F.col("_j"), *cols).select(
        *cols, F.explode(F.sequence(first, F.least(c, first + size - 1))).alias("_occ")
    )
    return small.unionByName(big)


def _keyed(df: DataFrame, seed: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    cols = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    rows = _occurrences(counted, cols, chunk_rows)
    return rows.withColumn("_key", F.xxhash64(F.lit(seed), *cols, F.col("_occ")))


def _placed(df: DataFrame, seed: int, n_rows: int, chunk_rows: int) -> DataFrame:
    """Keyed rows with their bucket ``_b``, its size and the number of rows in the buckets before it."""
    buckets = max(1, math.ceil(n_rows / BUCKET_ROWS))
    rows = _keyed(df, seed, chunk_rows).withColumn("_b", F.pmod(F.col("_key"), F.lit(buckets)))
    sizes = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    # One row per million: small beside the rows at any size, which needn't be shuffled for it.
    return rows.join(F.broadcast(offsets), "_b")


def _with_index(placed: DataFrame, columns: list[str]) -> DataFrame:
    order = [F.col("_key")] + [F.col(f"`{c}`").asc_nulls_first() for c in columns] + [F.col("_occ")]
    rank = F.row_number().over(Window.partitionBy("_b").orderBy(*order))
    return placed.withColumn("_idx", F.col("_off") + rank - 1)


def indexed(df: DataFrame, seed: int, n_rows: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows of ``df`` with ``_idx`` from 0 to ``n_rows - 1`` in seeded-key order."""
    return _with_index(_placed(df, seed, n_rows, chunk_rows), df.columns)


def downsample(df: DataFrame, n: int, seed: int, n_rows: int | None = None) -> DataFrame:
    """Exactly ``n`` rows drawn without replacement (``n`` at most the row count).

    Buckets that lie below ``n`` are kept whole; only the one that holds the
    cut is ranked.
    """
    total = df.count() if n_rows is None else n_rows
    if n > total:
        raise ValueError(f"cannot draw {n} of {total} rows without replacement")
    placed = _placed(df, seed, total, CHUNK_ROWS)
    whole = placed.where(F.col("_off") + F.col("_size") <= n).select(*df.columns)
    cut = placed.where((F.col("_off") < n) & (F.col("_off") + F.col("_size") > n))
    return whole.unionByName(_with_index(cut, df.columns).where(F.col("_idx") < n).select(*df.columns))


def _weighted(df: DataFrame, seed: int, n_rows: int) -> DataFrame:
    """Different rows with their number of copies ``_weight``, their bucket ``_b`` and its region ``_r``.

    A row with more than ``CHUNK_ROWS`` copies comes once for each such chunk.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    buckets, size = max(1, math.ceil(n_rows / DRAW_ROWS)), F.lit(CHUNK_ROWS).cast("long")
    last = F.floor((F.col("_c") - 1) / size)
    chunks = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_chunk")
    )
    return (
        chunks.withColumns({
            "_weight": F.least(size, F.col("_c") - F.col("_chunk") * size),
            "_key": F.xxhash64(F.lit(seed), *cols, F.col("_chunk")),
            "_tie": F.xxhash64(F.lit(seed), F.lit("tie"), *cols, F.col("_chunk")),
        })
        .withColumn("_b", F.pmod("_key", F.lit(buckets).cast("long")))
        .withColumn("_r", F.floor(F.col("_b") / REGION_BUCKETS))
        .drop("_c", "_chunk")
    )


def _split_draws(items: DataFrame, group: str, seed: int) -> DataFrame:
    """Split each group's ``_draws`` over its items by ``_weight``; items without draws are left out.

    The numbers depend on the seed, the group and its items in the order of
    ``_key`` and ``_tie`` alone.
    """
    stream = [seed % 2**64, *group.encode()]

    def split(table: pa.Table) -> pa.Table:
        weights = table["_weight"].to_numpy()
        order = np.lexsort((table["_tie"].to_numpy(), table["_key"].to_numpy()))
        rng = np.random.default_rng([*stream, table[group][0].as_py()])
        drawn = np.empty(len(weights), dtype=np.int64)
        drawn[order] = rng.multinomial(table["_draws"][0].as_py(), weights[order] / weights.sum())
        place = table.schema.get_field_index("_draws")
        return table.set_column(place, "_draws", pa.array(drawn)).filter(pa.array(drawn > 0))

    return items.groupBy(group).applyInArrow(split, items.schema)


def _written_weights(df: DataFrame, seed: int, n_rows: int) -> DataFrame:
    """The rows of :func:`_weighted`, written to the session's checkpoint folder."""
    path = fresh_dir(df.sparkSession, "weighted-rows")
    weighted = _weighted(df, seed, n_rows)
    weighted.write.parquet(path)
    return df.sparkSession.read.schema(weighted.schema).parquet(path)


def upsample(
    df: DataFrame, n: int, seed: int, n_rows: int | None = None, weighted: DataFrame | None = None
) -> DataFrame:
    """Exactly ``n`` independent uniform draws with replacement.

    The different rows are counted and written once, unless ``weighted`` has them already.
    """
    total = df.count() if n_rows is None else n_rows
    if total == 0:
        if n:
            raise ValueError("cannot draw from an empty table")
        return df
    rows = _written_weights(df, seed, total) if weighted is None else weighted

    def summed(items: DataFrame, key: str, *keys: str) -> DataFrame:
        sizes = items.groupBy(key, *keys).agg(F.sum("_weight").alias("_weight"))
        return sizes.withColumns({"_key": F.col(key), "_tie": F.lit(0).cast("long")})

    buckets = summed(rows, "_b", "_r")
    regions = summed(buckets, "_r").withColumns({"_all": F.lit(0).cast("long"), "_draws": F.lit(n).cast("long")})
    of_region = _split_draws(regions, "_all", seed).select("_r", "_draws")
    of_bucket = _split_draws(buckets.join(of_region, "_r"), "_r", seed).select("_b", "_draws")
    drawn = _split_draws(rows.join(of_bucket, "_b"), "_b", seed)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_draws")))
    return drawn.select(*df.columns, copies.alias("_copy")).drop("_copy")


def resize_dataset(df: DataFrame, factor: float, seed: int) -> DataFrame:
    """``floor(N * factor)`` rows: without replacement up to 1, with beyond."""
    return next(resized(df, [factor], seed))


def resized(df: DataFrame, factors: Iterable[float], seed: int) -> Iterator[DataFrame]:
    """The table in each size in turn, as :func:`resize_dataset` gives it.

    Rows are counted once, and weighted once for all sizes beyond 1.
    """
    total, weighted = df.count(), None
    for factor in factors:
        n = math.floor(total * factor)
        if factor <= 1:
            yield downsample(df, n, seed, total)
        else:
            if weighted is None and total:
                weighted = _written_weights(df, seed, total)
            yield upsample(df, n, seed, total, weighted)
