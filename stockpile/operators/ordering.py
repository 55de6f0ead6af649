"""Tables in a total order without a task that holds them whole.

Rows are dealt out by ranges of the order and sorted side by side, so that the
parts follow each other as their numbers do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpile.storage import fresh_dir


def in_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """The same rows, sorted within parts that are sorted among themselves."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def ranked(df: DataFrame, *order: Column | str) -> DataFrame:
    """The rows with their ``rank`` in a total order, from 1.

    A row's rank is its place in its part plus the rows of earlier parts. Only
    the parts' sizes, one row each, are added up by one task.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "ordered")
    # The lower 33 bits of this id count the rows of a part.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = in_order(df, *order).withColumns({"_part": F.spark_partition_id(), "_place": place})
    placed.write.parquet(path)
    rows = spark.read.schema(placed.schema).parquet(path)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count("*").alias("_size"))
    before = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    rank = (F.col("_before") + F.col("_place") + 1).cast("int").alias("rank")
    return rows.join(F.broadcast(before), "_part").select(rank, *df.columns)
