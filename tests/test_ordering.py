"""Ranks and reports over several sorted parts."""

import pathlib
import tempfile

from pyspark.sql import functions as F

from stockpile.operators.ordering import ranked
from stockpile.sources.sinks import write_report


def test_ranks_over_many_parts(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"), F.lit("a").alias("y"))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        for together in ("true", "false"):
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", together)
            found = ranked(rows, F.desc("x"))
            assert found.where("rank != 5000 - x").isEmpty() and found.select("rank").distinct().count() == 5000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert ranked(rows.limit(0), "x").count() == 0


def test_reports_of_several_parts_are_one_file(spark):
    folder = tempfile.mkdtemp(prefix="report-", dir="/tmp")
    for n in (3000, 2000):
        lines = spark.range(n).select(F.col("id").alias("_k1"), F.format_string("%05d é", "id").alias("line"))
        write_report(lines.repartition(6), folder)
        [file] = [p for p in pathlib.Path(folder).iterdir() if p.name[0] not in "._"]
        assert file.read_text().splitlines() == [f"{i:05d} é" for i in range(n)]
