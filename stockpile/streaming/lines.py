"""The raw export ingested as its files arrive.

Files are read as a stream, each whole inside one micro-batch; the file
source's log in the checkpoint remembers which files were taken, so a
restart neither repeats nor skips one. Every batch is parsed once and its
typed rows appended as ``rows/batch=<id>``, its malformed lines as
``quarantine/batch=<id>``; a replayed batch replaces its own folders, so it
leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpile.schemas import STOCK_LINES
from stockpile.sources.export import parse_export, quarantined, valid_rows
from stockpile.streaming.feed import file_stream


def ingest_stock_lines(
    spark: SparkSession, source: str, out_base: str, checkpoint: str, max_files: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest every available export file; returns (rows, quarantine)."""
    stream = file_stream(spark, STOCK_LINES, max_files).parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one parse of the batch; a lost cached block
        # is recomputed from the batch's files.
        parsed = parse_export(batch).persist()
        try:
            valid_rows(parsed).write.mode("overwrite").parquet(f"{out_base}/rows/batch={batch_id}")
            quarantined(parsed).write.mode("overwrite").parquet(f"{out_base}/quarantine/batch={batch_id}")
        finally:
            parsed.unpersist()

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = spark.read.parquet(f"{out_base}/rows").drop("batch")
    bad = spark.read.parquet(f"{out_base}/quarantine").drop("batch")
    return rows, bad
