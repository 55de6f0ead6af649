"""The price feed as a stream: standing bars, and job 1 kept current.

The feed is read as a file stream with a declared schema. Re-sent records
are removed by streaming deduplication on ``feed_id`` and the standing bar
of each stock-day is kept by a streaming aggregation whose state lives in
the checkpoint, so a restart resumes exactly where it stopped. Each
micro-batch emits the stock-days it changed; ``foreachBatch`` writes just
those rows to a change log (:class:`stockpile.storage.ChangeLog`) under the
batch's number, so each batch costs what it changed, a replayed batch
rewrites the same folder, and no record is counted twice. The standing
table is the newest row per stock-day in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stockpile.functions import within_years, year_of
from stockpile.operators.feed import BAR_FIELDS, PRICE_COLUMNS, merge_bars
from stockpile.operators.summary import listed_summary
from stockpile.operators.yearly import STATS_COLUMNS, yearly_stats_from_summary
from stockpile.schemas import PRICE_FEED
from stockpile.storage import ChangeLog

STANDING_COLUMNS = ["ticker", "date", "feed_id", *BAR_FIELDS, "received_at", "versions"]


def file_stream(spark: SparkSession, schema, max_files: int | None) -> DataStreamReader:
    """A reader of arriving files; ``max_files`` limits a micro-batch, which otherwise takes all that are there."""
    reader = spark.readStream.schema(schema)
    return reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)


def standing_bar_updates(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Streaming standing bars: one updated row per changed stock-day."""
    stream = file_stream(spark, PRICE_FEED, max_files).parquet(source)
    version = F.struct(
        F.col("received_at").alias("_at"), F.col("feed_id").alias("_id"), *[F.col(c) for c in BAR_FIELDS]
    )
    agg = (
        stream.dropDuplicates(["feed_id"])
        .groupBy("ticker", "date")
        .agg(F.max(version).alias("s"), F.count(F.lit(1)).alias("versions"))
    )
    return agg.select(
        "ticker",
        "date",
        F.col("s._id").alias("feed_id"),
        *[F.col(f"s.{c}").alias(c) for c in BAR_FIELDS],
        F.col("s._at").alias("received_at"),
        "versions",
    )


def _empty_standing(spark: SparkSession) -> DataFrame:
    schema = "ticker string, date date, feed_id bigint, open double, close double, adj_close double, " \
             "low double, high double, volume bigint, received_at timestamp, versions bigint"
    return spark.createDataFrame([], schema)


def _with_log(spark: SparkSession, out_base: str, first: dict) -> ChangeLog:
    log = ChangeLog(spark, out_base)
    if log.current() is None:
        for table, df in first.items():
            log.write(table, 0, df)
        log.commit(0)
    return log


def settle_feed(
    spark: SparkSession, source: str, out_base: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Run the feed stream over everything available and return the standing bars."""
    log = _with_log(spark, out_base, {"standing": _empty_standing(spark)})

    def apply(batch: DataFrame, batch_id: int) -> None:
        n = batch_id + 1
        if log.current() >= n:
            return
        log.write("standing", n, batch.select(*STANDING_COLUMNS))
        log.commit(n)

    _run(standing_bar_updates(spark, source, max_files), apply, checkpoint)
    return log.read("standing", ["ticker", "date"]).select(*STANDING_COLUMNS)


def stream_yearly_stats(
    spark: SparkSession,
    prices: DataFrame,
    listings: DataFrame,
    source: str,
    out_base: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Job 1 kept current while the feed streams in.

    Batch 0 is job 1 on the history. Each later batch recomputes only the
    stock-years holding a changed bar, from their history rows less the days
    the feed restates plus every standing bar of those stock-years, and
    writes just those statistics. Reads of the history and of the standing
    bars are limited to the touched calendar years (a list no longer than
    the calendar) before the ticker-years are matched.
    """
    first = {
        "standing": _empty_standing(spark),
        "stats": yearly_stats_from_summary(listed_summary(prices, listings)),
    }
    log = _with_log(spark, out_base, first)

    def apply(batch: DataFrame, batch_id: int) -> None:
        n = batch_id + 1
        if log.current() >= n:
            return
        log.write("standing", n, batch.select(*STANDING_COLUMNS))
        changed = log.rows_of("standing", n)
        touched = changed.select("ticker", year_of("date").alias("year")).distinct()
        years = [r.year for r in touched.select("year").distinct().collect()]
        in_years = within_years("date", years)
        bars = (
            log.read("standing", ["ticker", "date"], where=in_years, batch=n)
            .withColumn("year", year_of("date"))
            .join(touched, ["ticker", "year"], "left_semi")
        )
        history = prices.where(in_years).withColumn("year", year_of("date")).join(
            touched, ["ticker", "year"], "left_semi"
        )
        rows = merge_bars(history.select(*PRICE_COLUMNS), bars)
        log.write("stats", n, yearly_stats_from_summary(listed_summary(rows, listings)))
        log.commit(n)

    _run(standing_bar_updates(spark, source, max_files), apply, checkpoint)
    return log.read("stats", ["ticker", "year"]).select(*STATS_COLUMNS)


def _run(updates: DataFrame, apply, checkpoint: str) -> None:
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# DuckDB SQL for the settled result: job 1 on the history merged with the feed.
def _on_merged(sql: str) -> str:
    from stockpile.operators.feed import FEED_UPSERT_PRICES_SQL

    body = sql.strip()
    assert body.startswith("WITH ")
    return (
        "WITH merged_prices AS (" + FEED_UPSERT_PRICES_SQL + "), "
        + body[len("WITH "):].replace("FROM daily_prices p", "FROM merged_prices p")
    )


def _stats_sql() -> str:
    from stockpile.operators.yearly import YEARLY_STATS_SQL

    return _on_merged(YEARLY_STATS_SQL)


STREAM_YEARLY_STATS_SQL = _stats_sql()
