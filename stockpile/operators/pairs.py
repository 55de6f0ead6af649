"""Stocks compared with each other, pair by pair: fixed price ratios and similar returns.

Each stock's figures become one row, a list of at most one value per month or
span of weeks. Stocks are dealt into blocks, and every pair of blocks meets in
one task of its own, so a task holds two blocks at most, and all pairs of stocks
are seen once. Times are aligned there, in arrays.

For fixed price ratios, all pairs are first compared by such short lists, which
rule out nearly all of them. Daily closes are only brought together for the rest.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpile.operators.ordering import ranked
from stockpile.operators.prepare import CLEAN_PRICES_SQL, judged_bars
from stockpile.storage import fresh_dir

BLOCK_STOCKS = 250
MIN_CLOSES = 50
TOLERANCE = 1e-6
#: Before a pair is compared in full, its growth between two Wednesdays of each span of four weeks is looked at.
SPAN_DAYS, FIRST_DAY, SECOND_DAY = 28, 6, 20
MIN_MONTHS = 36
NEIGHBOURS = 5

MAYBE_SCHEMA = "one string, other string"
TWIN_SCHEMA = "ticker_a string, ticker_b string, common_days bigint, matching_days bigint, ratio double"
SIMILAR_SCHEMA = "ticker string, neighbour string, correlation double, months bigint"


def _sound_closes(prices: DataFrame) -> DataFrame:
    return judged_bars(prices).where("reason IS NULL").select("ticker", "date", "close")


def _series(rows: DataFrame, time: str, value: str) -> DataFrame:
    """One row per ticker with its values and their times, in lists of equal order."""
    points = F.collect_list(F.struct(F.col(time).alias("time"), F.col(value).alias("value")))
    return rows.groupBy("ticker").agg(points.alias("points")).select(
        "ticker", F.col("points.time").alias("times"), F.col("points.value").alias("values")
    )


def _in_block_pairs(series: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str, size: int) -> DataFrame:
    """Run ``compare`` on the stocks of every two blocks of about ``size`` stocks, and of every block alone."""
    spark, path = series.sparkSession, fresh_dir(series.sparkSession, "series")
    series.write.parquet(path)
    stocks = spark.read.schema(series.schema).parquet(path)
    blocks = max(1, math.ceil(stocks.count() / size))
    block: Column = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    met = stocks.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return (
        met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other").groupBy("low", "high").applyInArrow(compare, schema)
    )


def _aligned(table: pa.Table, name: str, missing: np.generic) -> np.ndarray:
    """The named lists in a row each with a column per time, ``missing`` where there is no value."""
    times, column = np.unique(pc.list_flatten(table["times"]).to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(table)), pc.list_value_length(table["times"]).to_numpy())
    values = np.full((len(table), len(times)), missing)
    values[row, column] = pc.list_flatten(table[name]).to_numpy()
    return values


def _partners(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each stock with the later ones that it meets in this pair of blocks, by their places in ticker order."""
    table = table.sort_by("ticker")
    block, alone = table["block"].to_numpy(), table["low"][0].as_py() == table["high"][0].as_py()
    for stock in range(len(table) - 1):
        later = np.arange(stock + 1, len(table))
        yield stock, later if alone else later[block[later] != block[stock]]


def _sketches(stocks: DataFrame) -> DataFrame:
    """Each stock's number of closes per span, and the logarithm of its growth between the span's two chosen days."""
    point = F.explode(F.arrays_zip("times", "values")).alias("point")
    day, close = F.col("point.times"), F.col("point.values")
    on = lambda chosen: F.ln(F.max(F.when(F.pmod(day, F.lit(SPAN_DAYS)) == chosen, close)))
    growth = on(SECOND_DAY) - on(FIRST_DAY)
    spans = stocks.select("ticker", point).groupBy("ticker", F.floor(day / SPAN_DAYS).cast("int").alias("time")).agg(
        F.count("*").cast("tinyint").alias("days"), growth.alias("growth")
    )
    # Growth beyond e-fold is left out, so that single precision is exact enough for the tolerance.
    growth = F.coalesce(F.when(F.abs("growth") <= 1, F.col("growth")), F.lit(float("nan"))).cast("float")
    points = F.collect_list(F.struct("time", "days", growth.alias("growth"))).alias("points")
    return spans.groupBy("ticker").agg(points).select(
        "ticker", F.col("points.time").alias("times"), F.col("points.days").alias("days"), F.col("points.growth").alias("growth")
    )


def _maybe_twins(table: pa.Table) -> pa.Table:
    """Which pairs of stocks can keep a fixed ratio on 99 percent of their common dates.

    Where two stocks grew differently between two dates, one of these dates is
    off the ratio. Spans don't overlap, so a pair with such growth in more spans
    than 1 percent of its common dates is out. The smaller number of closes in
    each span limits the common dates.
    """
    days, growth = _aligned(table, "days", np.int8(0)), _aligned(table, "growth", np.float32(np.nan))
    block, low, high = table["block"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
    own, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
    other_days, other_growth = days[others], growth[others]
    one, other = [np.empty(0, int)], [np.empty(0, int)]
    for place, stock in enumerate(own):
        first, last = np.flatnonzero(days[stock])[[0, -1]]
        seen = slice(place + 1 if low == high else 0, None), slice(first, last + 1)
        common = np.minimum(other_days[seen], days[stock, seen[1]]).sum(axis=1, dtype=np.int32)
        apart = np.count_nonzero(np.abs(other_growth[seen] - growth[stock, seen[1]]) > 2.2 * TOLERANCE, axis=1)
        found = others[seen[0]][(common >= MIN_CLOSES) & (100 * apart <= common)]
        one.append(np.full(len(found), stock))
        other.append(found)
    names = table["ticker"].combine_chunks()
    return pa.table({"one": names.take(np.concatenate(one)), "other": names.take(np.concatenate(other))})


def _with_closes(pairs: DataFrame, stocks: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``compare`` on groups of pairs and the stocks in them, at most two blocks of stocks at once.

    Stocks are dealt into blocks in the order of the first stock that they are
    paired with, so that many stocks in step with each other lie in few blocks.
    """
    ends = pairs.select(F.explode(F.array("ticker_a", "ticker_b")).alias("ticker"), F.col("ticker_a").alias("first"))
    order = ranked(ends.groupBy("ticker").agg(F.min("first").alias("first")), "first", "ticker")
    block = F.floor((F.col("rank") - 1) / BLOCK_STOCKS)
    place = lambda end: order.select(F.col("ticker").alias(f"ticker_{end}"), block.alias(f"block_{end}"))
    placed = pairs.join(place("a"), "ticker_a").join(place("b"), "ticker_b").select(
        "ticker_a", "ticker_b", F.least("block_a", "block_b").alias("low"), F.greatest("block_a", "block_b").alias("high")
    )
    ends = F.explode(F.array("ticker_a", "ticker_b")).alias("ticker")
    members = placed.select(F.col("low").alias("one"), F.col("high").alias("other"), ends).distinct()
    groups = members.join(stocks, "ticker").groupBy("one", "other")
    return placed.groupBy("low", "high").cogroup(groups).applyInArrow(compare, schema)


def _varied(closes: np.ndarray) -> bool:
    """Whether there are ``MIN_CLOSES`` different closes, which the first thousand mostly show."""
    return any(len(np.unique(part)) >= MIN_CLOSES for part in (closes[:1000], closes))


def _twins(pairs: pa.Table, stocks: pa.Table) -> pa.Table:
    """The pairs that keep their ratio, by all their common days."""
    ends = np.cumsum(pc.list_value_length(stocks["times"]).to_numpy())
    days, closes = (pc.list_flatten(stocks[name]).to_numpy() for name in ("times", "values"))
    span = {t: slice(start, end) for t, start, end in zip(stocks["ticker"].to_pylist(), [0, *ends], ends)}
    start = days.min()
    place, held, found = np.full(days.max() - start + 1, -1), None, []
    for a, b in pairs.select(["ticker_a", "ticker_b"]).sort_by("ticker_a").to_pandas().itertuples(index=False):
        if a != held:
            place[:] = -1
            place[days[span[a]] - start] = np.arange(span[a].start, span[a].stop)
            held = a
        at = place[days[span[b]] - start]
        close_a, close_b = closes[at[at >= 0]], closes[span[b]][at >= 0]
        if len(close_a) < MIN_CLOSES:
            continue
        ratio = np.median(close_b / close_a)
        match = np.abs(close_b / close_a - ratio) <= TOLERANCE * ratio
        if 100 * match.sum() >= 99 * len(match) and _varied(close_a[match]) and _varied(close_b[match]):
            found.append((a, b, len(match), int(match.sum()), float(ratio)))
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
    names = ["ticker_a", "ticker_b", "common_days", "matching_days", "ratio"]
    return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)], names)


def price_twins(prices: DataFrame) -> DataFrame:
    """Pairs of stocks whose closes keep one ratio on at least 99 percent of their common days.

    Both need ``MIN_CLOSES`` different closes on these days, so that stocks that
    hardly ever change price don't count. A close of the pair may be off the
    ratio by a millionth.
    """
    spark, kept = prices.sparkSession, fresh_dir(prices.sparkSession, "closes")
    series = _series(_sound_closes(prices).withColumn("day", F.unix_date("date")), "day", "close")
    series.where(F.size(F.array_distinct("values")) >= MIN_CLOSES).write.parquet(kept)
    stocks = spark.read.schema(series.schema).parquet(kept)
    maybe = _in_block_pairs(_sketches(stocks), _maybe_twins, MAYBE_SCHEMA, 4 * BLOCK_STOCKS)
    maybe = maybe.select(F.least("one", "other").alias("ticker_a"), F.greatest("one", "other").alias("ticker_b"))
    found = fresh_dir(spark, "maybe-twins")
    maybe.write.parquet(found)
    return _with_closes(spark.read.schema(maybe.schema).parquet(found), stocks, _twins, TWIN_SCHEMA)


def monthly_returns(prices: DataFrame, first_year: int = 2000) -> DataFrame:
    """Each stock's change from the last close of one month to that of the next, months counted from year 0."""
    recent = prices.where(F.col("date") >= F.lit(dt.date(first_year - 1, 12, 1)))
    month = (F.year("date") * 12 + F.month("date") - 1).alias("month")
    last = _sound_closes(recent).groupBy("ticker", month).agg(F.max_by("close", "date").alias("close"))
    order = Window.partitionBy("ticker").orderBy("month")
    growth = F.when(F.lag("month").over(order) == F.col("month") - 1, F.col("close") / F.lag("close").over(order) - 1)
    return last.select("ticker", "month", growth.alias("growth")).where("growth IS NOT NULL")


def _correlations(own: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common months with each of the others, and the correlation there, NaN where it doesn't count."""
    both = ~np.isnan(others) & ~np.isnan(own)
    months = both.sum(axis=1)
    spreads, varied = [], months >= MIN_MONTHS
    for values in (np.broadcast_to(own, others.shape), others):
        highest = np.where(both, values, -np.inf).max(axis=1, initial=-np.inf)
        varied &= highest > np.where(both, values, np.inf).min(axis=1, initial=np.inf)
        mean = np.where(both, values, 0).sum(axis=1) / np.maximum(months, 1)
        spreads.append(np.where(both, values - mean[:, None], 0))
    x, y = spreads
    scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return months, np.where(varied, (x * y).sum(axis=1) / np.where(varied, scale, 1), np.nan)


def _most_similar(table: pa.Table) -> pa.Table:
    """The best neighbours that each stock has in this pair of blocks."""
    table = table.sort_by("ticker")
    tickers, returns = table["ticker"].to_pylist(), _aligned(table, "values", np.nan)
    stock, neighbour, likeness, shared = [], [], [], []
    for a, partners in _partners(table):
        months, correlation = _correlations(returns[a], returns[partners])
        counts = ~np.isnan(correlation)
        for one, other in ((np.full(len(partners), a), partners), (partners, np.full(len(partners), a))):
            stock.append(one[counts])
            neighbour.append(other[counts])
            likeness.append(np.round(correlation[counts], 6) + 0.0)
            shared.append(months[counts])
    if not stock:
        stock, neighbour, likeness, shared = [[np.empty(0, kind)] for kind in (int, int, float, int)]
    stock, neighbour, likeness, shared = map(np.concatenate, (stock, neighbour, likeness, shared))
    order = np.lexsort((neighbour, -likeness, stock))
    starts = np.searchsorted(stock[order], stock[order])
    best = order[np.arange(len(order)) - starts < NEIGHBOURS]
    names = np.array(tickers, dtype=object)
    return pa.table({
        "ticker": pa.array(names[stock[best]], pa.string()), "neighbour": pa.array(names[neighbour[best]], pa.string()),
        "correlation": pa.array(likeness[best], pa.float64()), "months": pa.array(shared[best], pa.int64()),
    })


def similar_stocks(prices: DataFrame) -> DataFrame:
    """Each stock's five nearest neighbours by the correlation of monthly returns since 2000.

    Two stocks are compared over the months in which both have a return, at least
    ``MIN_MONTHS``. Equal correlations, to 6 decimals, are ranked by ticker.
    """
    near = _in_block_pairs(_series(monthly_returns(prices), "month", "growth"), _most_similar, SIMILAR_SCHEMA, BLOCK_STOCKS)
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "neighbour")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS)
    return ranked.select("ticker", "rank", "neighbour", "correlation", "months")


PRICE_TWINS_SQL = f"""
WITH sound AS MATERIALIZED (SELECT ticker, date, close FROM ({CLEAN_PRICES_SQL})),
days AS MATERIALIZED (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.close AS ca, b.close AS cb, b.close / a.close AS r
  FROM sound a JOIN sound b ON a.date = b.date AND a.ticker < b.ticker
), ratios AS (
  SELECT ticker_a, ticker_b, count(*) AS common_days, median(r) AS ratio FROM days GROUP BY ALL
), matches AS (
  SELECT ticker_a, ticker_b, common_days, count(*) AS matching_days, ratio,
    count(DISTINCT ca) AS na, count(DISTINCT cb) AS nb
  FROM days JOIN ratios USING (ticker_a, ticker_b) WHERE abs(r - ratio) <= 1e-6 * ratio
  GROUP BY ticker_a, ticker_b, common_days, ratio
)
SELECT ticker_a, ticker_b, common_days, matching_days, ratio FROM matches
WHERE 100 * matching_days >= 99 * common_days AND na >= 50 AND nb >= 50
"""

SIMILAR_STOCKS_SQL = f"""
WITH closes AS (
  SELECT ticker, year(date) * 12 + month(date) AS month, arg_max(close, date) AS close
  FROM ({CLEAN_PRICES_SQL}) GROUP BY ALL
), returns AS MATERIALIZED (
  SELECT b.ticker, b.month, b.close / a.close - 1 AS growth
  FROM closes a JOIN closes b ON a.ticker = b.ticker AND b.month = a.month + 1 WHERE b.month > 2000 * 12
), near AS (
  SELECT a.ticker, b.ticker AS neighbour, round(corr(a.growth, b.growth), 6) AS correlation, count(*) AS months
  FROM returns a JOIN returns b ON a.month = b.month AND a.ticker <> b.ticker GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 36 AND min(a.growth) < max(a.growth) AND min(b.growth) < max(b.growth)
), ranked AS (
  SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, neighbour) AS rank,
    neighbour, correlation, months FROM near
)
SELECT ticker, rank, neighbour, correlation, months FROM ranked WHERE rank <= 5
"""
