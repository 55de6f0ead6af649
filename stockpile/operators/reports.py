"""Report text lines of the three jobs and their ten-row previews.

Each line function returns one ``line`` column plus hidden sort keys
(``_k*``), so a writer can order the single report file without parsing
the text back. Previews use ``orderBy().limit()``, which Spark plans as a
per-task top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpile.functions.formatting import bracket_list, empty_if_null, fixed, plain_double

YEARLY_HEADER = "ticker\tname\tyear\tpercentage_change\tmin_price\tmax_price\tavg_volume"
TREND_HEADER = "[ticker1,ticker2]\t[trend1, trend2, trend3]\t[year1, year2, year3]"


def _with_header(lines: DataFrame, header: str | None) -> DataFrame:
    if header is None:
        return lines
    spark = lines.sparkSession
    head = spark.range(1).select(F.lit(header).alias("line"), *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in lines.schema.fields if f.name != "line"
    ]).withColumn("_k0", F.lit(0))
    return head.unionByName(lines.withColumn("_k0", F.lit(1)))


def yearly_report_lines(stats: DataFrame, header: bool = True) -> DataFrame:
    """Tab-separated job 1 lines: ticker, name, year, change, low, high, volume."""
    line = F.concat_ws(
        "\t",
        empty_if_null(F.col("ticker")),
        empty_if_null(F.col("name")),
        empty_if_null(F.col("year").cast("string")),
        empty_if_null(fixed("percentage_change", 2)),
        empty_if_null(plain_double("min_price")),
        empty_if_null(plain_double("max_price")),
        empty_if_null(fixed("avg_volume", 2)),
    )
    lines = stats.select(line.alias("line"), F.col("ticker").alias("_k1"), F.col("year").alias("_k2"))
    return _with_header(lines, YEARLY_HEADER if header else None)


def industry_report_lines(report: DataFrame) -> DataFrame:
    """Job 2 lines: 'sector, industry, year, change%, (ticker,change)%, (ticker,volume)'."""
    line = F.concat_ws(
        "\t",
        empty_if_null(F.col("sector")),
        empty_if_null(F.col("industry")),
        empty_if_null(F.col("year").cast("string")),
        F.concat(empty_if_null(fixed("industry_change", 2)), F.lit("%")),
        F.concat(
            F.lit("("),
            empty_if_null(F.col("top_gainer_ticker")),
            F.lit(","),
            empty_if_null(fixed("top_gainer_change", 2)),
            F.lit(")%"),
        ),
        F.concat(
            F.lit("("),
            empty_if_null(F.col("top_volume_ticker")),
            F.lit(","),
            empty_if_null(F.col("top_volume").cast("string")),
            F.lit(")"),
        ),
    )
    return report.select(
        line.alias("line"),
        F.col("sector").alias("_k1"),
        (-F.col("industry_change")).alias("_k2"),
        F.col("industry").alias("_k3"),
        F.col("year").alias("_k4"),
    )


def trend_report_lines(trends: DataFrame, header: bool = True) -> DataFrame:
    """Job 3 lines: "['A', 'B'] [c1, c2, c3] [y1, y2, y3]"."""
    changes = F.transform("changes", lambda c: fixed(c, 1))
    years = F.transform("years", lambda y: y.cast("string"))
    line = F.concat_ws(
        " ", bracket_list(F.col("members"), quote=True), bracket_list(changes), bracket_list(years)
    )
    lines = trends.select(line.alias("line"), F.col("members").alias("_k1"), F.col("years")[0].alias("_k2"))
    return _with_header(lines, TREND_HEADER if header else None)


def report_order(lines: DataFrame) -> list:
    """Sort keys of a line frame: header first, then the report's own order
    (keys are ascending with NULLs last; descending keys are stored negated)."""
    return [F.asc_nulls_last(c) for c in sorted(c for c in lines.columns if c.startswith("_k"))]


def ordered_lines(lines: DataFrame) -> DataFrame:
    return lines.orderBy(*report_order(lines)).select("line")


def preview(df: DataFrame, order: list, n: int = 10) -> DataFrame:
    """First ``n`` rows in a total order, numbered from 1 as ``rank``."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def preview_yearly_stats(stats: DataFrame, n: int = 10) -> DataFrame:
    return preview(stats, [F.asc("ticker"), F.asc("year")], n)


def preview_industry_report(report: DataFrame, n: int = 10) -> DataFrame:
    order = [F.asc("sector"), F.desc_nulls_last("industry_change"), F.asc("industry"), F.asc("year")]
    return preview(report, order, n)


def preview_shared_trends(trends: DataFrame, n: int = 10) -> DataFrame:
    return preview(trends, [F.asc("members"), F.asc(F.col("years")[0])], n)


def _preview_sql(sql: str, order: str, cols: str) -> str:
    return (
        f"WITH s AS ({sql}) SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {cols} "
        f"FROM s ORDER BY {order} LIMIT 10"
    )


def _preview_sqls():
    from stockpile.operators.industry import INDUSTRY_REPORT_SQL
    from stockpile.operators.trends import SHARED_TRENDS_SQL
    from stockpile.operators.yearly import YEARLY_STATS_SQL

    return (
        _preview_sql(YEARLY_STATS_SQL, "ticker, year", "*"),
        _preview_sql(INDUSTRY_REPORT_SQL, "sector, industry_change DESC NULLS LAST, industry, year", "*"),
        _preview_sql(SHARED_TRENDS_SQL, "members, years[1]", "*"),
    )


# DuckDB SQL for the previews: the first ten rows of each job in report order.
PREVIEW_YEARLY_STATS_SQL, PREVIEW_INDUSTRY_REPORT_SQL, PREVIEW_SHARED_TRENDS_SQL = _preview_sqls()
