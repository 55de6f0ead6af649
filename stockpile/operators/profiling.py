"""Column and table profiles as DataFrames.

Each table is profiled by one aggregation (distinct counts are planned by
Spark as one expanded aggregation); most-frequent values come from value
counts followed by a ``row_number() <= k`` filter, which Spark turns into
a per-task top-k before the shuffle, so no task ever holds all values of a
column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: rows, missing, distinct values and text lengths (strings only)."""
    return _union([_profile_one(name, df) for name, df in tables.items()])


def _profile_one(table: str, df: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"_n{i}"), F.count_distinct(c).alias(f"_d{i}")]
        if isinstance(f.dataType, StringType):
            n = F.char_length(c)
            aggs += [F.min(n).alias(f"_lo{i}"), F.avg(n).alias(f"_mu{i}"), F.max(n).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        text = isinstance(f.dataType, StringType)
        null_int, null_dbl = F.lit(None).cast("int"), F.lit(None).cast("double")
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                (F.col("_rows") - F.col(f"_n{i}")).alias("missing"),
                F.col(f"_d{i}").alias("distinct_values"),
                (F.col(f"_lo{i}").cast("int") if text else null_int).alias("min_length"),
                (F.col(f"_mu{i}") if text else null_dbl).alias("mean_length"),
                (F.col(f"_hi{i}").cast("int") if text else null_int).alias("max_length"),
            )
        )
    return one.select(F.lit(table).alias("table_name"), "_rows", F.inline(F.array(*entries))).select(
        "table_name",
        "column_name",
        F.col("_rows").alias("rows"),
        F.col("missing").cast("long").alias("missing"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
        "min_length",
        "mean_length",
        "max_length",
    )


def profile_values(tables: dict[str, DataFrame], top_k: int = 10) -> DataFrame:
    """The ``top_k`` most frequent non-NULL values of each string and date
    column; ties are ordered by value, so the list is fixed."""
    frames = []
    for table, df in tables.items():
        cols = [
            f for f in df.schema.fields if isinstance(f.dataType, (StringType, DateType))
        ]
        if not cols:
            continue
        as_text = df.select(
            *[
                (F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd") if isinstance(f.dataType, DateType)
                 else F.col(f"`{f.name}`")).alias(f.name)
                for f in cols
            ]
        )
        long = as_text.unpivot([], [f.name for f in cols], "column_name", "value").where(
            F.col("value").isNotNull()
        )
        frames.append(long.select(F.lit(table).alias("table_name"), "column_name", "value"))
    counts = _union(frames).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("occurrences"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_k)
        .select("table_name", "column_name", F.col("rank").cast("int").alias("rank"), "value", "occurrences")
    )


def profile_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns, missing cells and duplicate rows.

    One grouping by every column gives distinct rows and, weighted by each
    group's size, the row and missing-cell totals in the same pass.
    """
    frames = []
    for table, df in tables.items():
        cols = [F.col(f"`{c}`") for c in df.columns]
        nulls = reduce(lambda a, b: a + b, [F.when(c.isNull(), 1).otherwise(0) for c in cols])
        g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
        t = g.agg(
            F.sum("_k").alias("rows"),
            F.count(F.lit(1)).alias("_distinct"),
            F.sum(nulls * F.col("_k")).alias("missing_cells"),
        )
        frames.append(
            t.select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.lit(len(df.columns)).cast("int").alias("columns"),
                F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"),
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("duplicate_rows"),
            ).withColumn("duplicate_share", F.try_divide(F.col("duplicate_rows").cast("double"), F.col("rows")))
        )
    return _union(frames)


def approx_profile_columns(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Rows and missing values exactly, distinct values estimated with
    HyperLogLog++; a column with no value or a single value is exact, from
    its non-NULL count and its smallest and largest value."""
    frames = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        entries = []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs += [
                F.count(c).alias(f"_n{i}"),
                F.approx_count_distinct(c, rsd).alias(f"_a{i}"),
                F.min(c).alias(f"_lo{i}"),
                F.max(c).alias(f"_hi{i}"),
            ]
            est = (
                F.when(F.col(f"_n{i}") == 0, F.lit(0))
                .when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.lit(1))
                .otherwise(F.greatest(F.col(f"_a{i}"), F.lit(2)))
            )
            entries.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    (F.col("_rows") - F.col(f"_n{i}")).cast("long").alias("missing"),
                    est.cast("long").alias("approx_distinct"),
                )
            )
        one = df.agg(*aggs)
        frames.append(
            one.select(F.lit(table).alias("table_name"), "_rows", F.inline(F.array(*entries))).select(
                "table_name", "column_name", F.col("_rows").alias("rows"), "missing", "approx_distinct"
            )
        )
    return _union(frames)


def profile_table(df: DataFrame, name: str = "table", top_k: int = 10) -> dict[str, DataFrame]:
    """All three profiles of one table: columns, frequent values, overview."""
    t = {name: df}
    return {
        "columns": profile_columns(t),
        "values": profile_values(t, top_k),
        "overview": profile_overview(t),
    }


def _sql_columns(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        text = kind == "string"
        lengths = (
            f"min(length({name}))::INTEGER, avg(length({name}))::DOUBLE, max(length({name}))::INTEGER"
            if text
            else "NULL::INTEGER, NULL::DOUBLE, NULL::INTEGER"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) - count({name}) AS missing, count(DISTINCT {name}) AS distinct_values, {lengths} "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


PRICE_COLUMNS = [
    ("ticker", "string"), ("open", "double"), ("close", "double"), ("adj_close", "double"),
    ("low", "double"), ("high", "double"), ("volume", "bigint"), ("date", "date"),
]
LISTING_COLUMNS = [
    ("ticker", "string"), ("exchange", "string"), ("name", "string"), ("sector", "string"), ("industry", "string"),
]

PROFILE_COLUMNS_SQL = _sql_columns("daily_prices", PRICE_COLUMNS) + "\nUNION ALL\n" + _sql_columns(
    "listings", LISTING_COLUMNS
)


def _sql_values(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        if kind not in ("string", "date"):
            continue
        v = f"strftime({name}, '%Y-%m-%d')" if kind == "date" else name
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, {v} AS value, count(*) AS occurrences "
            f"FROM {table} WHERE {name} IS NOT NULL GROUP BY {v}"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_VALUES_SQL = (
    "WITH c AS (\n"
    + _sql_values("daily_prices", PRICE_COLUMNS)
    + "\nUNION ALL\n"
    + _sql_values("listings", LISTING_COLUMNS)
    + "\n), r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name "
    "ORDER BY occurrences DESC, value) AS rank FROM c)\n"
    "SELECT table_name, column_name, rank::INTEGER AS rank, value, occurrences FROM r WHERE rank <= 10"
)


def _sql_overview(table: str, columns: list[str]) -> str:
    nulls = " + ".join(f"({c} IS NULL)::INTEGER" for c in columns)
    cols = ", ".join(columns)
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows, {len(columns)} AS columns, "
        f"coalesce(sum({nulls}), 0) AS missing_cells, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS duplicate_rows, "
        f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})))::DOUBLE / count(*) "
        f"AS duplicate_share FROM {table}"
    )


PROFILE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    [
        _sql_overview("daily_prices", [c for c, _ in PRICE_COLUMNS]),
        _sql_overview("listings", [c for c, _ in LISTING_COLUMNS]),
        _sql_overview("stock_lines", ["source_file", "line_no", "line"]),
        _sql_overview(
            "price_feed",
            ["feed_id", "ticker", "date", "open", "close", "adj_close", "low", "high", "volume", "received_at"],
        ),
    ]
)
