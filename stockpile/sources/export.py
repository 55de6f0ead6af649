"""The raw semicolon-separated export: parsing, validation and quarantine.

A line is stripped of surrounding spaces, tabs and carriage returns, then
split on ';' with double-quoted fields allowed to hold ';' and doubled
quotes. Every check is an expression over the line itself, so a malformed
line is rejected whichever columns a later query reads or counts. Valid and
malformed lines come from the same parse: :func:`split_export` writes both
in one pass, partitioned by outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.functions import missing_word_to_null
from stockpile.schemas import STOCK_COLUMNS
from stockpile.sources.records import read_records

# The export's header line, matched in any case.
EXPORT_HEADER = "ticker;open;close;low;high;volume;date;exchange;name;sector;industry"

# One field, preceded by ';': a whole quoted field, or anything up to the next ';'.
# The possessive groups keep Java's matcher from recursing once per character.
_FIELD = r';("[^"]*+(?:""[^"]*+)*+"(?=;|\z)|[^;]*)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'
_SURROUNDING_SPACE = " \t\r\n"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WHOLE = r"^[+-]?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

PRICE_FIELDS = ["open", "close", "low", "high"]


def _unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    quoted = f.startswith('"') & f.rlike(_QUOTED)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)


def _number_ok(f: Column, pattern: str) -> Column:
    return (f == "") | f.rlike(pattern)


def parse_export(lines: DataFrame, missing_text: bool = False) -> DataFrame:
    """Parse ``(source_file, line_no, line)`` rows into typed stock columns.

    Adds ``status`` ('header', 'valid' or 'malformed') and ``reason``, the
    first failed check: 'empty', 'field_count', 'no_ticker', 'bad_date',
    'bad_number'. With ``missing_text``, an exchange or name without any text
    is NULL, and only "" is empty text. The work is a chain of projections, each naming its
    results, so every check is evaluated once per line.
    """
    keep = ["source_file", "line_no", "line"]
    stripped = F.trim(F.col("line"), F.lit(_SURROUNDING_SPACE))
    step = lines.select(*keep, stripped.alias("_s"))
    step = step.select(
        *keep, "_s", F.regexp_extract_all(F.concat(F.lit(";"), F.col("_s")), F.lit(_FIELD), 1).alias("_f")
    )
    # One expression for all fields: with one for each, the generated code gets too long to be compiled.
    unquoted = F.when(F.col("_s").contains('"'), F.transform("_f", _unquote)).otherwise(F.col("_f"))
    step = step.select(*keep, "_s", F.size("_f").alias("_n"), "_f", unquoted.alias("_u"))
    texts = ("exchange", "name") if missing_text else ()
    field = lambda i, n: F.when(F.get("_f", F.lit(i)) != "", F.get("_u", F.lit(i))) if n in texts else F.get("_u", F.lit(i))
    step = step.select(*keep, "_s", "_n", *[field(i, n).alias(f"_{n}") for i, n in enumerate(STOCK_COLUMNS)])
    fields = [f"_{n}" for n in STOCK_COLUMNS]

    parsed_date = F.try_to_date(F.col("_date"), "yyyy-MM-dd")
    step = step.select(*keep, "_s", "_n", *fields, parsed_date.alias("_d"))
    date_ok = F.col("_d").isNotNull() & F.col("_date").rlike(_ISO_DATE)
    numbers_ok = _number_ok(F.col("_volume"), _WHOLE) & (
        (F.col("_volume") == "") | F.col("_volume").try_cast("long").isNotNull()
    )
    for p in PRICE_FIELDS:
        numbers_ok = numbers_ok & _number_ok(F.col(f"_{p}"), _DECIMAL)
    reason = (
        F.when(F.col("_s") == "", F.lit("empty"))
        .when(F.col("_n") != len(STOCK_COLUMNS), F.lit("field_count"))
        .when(F.col("_ticker") == "", F.lit("no_ticker"))
        .when(~F.coalesce(date_ok, F.lit(False)), F.lit("bad_date"))
        .when(~F.coalesce(numbers_ok, F.lit(False)), F.lit("bad_number"))
    )
    header = F.lower(F.col("_s")) == EXPORT_HEADER
    step = step.select(*keep, *fields, "_d", header.alias("_h"), reason.alias("_r"))
    # A one-element generator keeps later filters on the outcome above the
    # parse; pushed below it, they would inline every check into one predicate.
    step = step.select(F.inline(F.array(F.struct(*step.columns))))
    status = (
        F.when(F.col("_h"), F.lit("header"))
        .when(F.col("_r").isNull(), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )
    step = step.select(*keep, *fields, "_d", "_r", status.alias("status"))

    def num(name: str, kind: str) -> Column:
        f = F.col(f"_{name}")
        return F.when(f == "", F.lit(None).cast(kind)).otherwise(f.try_cast(kind))

    valid = F.col("status") == "valid"
    typed = [
        F.when(valid, F.col("_ticker")).alias("ticker"),
        *[F.when(valid, num(p, "double")).alias(p) for p in PRICE_FIELDS],
        F.when(valid, num("volume", "long")).alias("volume"),
        F.when(valid, F.col("_d")).alias("date"),
        F.when(valid, F.col("_exchange")).alias("exchange"),
        F.when(valid, F.col("_name")).alias("name"),
        F.when(valid, missing_word_to_null(F.col("_sector"))).alias("sector"),
        F.when(valid, missing_word_to_null(F.col("_industry"))).alias("industry"),
    ]
    return step.select(
        *keep,
        *typed,
        "status",
        F.when(F.col("status") == "malformed", F.col("_r")).alias("reason"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "valid").select("source_file", "line_no", *STOCK_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "malformed").select("source_file", "line_no", "line", "reason")


def load_stock_lines(lines: DataFrame) -> DataFrame:
    """Typed stock rows of every valid line, with their file and line number."""
    return valid_rows(parse_export(lines))


def stock_lines_quarantine(lines: DataFrame) -> DataFrame:
    """Every malformed non-header line with the first reason it fails."""
    return quarantined(parse_export(lines))


def split_export(lines: DataFrame, out_dir: str, missing_text: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse once and write valid rows and quarantined lines in a single pass,
    partitioned by outcome under ``out_dir``; returns (rows, quarantine)."""
    parsed = parse_export(lines, missing_text).where(F.col("status") != "header")
    parsed.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    spark = lines.sparkSession
    back = spark.read.parquet(out_dir)
    return valid_rows(back), quarantined(back)


def read_stock_data(spark: SparkSession, path: str) -> DataFrame:
    """The typed eleven-column stock data from text that
    :func:`stockpile.sources.sinks.write_delimited` wrote, line breaks in names
    included; malformed records are left out (see :func:`split_export`)."""
    return valid_rows(parse_export(read_records(spark, path), missing_text=True)).select(*STOCK_COLUMNS)
