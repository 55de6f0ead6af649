"""Writers: delimited text, Parquet, single-file reports, SQL publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType

from stockpile.operators.ordering import in_order
from stockpile.operators.reports import report_order
from stockpile.storage import fresh_dir, join_files


def _field(name: str, kind: DataType, sep: str) -> Column:
    text = F.col(f"`{name}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needed = text.contains(sep)
    if not isinstance(kind, (NumericType, DateType)):
        needed = (text == "") | needed | text.rlike(r'^\s|\s$|["\r\n]')
    return F.coalesce(F.when(needed, quoted).otherwise(text), F.lit(""))


def write_delimited(
    df: DataFrame, path: str, sep: str = ";", header: bool = True, mode: str = "overwrite"
) -> None:
    """Delimited text that reads back unchanged.

    Fields holding the separator, a quote or a line break, and those with
    leading or trailing white space, are quoted, inner quotes doubled; NULL is
    an empty field and empty text is written as "". Lines are built here
    because Spark's own writer has no rule for white space at the edges. Each
    file starts with the header; an empty table gives a file with only that.
    """
    line = F.concat_ws(sep, *[_field(f.name, f.dataType, sep) for f in df.schema])
    if header:
        # The lower 33 bits of this id count the rows of a partition, which is one file.
        first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        line = F.concat(F.when(first, sep.join(df.columns) + "\n").otherwise(""), line)
    df.select(line.alias("line")).write.mode(mode).text(path)
    spark = df.sparkSession
    if header and spark.read.text(path).isEmpty():
        spark.createDataFrame([(sep.join(df.columns),)], "line string").coalesce(1).write.mode("append").text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_report(lines: DataFrame, path: str) -> None:
    """Write report lines as one ordered text file in the folder ``path``; a rerun replaces it.

    All tasks sort and write a part each; the parts are then appended to each other.
    """
    parts = fresh_dir(lines.sparkSession, "report-parts")
    in_order(lines, *report_order(lines)).select("line").write.text(parts)
    join_files(lines.sparkSession, parts, f"{path}/part-00000.txt")


def _drop_published(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table or view of another kind and is left as it is")
        spark.sql(f"DROP TABLE `{name}`")


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make written Parquet files a SQL table, in place of one published before under that name."""
    _drop_published(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")


def unpublish(spark: SparkSession, name: str) -> None:
    """Remove a table made by :func:`publish`; its files stay."""
    _drop_published(spark, name)
