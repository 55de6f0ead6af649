"""Paths on the cluster's shared file system.

Scratch space is taken from the session's ``spark.checkpoint.dir``, the
shared folder the cluster names for reliable checkpoints, so that written
intermediate tables survive the loss of an executor. Each run takes a fresh
sub-folder and never removes a path it did not create.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    If none is set, a session that runs in one process takes a temporary
    folder; on a cluster the machines wouldn't share it, so this raises.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; a cluster needs a folder that all its machines share")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty if it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it atomically through a rename."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    _replace(spark, tmp, p)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def join_files(spark: SparkSession, folder: str, path: str) -> None:
    """Append the part files of ``folder``, in order of their names, to one new file, and put it at ``path``.

    The bytes are copied from stream to stream; nothing is held in memory. A
    file already at ``path`` is replaced once the new one is complete.
    """
    fs, target = _fs(spark, path)
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    unfinished = hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    out = fs.create(unfinished, True)
    for name in sorted(n for n in list_names(spark, folder) if n.startswith("part-")):
        part = _fs(spark, f"{folder}/{name}")
        stream = part[0].open(part[1])
        hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
        stream.close()
    out.close()
    _replace(spark, unfinished, target)


def _replace(spark: SparkSession, source, target) -> None:
    """Rename a file, over another one if there is any."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    rename = getattr(hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    fs = source.getFileSystem(conf)
    hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(source), fs.makeQualified(target), how)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (never a caller's path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class VersionedOutputs:
    """A set of result tables published together under one version number.

    Version ``n`` of table ``t`` lives in ``<base>/<t>/v=<n>``; the file
    ``<base>/_current`` names the last complete version. Writing a version
    overwrites any half-written folder of the same number, and the pointer
    moves only after every table of the version is written, so readers see
    all of a version or none of it, and a rerun after a stop repeats the
    same writes.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def current(self) -> int | None:
        text = read_text_file(self.spark, f"{self.base}/_current")
        return int(text.strip()) if text else None

    def path(self, table: str, version: int) -> str:
        return f"{self.base}/{table}/v={version:010d}"

    def read(self, table: str, version: int | None = None):
        v = self.current() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.base}")
        return self.spark.read.parquet(self.path(table, v))

    def write(self, table: str, version: int, df) -> None:
        """Write one table of a version that is not yet published."""
        df.write.mode("overwrite").parquet(self.path(table, version))

    def commit(self, version: int) -> None:
        """Make ``version`` the current one, once all its tables are written."""
        write_text_file(self.spark, f"{self.base}/_current", str(version))

    def publish(self, version: int, tables: dict) -> None:
        for name, df in tables.items():
            self.write(name, version, df)
        self.commit(version)


class ChangeLog:
    """Tables kept current by batches that each write only the rows they change.

    Batch ``n`` of table ``t`` lives in ``<base>/<t>/batch=<n>``, and
    ``<base>/_current`` names the last complete batch. A table is, per key,
    the row of the newest batch up to the current one. Writing costs the
    size of the batch, not of the table; rewriting a batch replaces its
    folder, so a batch replayed after a stop repeats the same writes, and a
    batch that never committed is not read. Every batch folder holds at
    least one file with the schema, even when the batch changed no rows.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def current(self) -> int | None:
        text = read_text_file(self.spark, f"{self.base}/_current")
        return int(text.strip()) if text else None

    def write(self, table: str, batch: int, df) -> None:
        """Write the rows batch ``batch`` changes in ``table``."""
        df.write.mode("overwrite").parquet(f"{self.base}/{table}/batch={batch}")

    def rows_of(self, table: str, batch: int):
        """The rows batch ``batch`` wrote to ``table``, as written."""
        return self.spark.read.parquet(f"{self.base}/{table}/batch={batch}")

    def commit(self, batch: int) -> None:
        """Make ``batch`` the newest readable one, once all its tables are written."""
        write_text_file(self.spark, f"{self.base}/_current", str(batch))

    def all_rows(self, table: str, batch: int | None = None):
        """What all batches up to ``batch`` (default: the current one) wrote, with the number of each row's batch."""
        last = self.current() if batch is None else batch
        if last is None:
            raise FileNotFoundError(f"no committed batch under {self.base}")
        root = f"{self.base}/{table}"
        return self.spark.read.option("basePath", root).parquet(root).where(F.col("batch") <= last)

    def read(self, table: str, keys: list[str], where=None, batch: int | None = None):
        """The table as of ``batch`` (default: the current one): for each key,
        its row from the newest batch. ``where`` filters rows before that
        choice and reaches the Parquet scan."""
        rows = self.all_rows(table, batch)
        if where is not None:
            rows = rows.where(where)
        values = [c for c in rows.columns if c not in keys and c != "batch"]
        newest = F.max(F.struct(F.col("batch").alias("_batch"), *[F.col(c) for c in values])).alias("_row")
        return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
