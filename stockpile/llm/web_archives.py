"""Web archives: WARC files in which every payload is stored once.

A record is a response, which holds its payload, or a revisit, which names the
response that holds an equal one. To find out which is which, only headers are
shuffled: keys and payload digests. Payloads stay where they are, unless so many
are repeated that the list of repeated ones can't be sent to every task. Then
each record is written with fresh headers.

Archives are written by Spark's text writer, whose row separator serves as the
end of a record. All records of an archive begin with the version line and the
archive's own random id. Reading splits files at these two lines, so one archive
file can be read by many tasks, and a payload that holds a whole WARC record
stays in one piece.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm.texts import small_side, written
from stockpile.storage import fresh_dir

#: Smaller payloads are stored each time; a reference to another record would take as much room.
LEAST_BYTES = 100

LINE = "\r\n"
BLANK = LINE + LINE
ARCHIVE_ID = "WARC-Warcinfo-ID: "
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_records(pages: DataFrame) -> DataFrame:
    """Records for a table of pages with ``page_id``, ``url`` and ``html``; a NULL html is an empty payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(
        F.col("page_id").alias("key"), F.col("url").alias("uri"), payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"), F.lit(None).cast("string").alias("refers_to"),
    )


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL; line breaks in the value are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def _record_id(archive: str, key: Column) -> Column:
    """A record's id as a URI, the same for the same key in the same archive."""
    digits = F.md5(F.concat(F.lit(f"{archive} "), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"))
    return F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def repeated_payloads(records: DataFrame) -> DataFrame:
    """Digests that several records share, with the smallest key of those that hold the payload."""
    held = F.col("payload").isNotNull()
    heads = records.where(~held | (F.octet_length("payload") >= LEAST_BYTES)).groupBy("digest")
    heads = heads.agg(F.min(F.when(held, F.col("key"))).alias("first_key"), F.count("*").alias("records"))
    return heads.where("records > 1 AND first_key IS NOT NULL").drop("records")


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as WARC files under ``path``, each payload of at least 100 bytes once.

    Records have a ``key`` of any type with an order, ``uri``, ``payload``
    and its ``digest``. Of equal payloads, the one with the smallest key is the
    response; a NULL key comes last. A record without a payload is a revisit;
    if no record has its payload, it goes on naming ``refers_to``. Rows that
    repeat a key with the same payload are responses each. An empty table
    gives an archive without pages.
    """
    spark, archive = records.sparkSession, f"<urn:uuid:{uuid.uuid4()}>"
    firsts = small_side(written(repeated_payloads(records), "repeated-payloads"))
    small = F.octet_length("payload") < LEAST_BYTES
    repeats = F.col("first_key").isNotNull() & ~F.col("key").eqNullSafe(F.col("first_key"))
    revisit = F.col("payload").isNull() | (repeats & ~small)
    refers_to = F.when(F.col("first_key").isNull(), F.col("refers_to")).otherwise(_record_id(archive, F.col("first_key")))
    size = F.coalesce(F.octet_length("payload"), F.lit(0))
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
        F.when(~revisit, F.concat(F.lit("Content-Length: "), size, F.lit(LINE))).otherwise(""),
        F.lit(LINE),
    )
    block = F.octet_length("answer") + F.when(revisit, 0).otherwise(size)
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}{ARCHIVE_ID}{archive}{LINE}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(archive, F.col("key"))),
        _line("WARC-Date", now),
        _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Refers-To", F.when(revisit, refers_to)),
        _line("WARC-Profile", F.when(revisit, F.lit(SAME_PAYLOAD))),
        _line("Record-Key", F.col("key")),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", block),
        F.lit(LINE),
    )
    body = F.when(revisit, "").otherwise(F.col("payload").cast("string"))
    rows = records.join(firsts, "digest", "left").withColumn("answer", answer).select(F.concat(head, "answer", body))
    rows.write.option("lineSep", BLANK).text(path)
    about = f"software: stockpile{LINE}format: WARC File Format 1.1{LINE}"
    info = (
        f"WARC/1.1{LINE}{ARCHIVE_ID}{archive}{LINE}WARC-Type: warcinfo{LINE}WARC-Record-ID: {archive}{LINE}"
        f"Content-Type: application/warc-fields{LINE}Content-Length: {len(about)}{BLANK}{about}"
    )
    spark.createDataFrame([(info,)], "value string").coalesce(1).write.mode("append").option("lineSep", BLANK).text(path)


def _record_start(spark: SparkSession, path: str) -> str | None:
    """The lines that every record of an archive begins with: the version, and the archive's id if it stands next."""
    lines = spark.read.option("lineSep", LINE).text(path).where("_metadata.file_block_start = 0").take(2)
    if not lines:
        return None
    second = lines[1][0] if len(lines) > 1 else ""
    return lines[0][0] + LINE + (second + LINE if second.startswith(ARCHIVE_ID) else "")


def _field(name: str) -> Column:
    """The value of a header field; NULL if it is missing or empty."""
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}: ?([^\r\n]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of an archive, in the columns that :func:`write_archive` takes and some more.

    ``payload`` is NULL for revisits, and ``digest`` is what the header says.
    ``whole`` tells whether the record is as long as its header says. Archives
    of other origin can be read too; there, ``key`` is the record's id, and a
    record whose payload holds the first line of another one is cut there.
    """
    start = _record_start(spark, path)
    rows = spark.read.option("lineSep", start or LINE).text(path).where("value != ''")
    head = F.substring_index("value", BLANK, 1)
    after = lambda text, start: F.substring(F.col(text), F.octet_length(start) + F.lit(len(BLANK) + 1), F.lit(2**31 - 1))
    kind = _field("WARC-Type")
    length = _field("Content-Length").cast("int")
    digest = F.lower(F.regexp_replace(_field("WARC-Payload-Digest"), "^[^:]*:", ""))
    return (
        rows.select(head.alias("head"), F.col("value").cast("binary").alias("value"))
        .select("head", after("value", F.col("head")).alias("rest"))
        .where(kind.isin("response", "revisit"))
        .select("head", F.substring(F.col("rest"), F.lit(1), length).alias("block"), F.octet_length("rest").alias("n"))
        .withColumn("answer", F.substring_index(F.col("block").cast("string"), BLANK, 1))
        .select(
            _field("Record-Key" if start and ARCHIVE_ID in start else "WARC-Record-ID").alias("key"),
            _field("WARC-Target-URI").alias("uri"),
            F.when(kind == "response", after("block", F.col("answer"))).alias("payload"),
            digest.alias("digest"),
            _field("WARC-Refers-To").alias("refers_to"),
            _field("WARC-Record-ID").alias("record_id"),
            kind.alias("record_type"),
            (F.col("n") == length + len(BLANK)).alias("whole"),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per record of an archive with its payload's size and digest, which revisits take from their original.

    ``original_key`` is the key of the response that a revisit stands for. A
    revisit whose original is missing keeps the digest of its header and has no
    size. Only headers are joined; payloads are measured where they are read.
    """
    measured = records.withColumns(
        {
            "payload_bytes": F.octet_length("payload").cast("bigint"),
            "digest": F.when(F.col("payload").isNull(), F.col("digest")).otherwise(F.sha2("payload", 256)),
        }
    )
    heads = written(measured.select("key", "record_id", "record_type", "digest", "refers_to", "payload_bytes"), "record-heads")
    named = heads.where("record_type = 'revisit'").select("digest", F.col("refers_to").alias("record_id")).distinct()
    originals = heads.where("record_type = 'response'").join(named, ["digest", "record_id"])
    originals = originals.groupBy("digest", F.col("record_id").alias("refers_to")).agg(
        F.min("key").alias("original_key"), F.min("payload_bytes").alias("original_bytes")
    )
    joined = heads.join(small_side(written(originals, "original-responses")), ["digest", "refers_to"], "left")
    return joined.select(
        "key", "record_type", "digest", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "original_key"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's ``pages`` written to an archive, and what the archive says about each."""
    path = fresh_dir(spark, "archive")
    write_archive(page_records(spark.read.parquet(f"{folder}/pages.parquet")), path)
    return resolve_revisits(read_archive(spark, path)).select(
        F.col("key").cast("bigint").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("original_key").cast("bigint").alias("refers_to"),
    )
