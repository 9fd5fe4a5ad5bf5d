r"""WARC archives of web pages, with revisit records for repeated payloads.

A page becomes rows of a chunked record table (record, chunk number, chunk): one row as a rule, several
for an oversized payload, which the archive holds as segments (a first record and `continuation`
records). Records are written by Spark's text writer with the blank lines that end a record as the line
separator, so archives lie in any store that Spark writes to.

Archives are read in parallel at `\r\n\r\nWARC/1.1\r\n`. Payloads are also cut inside each `WARC/1.1\r\n`
of their own, so that this string only ever starts a record. Segments come back in order of their number
and run through an incremental digest one by one; no task puts an oversized payload together.

Of records with equal payloads of at least 100 bytes, the one with the smallest page_id is the response
and the others are revisits without a payload of their own. Rows that repeat the response's page_id with
its payload are responses too. A null html is an empty payload; a null page_id stays null.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch
from salesmart.llm.workers import map_batches

CHUNK_CHARACTERS = 1 << 20
LEAST_BYTES = 100
SALTS = 32
_VERSION = "WARC/1.1\r\n"
_BLANK = "\r\n\r\n"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _chunks(payload: Column, characters: int) -> Column:
    """The payload cut inside each version line and every `characters` characters."""
    pieces = F.transform(
        F.split(payload, r"(?<=WARC)(?=/1\.1\r\n)"),
        lambda piece: F.transform(
            F.sequence(F.lit(0), F.greatest(F.lit(0), F.length(piece) - 1), F.lit(characters)),
            lambda start: F.substring(piece, start + 1, F.lit(characters)),
        ),
    )
    plain = (F.length(payload) <= characters) & ~F.contains(payload, F.lit(_VERSION))
    return F.when(plain, F.array(payload)).otherwise(F.flatten(pieces))


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _page_key() -> Column:
    return F.coalesce(F.col("page_id").cast("string"), F.lit(""))


def _revisits(digests: DataFrame, scratch: Scratch) -> DataFrame:
    """(page, digest, refers_to) for the pages of `digests` (page_id, digest) that repeat another's payload.

    Payloads take no part. A digest that very many pages share is spread over SALTS tasks.
    """
    digests = scratch.keep(digests.distinct(), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1 and refers_to is not null")
    salted = first.select("digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    copies = digests.withColumn("salt", F.pmod(F.hash("page_id"), F.lit(SALTS))).join(salted, ["digest", "salt"])
    return copies.where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(_page_key().alias("page"), "digest", "refers_to")


def write_archives(pages: DataFrame, path: str, written_at: dt.datetime, chunk_characters: int = CHUNK_CHARACTERS) -> None:
    """Write one WARC record (or one set of segments) for each row of `pages` (page_id, url, html)."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", r"\s", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    revisits = _revisits(rows.where(F.col("size") >= LEAST_BYTES).select("page_id", "digest"), Scratch(pages.sparkSession, "web-archive"))
    # A null page_id has the digest alone to find its revisit by; the others are spread by page.
    rows = rows.withColumn("page", _page_key()).join(revisits, ["page", "digest"], "left").withColumn("record", F.expr("uuid()"))
    chunks = F.when(F.col("refers_to").isNotNull(), F.array(F.lit(""))).otherwise(_chunks(F.col("payload"), chunk_characters))
    table = rows.withColumn("chunks", chunks).withColumn("n_chunks", F.size("chunks")).select("*", F.posexplode("chunks").alias("number", "chunk"))
    later, segmented = F.col("number") > 0, F.col("n_chunks") > 1
    kind = F.when(later, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    header = F.concat(
        F.lit(_VERSION),
        _line("WARC-Type", kind),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(later, F.expr("uuid()")).otherwise(F.col("record")), F.lit(">"))),
        _line("WARC-Date", F.lit(written_at.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _line("WARC-Target-URI", F.when(~later, F.col("url"))),
        _line("WARC-Payload-Digest", F.when(~later, F.concat(F.lit("sha256:"), "digest"))),
        _line("WARC-Profile", F.when(kind == "revisit", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("WARC-Segment-Origin-ID", F.when(later, F.concat(F.lit("<urn:uuid:"), "record", F.lit(">")))),
        _line("WARC-Segment-Number", F.when(segmented, F.col("number") + 1)),
        _line("WARC-Segment-Total-Length", F.when(later & (F.col("number") + 1 == F.col("n_chunks")), F.col("size"))),
        _line("X-Page-ID", F.col("page_id")),
        _line("X-Refers-To-Page", F.col("refers_to")),
        _line("X-Payload-Length", F.col("size")),
        F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("chunk").cast("string"),
        F.lit(_BLANK),
    )
    table.select(F.concat(header, "chunk").alias("value")).write.option("lineSep", _BLANK).option("compression", "gzip").text(path)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The record table of the archives below `path`: header fields and the chunk in each record."""
    text = spark.read.option("lineSep", _BLANK + _VERSION).text(path)
    head = F.substring_index("value", _BLANK, 1)

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r]*)", 1), F.lit(""))

    named = text.withColumn("head", head).select(
        field("WARC-Type").alias("record_type"),
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record"),
        field("WARC-Segment-Number").cast("long").alias("number"),
        field("X-Page-ID").cast("long").alias("page_id"),
        field("X-Refers-To-Page").cast("long").alias("refers_to"),
        field("X-Payload-Length").cast("long").alias("stated_bytes"),
        F.substring(field("WARC-Payload-Digest"), 8, 64).alias("stated_digest"),
        field("Content-Length").cast("int").alias("length"),
        F.octet_length("head").alias("head_bytes"),
        F.col("value").cast("binary").alias("value"),
    )
    return named.withColumn("chunk", F.substring("value", F.col("head_bytes") + len(_BLANK) + 1, F.col("length"))).drop("value", "head_bytes", "length")


def _joined_segments(batches):
    """One row for each segmented record, from its chunks in order."""
    current, row, size, digest = None, None, 0, None

    def done():
        return pa.RecordBatch.from_pylist([{"page_id": row["page_id"], "payload_bytes": size, "payload_digest": digest.hexdigest(), "record_type": row["record_type"], "refers_to": row["refers_to"]}], _ROW)

    for batch in batches:
        for i in range(len(batch)):
            chunk = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            if chunk["record"] != current:
                if row is not None:
                    yield done()
                current, row, size, digest = chunk["record"], chunk, 0, hashlib.sha256()
            size += len(chunk["chunk"])
            digest.update(chunk["chunk"])
    if row is not None:
        yield done()


_ROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) for each page in the archives.

    Size and digest are those of the payload as read; a revisit has its response's, which it states.
    """
    records = _records(spark, path)
    revisit = F.col("record_type") == "revisit"
    single = records.where("number is null").select(
        "page_id",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.octet_length("chunk").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.sha2("chunk", 256)).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    segments = records.where("number is not null").select("record", "number", "page_id", "record_type", "refers_to", "chunk")
    return single.union(map_batches(segments.repartition("record").sortWithinPartitions("record", "number"), _joined_segments, _RECORD))
