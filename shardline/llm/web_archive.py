r"""Web pages written as WARC records and read back, as a table of chunks.

A payload is cut into chunks, and each chunk is a row of record id and chunk number. One chunk makes a plain
record; more make a segmented one, each chunk a record of its own, as the format provides for. So no task ever
needs to hold a record of any size: digests of segmented payloads are carried from chunk to chunk.

Archives are written and read by Spark's text source, with the format's version line as separator between
records. Where a payload itself holds that line, it is cut inside the line, so the separator stays unique.

Of pages with equal payloads, the one with the smallest page_id is stored, and the others revisit it. A null
payload is an empty one. Repeated rows of a page give equal records. Pages with a null page_id are left
out, as nothing could refer to them.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.session import cut_lineage, scratch_path
from shardline.sources.tables import read_table

CHUNK_BYTES = 1 << 16
VERSION = "WARC/1.1\r\n"

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32: four letters for every five hex digits."""

    def letters(digits: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(1), F.lit(36), F.lit(5)), lambda at: F.conv(F.substring(digits, at, F.lit(5)), 16, 10).cast("int"))
        return F.array_join(F.transform(groups, lambda group: F.concat(*[
            F.substring(F.lit(_BASE32), F.shiftright(group, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)])), "")

    return F.transform(F.array(F.sha1(data)), letters)[0]  # a lambda's argument is computed once


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _chunks(html: Column) -> Column:
    """The payload's bytes in pieces of up to CHUNK_BYTES, none of which holds the version line."""
    pieces = F.when(F.contains(html, F.lit(VERSION)), F.split(html, r"(?<=WARC/1)(?=\.1\r\n)", -1)).otherwise(F.array(html))

    def cut(piece: Column) -> Column:
        data = piece.cast("binary")
        starts = F.sequence(F.lit(0), F.greatest(F.octet_length(piece) - 1, F.lit(0)), F.lit(CHUNK_BYTES))
        return F.transform(starts, lambda at: F.substring(data, at + 1, F.lit(CHUNK_BYTES)))

    return F.flatten(F.transform(pieces, cut))


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id and refers_to of pages whose payload, of at least `least_bytes`, an earlier page has."""
    html = F.coalesce("html", F.lit(""))
    payloads = cut_lineage(pages.where(F.octet_length(html) >= least_bytes).select("page_id", F.sha1(html.cast("binary")).alias("digest")))
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    return payloads.join(firsts, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write each row of `pages` (page_id, url, html) to archives in a new folder."""
    spark, pages = pages.sparkSession, pages.where("page_id is not null")
    listed = scratch_path(spark, "revisits")
    find_revisits(pages, least_bytes).write.parquet(listed)
    html = F.when(F.col("refers_to").isNull(), F.coalesce("html", F.lit(""))).otherwise("")
    rows = pages.select("page_id", "url", "html").join(spark.read.parquet(listed), "page_id", "left") \
        .withColumn("digest", base32_sha1(F.coalesce("html", F.lit("")).cast("binary"))) \
        .withColumn("chunks", _chunks(html)) \
        .select("page_id", "url", "refers_to", "digest", F.size("chunks").alias("n_chunks"),
                F.aggregate("chunks", F.lit(len(_HTTP)).cast("long"), lambda total, chunk: total + F.octet_length(chunk)).alias("total"), F.posexplode("chunks").alias("chunk", "data"))
    first, many = F.col("chunk") == 0, F.col("n_chunks") > 1
    own = _record_id(F.col("page_id"))

    def line(name: str, value: Column, when: Column) -> Column:
        return F.when(when & value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    revisit = F.col("refers_to").isNotNull()
    header = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response"), F.lit(True)),
        line("WARC-Record-ID", F.when(first, own).otherwise(F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(":"), (F.col("chunk") + 1).cast("string"), F.lit(">"))), F.lit(True)),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(True)),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"), F.lit(True)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), first),
        line("WARC-Profile", F.lit(_PROFILE), revisit),
        line("WARC-Refers-To", _record_id(F.col("refers_to")), revisit),
        line("WARC-Segment-Number", (F.col("chunk") + 1).cast("string"), many),
        line("WARC-Segment-Origin-ID", own, ~first),
        line("WARC-Segment-Total-Length", F.col("total").cast("string"), many & (F.col("chunk") + 1 == F.col("n_chunks"))),
        line("Content-Type", F.lit("application/http; msgtype=response"), first),
        line("Content-Length", (F.octet_length("data") + F.when(first, len(_HTTP)).otherwise(0)).cast("string"), F.lit(True)),
        F.lit("\r\n"), F.when(first, _HTTP).otherwise(""))
    # The writer ends each row with a line feed, the last byte of the record.
    rows.select(F.concat(header.cast("binary"), F.col("data"), F.lit("\r\n\r").cast("binary")).cast("string").alias("value")).write.text(path)


def _field(name: str) -> Column:
    found = F.regexp_extract("header", rf"(?:^|\r\n){name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives' chunk table: record_id, chunk (from 1), record_type, refers_to, digest, and data, a part of the payload."""
    raw = spark.read.text(path, lineSep=VERSION).where("value <> ''").withColumn("header", F.substring_index("value", "\r\n\r\n", 1))
    block = F.substring(F.col("value").cast("binary"), F.octet_length("header") + 5, _field("Content-Length").cast("int"))
    continued = _field("WARC-Segment-Origin-ID")
    rows = raw.select(
        F.coalesce(continued, _field("WARC-Record-ID")).alias("record_id"), F.coalesce(_field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk"),
        _field("WARC-Segment-Number").isNotNull().alias("segmented"), _field("WARC-Type").alias("record_type"), _field("WARC-Refers-To").alias("refers_to"),
        F.substring_index(_field("WARC-Payload-Digest"), ":", -1).alias("digest"), block.alias("block"), continued.isNull().alias("first"))
    http_bytes = F.octet_length(F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1)) + 4
    return rows.withColumn("data", F.when(F.col("first"), F.substring(F.col("block"), http_bytes + 1, F.octet_length("block"))).otherwise(F.col("block"))).drop("block", "first")


def _carry_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of each record from its chunks in order, holding one chunk at a time."""
    record, last, size, state = None, 0, 0, hashlib.sha1()

    def row() -> pa.RecordBatch:
        return pa.record_batch({"record_id": [record], "payload_bytes": pa.array([size], pa.int64()), "payload_digest": [base64.b32encode(state.digest()).decode()]})

    for batch in batches:
        for key, chunk, data in zip(*(batch.column(name) for name in ("record_id", "chunk", "data")), strict=True):
            if key.as_py() != record:
                if record is not None:
                    yield row()
                record, last, size, state = key.as_py(), 0, 0, hashlib.sha1()
            if chunk.as_py() > last:
                last = chunk.as_py()
                piece = data.as_buffer()
                size += piece.size
                state.update(piece)
    if record is not None:
        yield row()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, payload_bytes and payload_digest as read, record_type and refers_to.

    A revisit has the length of the payload it refers to, and the digest that its own header states.
    """
    chunks = read_chunks(spark, path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)", 1).cast("long")
    whole = chunks.where("record_type = 'response' and not segmented").select("record_id", F.octet_length("data").cast("long").alias("payload_bytes"), base32_sha1(F.col("data")).alias("payload_digest"))
    parts = chunks.where("segmented").select("record_id", "chunk", "data").repartition("record_id").sortWithinPartitions("record_id", "chunk") \
        .mapInArrow(_carry_digests, "record_id string, payload_bytes long, payload_digest string")
    responses = whole.union(parts)
    revisits = chunks.where("record_type = 'revisit'").select("record_id", "refers_to", "digest")
    resolved = revisits.join(responses.select(F.col("record_id").alias("refers_to"), "payload_bytes").distinct(), "refers_to", "left")
    return responses.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")).union(
        resolved.select(page("record_id"), "payload_bytes", F.col("digest"), F.lit("revisit"), page("refers_to")))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all crawled pages to archives in the shared folder, and list what the archives hold."""
    path = scratch_path(spark, "archive")
    write_archive(read_table(spark, base_dir, "pages"), path)
    return read_archive(spark, path)
