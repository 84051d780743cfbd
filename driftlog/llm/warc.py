r"""WARC archives written and read by Spark, with payloads as tables of chunks.

A page becomes one record.  Its payload is stored in HTTP chunks of ``chunk_bytes``, one row of
the chunk table each, so neither side ever builds a whole record.  Every piece of a record ends in
a line break, which lets Spark's text writer lay records out byte for byte on any file system,
with its usual commit when tasks are repeated.  Archives are gzip files: one task reads an archive
from start to end.

Of pages with equal payloads (from ``revisit_bytes`` on) the one with the smallest page_id holds
the payload; the others are revisit records that refer to it.  Null html is an empty payload, a null
url leaves out the target address, and white space in an url is percent-encoded.  Repeated rows of
one page_id each become a record.
"""

from __future__ import annotations

import base64
import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlog.session import fresh_path, table

CHUNKS = ("page_id long, record_type string, refers_to long, chunk_no long, payload_bytes long, payload_digest string, "
          "last boolean, data binary")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32: each five bytes are eight digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, *, revisit_bytes: int = 0, chunk_bytes: int = 65536,
                   date: str = "2024-03-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzip archives in the new folder ``path``."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", sha1_base32(payload).alias("digest"), F.octet_length(payload).alias("size"))
    firsts = digests.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = (digests.where(F.col("size") >= revisit_bytes).join(firsts, "digest").where("page_id > refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    rows = (pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", sha1_base32(F.col("payload")))
            .join(revisits, ["page_id", "digest"], "left").withColumn("size", F.octet_length("payload"))
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))))
    chunks = F.when(F.col("refers_to").isNull(), F.ceil(F.col("size") / chunk_bytes)).otherwise(0)
    last = F.col("size") - (chunks - 1) * chunk_bytes
    body = F.when(chunks > 0, (chunks - 1) * (chunk_bytes + 4 + len(f"{chunk_bytes:X}")) + last + 4 + F.length(F.hex(last))
                  ).otherwise(0) + 5
    response = F.col("refers_to").isNull()
    http = F.when(response, F.lit(f"{_HTTP}Transfer-Encoding: chunked\r\n\r\n")).otherwise(
        F.concat(F.lit(f"{_HTTP}Content-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n")))
    head = F.concat(F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(response, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.when(~response, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.length(http) + F.when(response, body).otherwise(0)).cast("string")),
        F.lit(""), http), F.lit(""))
    part = F.col("payload").substr(F.col("k") * chunk_bytes - chunk_bytes + 1, F.lit(chunk_bytes))
    end = F.when(response, F.lit("0\r\n\r\n\r\n\r")).otherwise(F.lit("\r\n\r"))
    piece = (F.when(F.col("k") == 0, F.expr("left(head, length(head) - 1)").cast("binary"))
             .when(F.col("k") > F.col("chunks"), end.cast("binary"))
             .otherwise(F.concat(F.concat(F.hex(F.octet_length(part)), F.lit("\r\n")).cast("binary"), part,
                                 F.lit("\r").cast("binary"))))
    (rows.select("payload", head.alias("head"), chunks.cast("int").alias("chunks"), response.alias("response"), "refers_to")
     .select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") + 1)).alias("k"))
     .select(piece.cast("string").alias("value")).write.option("compression", "gzip").text(path))


class _Records:
    """Reads archive lines in order and returns a row for each chunk, with the size and digest of the payload so far."""

    def __init__(self, with_data: bool):
        self.with_data, self.state, self.rows = with_data, "between", []

    def _row(self, last: bool, data: bytes | None) -> None:
        digest = self.digest or base64.b32encode(self.sha.digest()).decode()
        self.rows.append((self.page_id, self.kind, self.refers_to, self.chunk_no, self.size, digest, last, data))
        self.chunk_no += 1

    def line(self, line: bytes) -> None:
        """Take the next line, without its line feed."""
        if self.state == "data":
            take = min(self.left, len(line) + 1)
            part = line + b"\n" if take > len(line) else line[:take]
            self.sha.update(part)
            self.size += take
            self.left -= take
            if self.with_data:
                self.parts.append(part)
            if not self.left:
                # A chunk that ends in a line feed is followed by an empty line, any other by the rest of this one.
                self.state = "chunk end" if take > len(line) else "chunk"
                self._row(False, b"".join(self.parts) if self.with_data else None)
        elif self.state == "chunk end":
            self.state = "chunk"
        elif self.state == "chunk":
            self.left, self.parts = int(line, 16), []
            self.state = "data" if self.left else "between"
            if not self.left:
                self._row(True, None)
        elif self.state == "between":
            if line.startswith(b"WARC/"):
                self.state, self.fields = "head", {}
        elif line != b"\r":
            name, _, value = line.partition(b":")
            self.fields[name.lower()] = value.strip().decode("utf-8", "replace")
        elif self.state == "head":
            self.state = "http"
        else:
            number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", self.fields.get(name, ""))) else None
            self.page_id, self.refers_to = number(b"warc-record-id"), number(b"warc-refers-to")
            self.kind, self.chunk_no, self.size = self.fields[b"warc-type"], 0, 0
            self.digest, self.sha = None, hashlib.sha1()
            self.state = "chunk"
            if self.kind == "revisit":
                self.size = int(self.fields[b"content-length"])
                self.digest = self.fields[b"warc-payload-digest"].removeprefix("sha1:")
                self._row(True, None)
                self.state = "between"


def read_chunks(spark: SparkSession, path: str, *, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives in ``path``: page_id and chunk_no name a row; payload_bytes and payload_digest
    cover the payload up to that row, and all of it in the row where ``last`` is true."""
    def parse(batches):
        records = _Records(with_data)
        for batch in batches:
            for line in batch.column(0).to_pylist():
                records.line(line)
                if len(records.rows) >= 256:
                    yield _batch(records.rows)
                    records.rows = []
        yield _batch(records.rows)

    return (spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
            .mapInArrow(parse, CHUNKS))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                      [c.split()[0] for c in CHUNKS.split(", ")])


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages``, read the archives back, and return what each record holds."""
    path = fresh_path(spark, "llm", "warc")
    write_archives(table(spark, folder, "pages"), path)
    return (read_chunks(spark, path, with_data=False).where("last")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
