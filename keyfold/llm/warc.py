"""WARC archives written and read as a table of chunks, so that no task ever holds a whole large record.

A payload larger than a chunk is stored as WARC segments: the record, then ``continuation`` records.
Each segment is a row on its way into the archive and again on its way out, with the record's id, the
chunk's number, and the length and SHA-1 of the payload up to its end.

Spark's text writer and reader move the bytes, with the line break of WARC headers as separator.  So
archives can lie in any store that Spark reaches.  They are gzip files, which one task reads in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.sources.store import Store

CHUNK_BYTES = 1 << 20
BREAK = "\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"

CHUNKS = """
record_id string, chunk int, record_type string, uri string, refers_to string, stated_digest string,
stated_bytes long, data binary, bytes_so_far long, digest_so_far string, last boolean
"""


def base32_of_hex(digest: Column) -> Column:
    """Base 32 of a hexadecimal SHA-1: forty bits at a time through Spark's number conversion."""
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK))).otherwise("")


def write_archive(
    pages: DataFrame, store: Store, key: str, uri: str, payload: str, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> str:
    """Write one record per row of ``pages`` to a folder of the store, and return its path.

    Of records with equal payloads of at least ``least_bytes``, the one with the largest ``key`` is a
    response (of equal keys, the one read last) and the others revisit it.  A null payload is empty.
    A null key is smaller than any other; it is left out of the record's id.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary"))
    numbered = pages.select(
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace(F.col(uri), r"[\r\n]", "").alias("uri"),
        body.alias("body"),
        F.sha1(body).alias("sha1"),
        F.octet_length(body).alias("bytes"),
    )
    # Written once: row numbers must be the same where copies are found and where records are made.
    rows = store.materialize("numbered", numbered)
    # Only keys and digests are grouped; a payload that many pages share is one row per task by then.
    kept = rows.groupBy("sha1").agg(F.max(F.struct("key", "row")).alias("kept"))

    def name(row: Column, key: Column) -> Column:
        return F.concat(F.lit("<urn:record:"), row.cast("string"), F.lit(":"), F.coalesce(F.url_encode(key.cast("string")), F.lit("")), F.lit(">"))

    revisit = (F.col("bytes") >= least_bytes) & (F.col("kept.row") != F.col("row"))
    records = rows.join(kept, "sha1").select(
        name(F.col("row"), F.col("key")).alias("id"),
        F.when(revisit, name(F.col("kept.row"), F.col("kept.key"))).alias("refers_to"),
        F.when(revisit, 0).otherwise(F.greatest(F.lit(0), F.floor((F.col("bytes") - 1) / chunk_bytes))).alias("last"),
        "uri", "body", "sha1", "bytes",
    )
    chunk = F.when(F.col("refers_to").isNotNull(), F.lit("").cast("binary")).otherwise(
        F.substring("body", (F.col("at") * chunk_bytes + 1).cast("int"), chunk_bytes)
    )
    first, segmented = F.col("at") == 0, F.col("last") > 0
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    http = F.when(kind == "response", HTTP_HEAD)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.concat(
        F.lit(f"WARC/1.1{BREAK}WARC-Date: {date}{BREAK}"),
        _line("WARC-Type", kind),
        _line("WARC-Record-ID", F.when(first, F.col("id")).otherwise(F.concat(F.expr("substring(id, 1, length(id) - 1)"), F.lit("#"), F.col("at").cast("string"), F.lit(">")))),
        _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-Refers-To", F.col("refers_to")),
        _line("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), base32_of_hex(F.col("sha1"))))),
        _line("X-Payload-Length", F.when(first, F.col("bytes"))),
        _line("WARC-Segment-Number", F.when(segmented, F.col("at") + 1)),
        _line("WARC-Segment-Origin-ID", F.when(~first, F.col("id"))),
        _line("WARC-Segment-Total-Length", F.when(~first & (F.col("at") == F.col("last")), F.col("bytes") + len(HTTP_HEAD + BREAK))),
        _line("Content-Type", F.when(http.isNotNull(), "application/http;msgtype=response")),
        _line("Content-Length", F.octet_length("chunk") + F.when(http.isNotNull(), len(HTTP_HEAD + BREAK)).otherwise(0)),
    )
    lines = F.filter(F.array(head, http, F.col("chunk").cast("string"), F.lit("")), lambda x: x.isNotNull())
    (
        records.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))))
        .withColumn("chunk", chunk)
        .select(F.explode(lines).alias("value"))
        .write.option("lineSep", BREAK)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", 0)
        .text(path := store.path("warc"))
    )
    return path


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


class ChunkReader:
    """Takes an archive's lines in order and gives a row for each chunk; it keeps one chunk at most."""

    def __init__(self):
        self.head: list[bytes] = []
        self.left: int | None = None  # bytes of the block still to come; None: in the header

    def feed(self, line: bytes) -> tuple | None:
        if self.left is None:
            if line:
                self.head.append(line)
            elif self.head:
                self._begin()
            return None
        whole = len(line) >= self.left
        self.left -= len(line) + (0 if whole else len(BREAK))
        if self.in_http:
            self.in_http = line != b""
        else:
            self.data.append(line if whole else line + BREAK.encode())
        return self._end() if whole else None

    def _begin(self) -> None:
        fields = dict(x.decode("utf-8", "replace").split(": ", 1) for x in self.head[1:])
        self.left = int(fields["Content-Length"])
        self.type = fields["WARC-Type"]
        self.in_http = self.type == "response"
        self.data: list[bytes] = []
        self.segment = int(fields.get("WARC-Segment-Number", 0))
        if self.type != "continuation":
            self.digest, self.bytes, self.chunk, self.record = hashlib.sha1(), 0, -1, fields
        self.last = not self.segment or "WARC-Segment-Total-Length" in fields

    def _end(self) -> tuple:
        data = b"".join(self.data)
        self.digest.update(data)
        self.bytes += len(data)
        self.chunk += 1
        self.head, self.left = [], None
        r = self.record
        return (
            r["WARC-Record-ID"], self.chunk, r["WARC-Type"], r.get("WARC-Target-URI"), r.get("WARC-Refers-To"),
            r["WARC-Payload-Digest"].removeprefix("sha1:"), int(r["X-Payload-Length"]), data, self.bytes, _base32(self.digest), self.last,
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of an archive that :func:`write_archive` wrote: one row per chunk, in no promised order.

    ``digest_so_far`` and ``bytes_so_far`` cover the payload up to the chunk's end, so the row with
    ``last`` has those of all stored bytes.  A revisit has one empty chunk; ``stated_digest`` and
    ``stated_bytes`` are those of the payload it stands for.
    """
    names = [c.split()[0] for c in CHUNKS.split(",")]

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, out, size = ChunkReader(), [], 0
        for batch in batches:
            for line in batch["value"]:
                if row := reader.feed(line):
                    out.append(row)
                    size += len(row[7]) + 500
                    if size >= 8 * CHUNK_BYTES:
                        yield pd.DataFrame(out, columns=names)
                        out, size = [], 0
        yield pd.DataFrame(out, columns=names)

    lines = spark.read.option("lineSep", BREAK).text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInPandas(chunks, CHUNKS)
