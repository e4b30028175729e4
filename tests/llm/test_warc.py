"""Archives read back equal what was written, byte for byte, whatever the payloads hold."""

import base64
import gzip
import hashlib
from pathlib import Path

from keyfold.llm.warc import read_archive, write_archive
from keyfold.sources.store import Store

PAYLOADS = [
    "plain", "", None, "é" * 50, "\r\n", "\r\n\r\n", "\r", "\n\r", "a\r\r\n", "x" * 39 + "\r\nWARC/1.1\r\n\r\n", "ab\r\n" * 100,
    "plain", "plain", "\r\n\r\nHTTP/1.1 200 OK\r\n\r\n", "y" * 16, "y" * 32, "y" * 33,
]


def digest(payload):
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


def test_round_trip_in_small_chunks(spark, scratch):
    rows = [(k, f"http://x/{k}\r\nX: y", p) for k, p in enumerate(PAYLOADS)] + [(None, None, "no key"), (3, "again", PAYLOADS[3])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = write_archive(pages.repartition(3), Store(spark, f"{scratch}/x"), "page_id", "url", "html", chunk_bytes=16)
    records = {}
    for r in sorted(read_archive(spark, path).collect(), key=lambda r: (r["record_id"], r["chunk"])):
        records.setdefault(r["record_id"], []).append(r)
    assert len(records) == len(rows)
    largest = {}
    for key, _, p in rows:
        largest[p or ""] = max(largest.get(p or "", -1), -1 if key is None else key)
    seen = []
    for name, chunks in records.items():
        last = chunks[-1]
        key = name[:-1].rpartition(":")[2]
        payload = b"".join(c["data"] for c in chunks)
        assert [c["last"] for c in chunks] == [False] * (len(chunks) - 1) + [True]
        assert all(len(c["data"]) <= 16 for c in chunks)
        if last["record_type"] == "response":
            assert digest(payload.decode()) == last["digest_so_far"] == last["stated_digest"]
            assert len(payload) == last["bytes_so_far"] == last["stated_bytes"]
            assert largest[payload.decode()] == (int(key) if key else -1)
            seen.append(payload.decode())
        else:
            assert payload == b"" and last["refers_to"] in records
            assert records[last["refers_to"]][-1]["digest_so_far"] == last["stated_digest"] == digest(PAYLOADS[int(key)])
    assert sorted(seen) == sorted({p or "" for _, _, p in rows})


def test_small_payloads_are_always_responses_and_no_pages_make_no_records(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    path = write_archive(pages, Store(spark, f"{scratch}/a"), "page_id", "url", "html", least_bytes=5)
    assert [r["record_type"] for r in read_archive(spark, path).collect()] == ["response"] * 2
    path = write_archive(pages.limit(0), Store(spark, f"{scratch}/b"), "page_id", "url", "html")
    assert read_archive(spark, path).count() == 0


def test_the_bytes_follow_the_format(spark, scratch):
    pages = spark.createDataFrame([(1, "http://x/", "body")], "page_id long, url string, html string")
    path = write_archive(pages, Store(spark, f"{scratch}/warc"), "page_id", "url", "html")
    stored = b"".join(gzip.decompress(f.read_bytes()) for f in Path(path).glob("part-*"))
    head, http, rest = stored.split(b"\r\n\r\n", 2)
    assert head.startswith(b"WARC/1.1\r\n") and http.startswith(b"HTTP/1.1 200 OK\r\n") and rest == b"body\r\n\r\n"
    assert f"Content-Length: {len(http) + 4 + 4}".encode() in head.split(b"\r\n")
