"""Archives written and read back, and archives made by hand with parts out of order and faults."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from voltaic.llm import web_archives as w
from voltaic.sources.storage import new_run_dir

SCHEMA = "page_id bigint, url string, html string, digest int"
digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def pages():
    quote = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0"
    texts = [None, "", "x", "Grüße 👍 " * 40, "0\r\n\r\n", quote, quote * 9, "\r\n\r\n", "y" * 5000, "x", "Grüße 👍 " * 40, "\r\n\r\nWARC/1."]
    return [(i * 7 % 100, None if i == 3 else f"http://example.com/{i} a\r\nb", t, 1) for i, t in enumerate(texts)] + [(None, "u", "lost", 1)]


@pytest.mark.parametrize(("segment", "chunk", "least"), [(50, 7, 0), (1 << 30, 1 << 16, 2), (333, 1000, 10**6)])
def test_pages_come_back(spark, segment, chunk, least):
    path = new_run_dir(spark, "archives")
    w.write_archives(spark.createDataFrame(pages(), SCHEMA).repartition(3), path, segment, chunk, least)
    got = {r.record_id: r for r in w.read_archives(spark, path).collect()}
    rows = [(i, t or "") for i, _, t, _ in pages() if i is not None]
    last = {t: max(i for i, u in rows if u == t) for _, t in rows if len(t.encode()) >= least}
    assert len(got) == len(rows)
    for i, text in rows:
        r, stored = got[f"<urn:x-page:{i}>"], last.get(text, i)
        assert r.complete and r.type == ("response" if stored == i else "revisit"), text
        assert r.refers_to == (None if stored == i else f"<urn:x-page:{stored}>")
        assert stored != i or (bytes(r.payload), r.payload_digest) == (text.encode(), digest(text))


def by_hand(fields, block, length=None):
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.0\r\n{head}Content-Length: {len(block) if length is None else length}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_parts_anywhere_and_faults(spark, tmp_path):
    http = {"Content-Type": "application/http"}
    part = lambda n, origin, **more: {"WARC-Type": "response" if n == 1 else "continuation", "WARC-Record-ID": f"<{origin}{'' if n == 1 else n}>", "WARC-Segment-Number": n,
                                      **({} if n == 1 else {"WARC-Segment-Origin-ID": f"<{origin}>"}), **more}
    total = lambda n: {"WARC-Segment-Total-Length": n}
    made = [
        by_hand({"WARC-Type": "warcinfo", "WARC-Record-ID": "<info>"}, b"software: made up\r\n"),
        by_hand({"WARC-Type": "response", "WARC-Record-ID": "<bad>", **http}, b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\nzz\r\n"),
        by_hand({"WARC-Type": "response", "WARC-Record-ID": "<plain>", **http}, b"HTTP/1.1 200 OK\r\n\r\nbody"),
        by_hand(part(3, "ok", **total(13)), b"three"), by_hand(part(2, "ok"), b"two "), by_hand(part(2, "ok"), b"two "),
        by_hand(part(1, "gap"), b"one "), by_hand(part(3, "gap", **total(9)), b"three"),
        by_hand(part(1, "length"), b"one "), by_hand(part(2, "length", **total(9)), b"two"),
        by_hand({"WARC-Type": "resource", "WARC-Record-ID": "<short>"}, b"cut off", 99),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, made)))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(by_hand({"WARC-Type": "resource", "WARC-Record-ID": "<next>"}, b"next file") + by_hand(part(1, "ok"), b"one ")))
    got = {r.record_id: r.payload and bytes(r.payload) for r in w.read_archives(spark, str(tmp_path)).collect()}
    assert got == {"<info>": b"software: made up\r\n", "<bad>": None, "<plain>": b"body", "<ok>": b"one two three", "<gap>": None, "<length>": None, "<short>": None, "<next>": b"next file"}


def test_empty_table(spark):
    path = new_run_dir(spark, "archives")
    w.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert w.read_archives(spark, path).count() == 0
