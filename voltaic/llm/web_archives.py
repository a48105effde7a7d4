"""Web pages as WARC archives: written by Spark, read back record by record.

Archives are gzip files of records.  A reader task streams a file and
holds one batch of records at a time, so files may have any size.  Long
records are cut into segments, which may lie anywhere: continuation
records name the record they belong to, are gathered by that name, put
in order and checked against the total length.  HTTP bodies may be
framed in chunks.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.graph import broadcast_if_small

VERSION = "WARC/1."
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT = "number int, total bigint, whole boolean, type string, uri string, refers_to string, http boolean, block binary"
RECORD = f"record_id string, origin string, {SEGMENT}"
PAGE = "record_id string, type string, uri string, refers_to string, complete boolean, payload binary, payload_digest string"
#: Digits that count in base 32, and the letters that the encoding uses for them.
DIGITS, LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32: 40 bits make 8 letters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS, LETTERS)


def in_pieces(data: Column, size: int) -> Column:
    """Binary ``data`` cut into pieces of ``size`` bytes, one at least."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(data), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda at: F.substring(data, at, F.lit(size)))


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 30, chunk_bytes: int = 1 << 16, least_shared: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) below ``path``.

    The payload is html in UTF-8, nothing if null.  Of equal payloads of
    at least ``least_shared`` bytes, the one with the greatest page_id is
    stored; the others are revisit records that refer to it.  Blocks over
    ``segment_bytes`` are cut into continuation records.  Rows without
    page_id are left out.  Rows that are repeated whole give equal
    records, which read_archives returns once if they had to be cut.
    """
    text = lambda data: data.cast("string")  # the same bytes
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", payload.alias("payload"), sha1_base32(payload).alias("digest"))
    shared = pages.where(F.octet_length("payload") >= least_shared).groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    pages = pages.join(broadcast_if_small(shared.where("n > 1")), F.col("digest") == F.col("same"), "left")
    name = lambda page: F.concat(F.lit("<urn:x-page:"), page.cast("string"), F.lit(">"))
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False))
    chunks = F.transform(in_pieces(F.col("payload"), chunk_bytes), lambda c: F.concat(F.hex(F.octet_length(c)), F.lit("\r\n"), text(c), F.lit("\r\n")))
    body = F.concat(F.when(F.octet_length("payload") > 0, F.array_join(chunks, "")).otherwise(""), F.lit("0" + END))
    head = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END)
    block = F.concat(head, F.when(revisit, "").otherwise(body)).cast("binary")
    parts = pages.select("*", revisit.alias("revisit"), F.octet_length(block).alias("total"), F.posexplode(in_pieces(block, segment_bytes)).alias("place", "part"))
    cut, first = F.col("total") > segment_bytes, F.col("place") == 0
    last = cut & ((F.col("place") + 1) * F.lit(segment_bytes).cast("long") >= F.col("total"))
    line = lambda key, value, when=F.lit(True): F.when(when, F.concat(F.lit(f"{key}: "), value))
    number = (F.col("place") + 1).cast("string")
    page = name(F.col("page_id"))
    record = F.concat_ws(
        "\r\n", F.lit(VERSION + "1"),
        line("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.when(first, page).otherwise(F.concat(F.lit("<urn:x-page:"), F.col("page_id").cast("string"), F.lit(":"), number, F.lit(">")))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"), F.col("url").isNotNull()),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), first),
        line("WARC-Refers-To", name(F.col("stored")), first & F.col("revisit")),
        line("WARC-Profile", F.lit(PROFILE), first & F.col("revisit")),
        line("WARC-Segment-Origin-ID", page, ~first),
        line("WARC-Segment-Number", number, cut),
        line("WARC-Segment-Total-Length", F.col("total").cast("string"), last),
        line("Content-Type", F.lit("application/http; msgtype=response"), first),
        line("Content-Length", F.octet_length("part").cast("string")))
    parts.select(F.concat(record, F.lit(END), text(F.col("part"))).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, names in lower case, and the block with whatever follows it."""
    head, _, rest = record.partition(END.encode())
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in fields}, rest


def number(text: str | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() else None


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from stretches of an archive that were cut at every mark of a record's start.

    A block may contain such a mark itself; the stretches are then joined
    again until the stated length is reached.
    """
    mark = (END + VERSION).encode()
    names = [f.split()[0] for f in RECORD.split(", ")]
    held: tuple[dict[str, str], list[bytes], int] | None = None
    file = None

    def done() -> tuple:
        fields, parts, _ = held
        block, length = b"".join(parts), number(fields.get("content-length"))
        return (fields.get("warc-record-id"), fields.get("warc-segment-origin-id"), number(fields.get("warc-segment-number")),
                number(fields.get("warc-segment-total-length")), length is not None and len(block) >= length, fields.get("warc-type"), fields.get("warc-target-uri"),
                fields.get("warc-refers-to"), fields.get("content-type", "").startswith("application/http"), block[:length])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.bool_(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    for batch in batches:
        rows = []
        for source, stretch in zip(batch.column(0).to_pylist(), batch.column(1)):
            stretch = stretch.as_py()
            if held and source == file and held[2] > 0:
                held[1].extend((mark, stretch))
                held = held[0], held[1], held[2] - len(mark) - len(stretch)
                continue
            if held:
                rows.append(done())
            fields, block = parse(stretch)
            held, file = (fields, [block], (number(fields.get("content-length")) or 0) - len(block)), source
        yield batch_of(rows)
    if held:
        yield batch_of([done()])


def unchunk(body: bytes) -> bytes | None:
    """The data of a chunked HTTP body; None if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size <= 0:
            return b"".join(parts) if size == 0 else None
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            return None
        at += 2


def payload(segments: list[dict]) -> bytes | None:
    """The payload of a record from its segments in order; None if a part is missing or too short."""
    block = b"".join(s["block"] for s in segments)
    whole = all(s["whole"] for s in segments) and [s["number"] or 1 for s in segments] == list(range(1, len(segments) + 1))
    cut = segments[0]["number"] is not None
    if not whole or cut and segments[-1]["total"] != len(block):
        return None
    if not segments[0]["http"]:
        return block
    head, _, body = block.partition(END.encode())
    chunked = any(k.strip().lower() == b"transfer-encoding" and v.strip().lower() == b"chunked" for k, _, v in (h.partition(b":") for h in head.split(b"\r\n")))
    return unchunk(body) if chunked and segments[0]["type"] != "revisit" else body


def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per whole record from (record_id, segments)."""
    for batch in batches:
        rows = []
        for record_id, segments in zip(batch.column(0).to_pylist(), batch.column(1)):
            segments = segments.as_py()
            data = payload(segments)
            digest = None if data is None else base64.b32encode(hashlib.sha1(data).digest()).decode()
            rows.append({"record_id": record_id, **{k: segments[0][k] for k in ("type", "uri", "refers_to")}, "complete": data is not None, "payload": data, "payload_digest": digest})
        kinds = [pa.string()] * 4 + [pa.bool_(), pa.binary(), pa.string()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([(f.split()[0], kind) for f, kind in zip(PAGE.split(", "), kinds)]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, type, uri, refers_to, complete, payload, payload_digest) of each record below ``path``.

    Records in segments are put together wherever their parts lie; a part
    that is there twice counts once.  If a part is missing, shorter than
    stated or the total length differs, ``complete`` is false and the
    payload null.  Revisit records have an empty payload.  Only records
    in segments are shuffled.

    Gzip files are read from start to end.  Plain files may be split
    between tasks; a block that quotes the start of a record just there
    comes out incomplete.
    """
    lines = spark.read.option("lineSep", END + VERSION).text(path)
    source = F.concat_ws(":", "_metadata.file_path", "_metadata.file_block_start")
    found = lines.select(source.alias("source"), F.col("value").cast("binary")).where("octet_length(value) > 0").mapInArrow(records, RECORD)
    segment = F.struct(*[f.split()[0] for f in SEGMENT.split(", ")])
    single = found.where("number is null").select("record_id", F.array(segment).alias("segments"))
    cut = found.where("number is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(F.array_sort(F.collect_set(segment)).alias("segments"))
    return single.unionByName(cut).mapInArrow(assemble, PAGE)


def with_revisits(read: DataFrame) -> DataFrame:
    """Narrow rows (record_id, type, refers_to, payload_bytes, payload_digest), revisits with those of the record they refer to.

    ``read`` should be a written table, as it is read twice.  A revisit
    whose record is not there has nulls.
    """
    stored = read.where("type = 'response'").select(F.col("record_id").alias("id"), F.col("payload_bytes").alias("n"), F.col("payload_digest").alias("d"))
    revisits = read.where("type = 'revisit'").join(stored, F.col("refers_to") == F.col("id"), "left")
    return read.where("type = 'response'").unionByName(revisits.select("record_id", "type", "refers_to", F.col("n").alias("payload_bytes"), F.col("d").alias("payload_digest")))
