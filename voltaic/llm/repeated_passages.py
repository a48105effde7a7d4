"""Long byte strings that an earlier document has too, found with suffix arrays.

Every string of ``length`` bytes is filed under its anchor, the smallest
hash among the short strings inside it, so equal strings meet under one
anchor wherever they occur.  Anchors of a single document are dropped at
once.  The others bring their stretches of text together: each task
sorts the suffixes of its shards by Larsson and Sadakane's refinement,
as far as the strings reach, and compares neighbours.  Strings of a group
that goes on in a later shard are looked up by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.textarrays import mix, owner, slices

LENGTH = 50
ANCHOR_BYTES = 16
SHARD_BYTES = 4 << 20

#: Different strings of LENGTH bytes in order, and the smallest document of each.
Strings = tuple[np.ndarray, np.ndarray]
NO_STRINGS: Strings = np.zeros(0, f"S{LENGTH}"), np.zeros(0, np.int64)


def eight_bytes(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), np.dtype(f"{order}u8"), padded, strides=(1,)).astype(np.uint64)


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, end) of the runs of starts of LENGTH-byte strings with one anchor."""
    wide = LENGTH - ANCHOR_BYTES + 1
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = eight_bytes(data)
    last = len(data) - ANCHOR_BYTES + 1
    least = mix(word[:last] * np.uint64(0x9E3779B97F4A7C15) + word[8 : last + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
                + word[ANCHOR_BYTES - 8 : last + ANCHOR_BYTES - 8] * np.uint64(0x165667B19E3779F9))
    step = 1
    while 2 * step <= wide:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:n], least[wide - step : wide - step + n]).view(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)  # strings that end in their own text
    sizes = np.diff(offsets)
    has = sizes >= LENGTH
    inside[offsets[:-1][has]] += 1
    inside[offsets[1:][has] - LENGTH + 1] -= 1
    ok = np.cumsum(inside[:n]) > 0
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | ~ok[:-1]
    new[offsets[:-1][offsets[:-1] < n]] = True
    first = np.flatnonzero(new & ok)
    stop = np.flatnonzero(np.append((new | ~ok)[1:], True) & ok) + 1
    return least[first], first, stop


def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).cast(pa.int64()).to_numpy(zero_copy_only=False)
        for a, _, data, offsets in slices(batch.column(1)):
            anchor, first, _ = anchored_runs(data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids[a + owner(offsets, first)])], ["anchor", "doc_id"])


def shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (anchor, doc_id), those whose anchor several documents have; each once."""
    anchor, doc, told = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        if not len(batch):
            continue
        anchor, doc = np.append(anchor, batch.column(0).to_numpy()), np.append(doc, batch.column(1).to_numpy())
        fresh = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))
        anchor, doc = anchor[fresh], doc[fresh]
        same = anchor[1:] == anchor[:-1]
        shared = np.append(False, same) | np.append(same, False)
        out = shared.copy()
        out[0] &= not told
        yield pa.RecordBatch.from_arrays([pa.array(anchor[out]), pa.array(doc[out])], ["anchor", "doc_id"])
        told = bool(shared[-1]) or len(anchor) == 1 and told
        anchor, doc = anchor[-1:], doc[-1:]


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, doc_id, first, piece): the text under each shared anchor of a document."""
    for batch in batches:
        ids, wanted = batch.column(0).cast(pa.int64()), batch.column(2)
        for a, b, data, offsets in slices(batch.column(1)):
            anchor, first, stop = anchored_runs(data, offsets)
            doc = owner(offsets, first)
            ends = np.searchsorted(doc, np.arange(b - a + 1))
            keep = np.concatenate([np.isin(anchor[ends[i] : ends[i + 1]], wanted[a + i].values.to_numpy()) for i in range(b - a)])
            anchor, first, stop, doc = anchor[keep], first[keep], stop[keep], doc[keep]
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor), ids.take(pa.array(doc + a)), pa.array(first - offsets[doc]),
                pa.array([raw[x:y] for x, y in zip(first.tolist(), (stop + LENGTH - 1).tolist())], pa.binary()),
            ], ["anchor", "doc_id", "first", "piece"])


def suffix_array(data: np.ndarray, most: int | None = None) -> np.ndarray:
    """Positions sorted by the bytes from there on, or by the first ``most`` of them.

    Starts from groups of equal seven bytes; each turn sorts the groups
    that are left by the group of the suffix behind, which doubles the
    length that is in order.
    """
    left = np.minimum(np.arange(len(data), 0, -1), 7).astype(np.uint64)  # an end sorts before a zero byte
    key = eight_bytes(data, ">") & ~np.uint64(255) | left
    order = np.argsort(key)
    key = key[order]
    new = np.append(True, key[1:] != key[:-1])
    done = 7
    group = np.full(len(data) + 1, -1, np.int64)
    while most is None or done < most:
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, len(order)))
        if size.max(initial=1) == 1:
            break
        group[order] = np.repeat(start, size)
        at = np.flatnonzero(np.repeat(size > 1, size))
        moved = order[at]
        pair = group[moved] << 32 | group[np.minimum(moved + done, len(data))] + 1
        sort = np.argsort(pair)
        order[at], pair = moved[sort], pair[sort]
        new[at] |= np.append(True, pair[1:] != pair[:-1])
        done *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one sorted before it, ``most`` at most.

    Eight bytes are compared at a time, and only pairs that are equal so
    far are followed further.
    """
    word = np.append(eight_bytes(data), np.uint64(0))
    shared = np.zeros(len(order), np.int64)
    go = np.arange(1, len(order))
    for done in range(0, most, 8):
        x, y = (np.minimum(order[at] + done, len(data)) for at in (go, go - 1))
        differ = word[x] ^ word[y]
        shared[go] = done + np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) // 8)
        go = go[differ == 0]
    shared[1:] = np.minimum(shared[1:], len(data) - np.maximum(order[1:], order[:-1]))
    return np.minimum(shared, most)


def first_documents(pieces: list[bytes], docs: np.ndarray, earlier: Strings | None) -> tuple[np.ndarray, Strings | None]:
    """For every string start in the pieces, in order, the smallest document that has the string.

    ``docs`` has each piece's smallest document, ``earlier`` the sorted
    strings of former shards with theirs.  Also returns those strings
    together with this shard's, if ``earlier`` is given.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    inside = np.arange(len(data)) + LENGTH <= np.repeat(np.cumsum(sizes), sizes)  # strings that end in their own piece
    order = suffix_array(data, LENGTH)
    valid = inside[order]
    kind = np.cumsum(common_prefixes(data, order, LENGTH) < LENGTH)[valid]
    order = order[valid]
    doc = np.repeat(docs, sizes)[order]
    head = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    least = np.minimum.reduceat(doc, head)
    if earlier is not None:
        known, known_doc = earlier
        text = np.ndarray(len(data) - LENGTH + 1, known.dtype, data, strides=(1,))[order[head]]
        at = np.searchsorted(known, text)
        old = np.flatnonzero(at < len(known))
        old = old[known[at[old]] == text[old]]
        least[old] = np.minimum(least[old], known_doc[at[old]])
        fresh = np.ones(len(text), bool)
        fresh[old] = False
        earlier = np.insert(known, at[fresh], text[fresh]), np.insert(known_doc, at[fresh], least[fresh])
    out = np.full(len(data), np.iinfo(np.int64).max)
    out[order] = np.repeat(least, np.diff(np.append(head, len(order))))
    return out[inside], earlier


def covered(rows: pa.Table, earlier: Strings | None) -> tuple[pa.RecordBatch, Strings | None]:
    """(doc_id, start, end) of bytes inside strings that a smaller document has, for one shard.

    Equal pieces are sorted once, for the smallest of their documents.  A
    piece that is alone under its anchor needs no sorting.
    """
    anchor, doc, first = (rows.column(c).to_numpy() for c in ("anchor", "doc_id", "first"))
    codes = rows.column("piece").combine_chunks().dictionary_encode()
    pieces, piece = codes.dictionary.to_pylist(), codes.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    least = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(least, piece, doc)
    starts = np.array([len(p) for p in pieces]) - LENGTH + 1
    offset = np.cumsum(starts) - starts
    owner_doc = np.repeat(least, starts)
    group = np.empty(len(pieces), np.int64)
    group[piece] = anchor
    _, kind, many = np.unique(group, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(many[kind] > 1) if earlier is None else np.arange(len(pieces))
    if len(mixed):
        found, earlier = first_documents([pieces[i] for i in mixed], least[mixed], earlier)
        owner_doc[np.repeat(np.isin(np.arange(len(pieces)), mixed), starts)] = found
    outs = []
    at, done = 0, np.append(0, np.cumsum(starts[piece]))
    while at < len(piece):
        to = max(at + 1, int(np.searchsorted(done, done[at] + SHARD_BYTES, "right")) - 1)
        many = starts[piece[at:to]]
        row = np.repeat(np.arange(at, to), many)
        step = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        taken = np.append(False, np.append(owner_doc[offset[piece[row]] + step] < doc[row], False))
        border = np.append(np.append(True, row[1:] != row[:-1]), True)
        a = np.flatnonzero(taken[1:-1] & (~taken[:-2] | border[:-1]))
        b = np.flatnonzero(taken[1:-1] & (~taken[2:] | border[1:]))
        outs.append(np.stack([doc[row[a]], first[row[a]] + step[a], first[row[b]] + step[b] + LENGTH]))
        at = to
    out = np.concatenate(outs, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["doc_id", "start", "end"]), earlier


def repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``covered`` over rows sorted by (anchor, doc_id), in shards of bounded size."""
    held, size, earlier = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += batch.column(3).nbytes
        if size < SHARD_BYTES:
            continue
        rows = pa.Table.from_batches(held)
        anchor = rows.column(0).to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))
        if earlier is not None:  # the first group began in a former shard
            own = int(np.searchsorted(anchor, anchor[0], "right"))
            out, earlier = covered(rows.slice(0, own), earlier)
            yield out
            if own == len(anchor):
                held, size = [], 0
                continue
            earlier = None
            rows, cut = rows.slice(own), cut - own
        if cut:
            yield covered(rows.slice(0, cut), None)[0]
            held = rows.slice(cut).combine_chunks().to_batches()
        else:  # one anchor fills the shard
            out, earlier = covered(rows, NO_STRINGS)
            yield out
            held = []
        size = sum(b.column(3).nbytes for b in held)
    if held:
        rows = pa.Table.from_batches(held)
        anchor = rows.column(0).to_numpy()
        own = int(np.searchsorted(anchor, anchor[0], "right")) if earlier is not None else 0
        if own:
            yield covered(rows.slice(0, own), earlier)[0]
        if own < len(anchor):
            yield covered(rows.slice(own), None)[0]


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; touching ones are joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes and the digest of what is left of each text."""
    for batch in batches:
        out = []
        for text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3))):
            data = (text.as_py() or "").encode()
            gone = merge(list(zip(starts.as_py() or [], ends.as_py() or [])))
            digest, at = hashlib.sha256(), 0
            for a, b in [*gone, (len(data), len(data))]:
                digest.update(data[at:a])
                at = b
            out.append((len(data), sum(b - a for a, b in gone), len(gone), digest.hexdigest()))
        columns = [pa.array(x) for x in zip(*out)] if out else [pa.array([], t) for t in (*[pa.int64()] * 3, pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, starts, ends): byte spans inside strings that also start in a smaller document.

    Strings have LENGTH bytes of UTF-8.  Spans may overlap.  Documents
    without any are left out, as are null and shorter texts and rows
    without doc_id.  doc_id must be unique; rows repeated whole do no harm.
    """
    anchors = docs.select("doc_id", "text").mapInArrow(anchors_of, "anchor bigint, doc_id bigint").repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    shared = anchors.mapInArrow(shared_anchors, "anchor bigint, doc_id bigint").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    pieces = docs.join(shared, "doc_id").select("doc_id", "text", "anchors").mapInArrow(
        stretches, "anchor bigint, doc_id bigint, first bigint, piece binary")
    spans = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(repeated_spans, "doc_id bigint, start bigint, end bigint")
    return spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What removing the repeated passages leaves of each document: sizes and a digest.

    Of equal texts only that of the smallest doc_id is searched; the
    others are repeats from end to end.
    """
    docs = docs.select("doc_id", "text")  # renamed or computed columns would keep the joins from sharing an exchange
    unnamed = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<bigint>").alias("starts"), F.lit(None).cast("array<bigint>").alias("ends"))
    docs = docs.where("doc_id is not null")
    first = docs.groupBy(F.sha2("text", 256)).agg(F.min("doc_id").alias("_first")).select("_first")
    docs = docs.join(first, F.col("doc_id") == F.col("_first"), "left")
    spans = repeated_passages(docs.where("_first is not null"))
    size = F.octet_length("text")
    copy = F.col("_first").isNull() & (size >= LENGTH)
    whole = lambda at: F.array(at.cast("long"))
    return docs.join(spans, "doc_id", "left").select(
        "doc_id", "text", F.when(copy, whole(F.lit(0))).otherwise(F.col("starts")).alias("starts"),
        F.when(copy, whole(size)).otherwise(F.col("ends")).alias("ends"),
    ).union(unnamed).mapInArrow(summary, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
