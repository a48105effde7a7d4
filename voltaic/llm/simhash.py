"""SimHash near-duplicates by a hierarchical index in Gray order.

A text's fingerprint has 64 bits; texts whose fingerprints differ in few
bits are near copies.  Two fingerprints within ``max_bits`` agree on at
least two of ``max_bits + 2`` blocks of bits, so each distinct
fingerprint is sent to one bucket per pair of blocks.  Inside a bucket
the fingerprints are sorted by Gray rank, which puts similar patterns
side by side, and are gathered into a tree: every node knows the bits
that all fingerprints below it share.  A pair of nodes whose shared bits
already differ in more than ``max_bits`` places is dropped whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from voltaic.llm.graph import connected_components
from voltaic.sources.storage import materialize

FANOUT = 4
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, words: int) -> int:
    """Each bit is the majority of that bit in the hashes of all word shingles.

    ASCII letters count as lower case; words are split at ASCII white
    space.  A text with fewer words is one shingle; one without words has
    fingerprint zero.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 15):
        counts += np.unpackbits(hashes[a : a + (1 << 15)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as bigint) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each 64-bit pattern in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


def spanning_links(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """Labels 0..n-1 after joining a[i] with b[i]: the smallest member of each set."""
    label = np.arange(n) if label is None else label
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, deeper := label[label]):
            label = deeper


def close_sets(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For fingerprints sorted by (bucket, Gray rank), the first member of each one's set.

    Sets join fingerprints of one bucket within ``max_bits`` of each other.
    """
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.append(starts, len(prints)))
    levels = [(prints, np.full(len(prints), ~np.uint64(0)), starts, sizes)]
    while sizes.max(initial=1) > 1:
        pattern, shared, at, count = levels[-1]
        place = np.arange(len(pattern)) - np.repeat(at, count)
        heads = np.flatnonzero(place % FANOUT == 0)
        ones, zeros = np.bitwise_and.reduceat(pattern & shared, heads), np.bitwise_and.reduceat(~pattern & shared, heads)
        sizes = -(-count // FANOUT)
        levels.append((ones, ones | zeros, np.cumsum(sizes) - sizes, sizes))
    top = np.flatnonzero(np.diff(np.append(starts, len(prints))) > 1)
    label = np.arange(len(prints))
    work = [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            work += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        if level == 0:
            label = spanning_links(len(label), a, b, label)
            continue
        at, count = levels[level][2:]
        group = np.searchsorted(at, a, "right") - 1
        below, (pattern, shared, low, many) = level - 1, levels[level - 1]
        first_a, first_b = low[group] + (a - at[group]) * FANOUT, low[group] + (b - at[group]) * FANOUT
        end = low[group] + many[group]
        found = []
        for i in range(FANOUT):
            for j in range(FANOUT):
                x, y = first_a + i, first_b + j
                ok = (x < end) & (y < end) & ((a != b) | (i < j if below == 0 else i <= j))
                x, y = x[ok], y[ok]
                apart = np.bitwise_count((pattern[x] ^ pattern[y]) & shared[x] & shared[y])
                near = apart <= max_bits
                found.append((x[near], y[near]))
        a, b = (np.concatenate(side) for side in zip(*found))
        if len(a):
            work.append((below, a, b))
    return label


def linked_in_buckets(max_bits: int):
    """A mapInArrow function over rows (bucket, rank, fingerprint, node) sorted in that order."""

    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch | None:
        t = pa.Table.from_batches(held)
        bucket, prints, node = (t.column(c).to_numpy() for c in ("bucket", "fingerprint", "node"))
        first = close_sets(bucket, prints.view(np.uint64), max_bits)
        joined = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[first[joined]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            bucket = batch.column(0).to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on in the next batch
            if cut or held and held[-1].column(0)[-1].as_py() != bucket[0]:
                if done := [*held, batch.slice(0, cut)] if cut else held:
                    yield links(done)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(held)

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id that can be reached over
    links.  Copies share one node, so a group of any size costs one row
    beyond its fingerprints.  Null and empty texts have fingerprint zero
    and are linked like others.  Repeated doc_ids give one row each; rows
    without doc_id take no part in naming components.
    """
    prints = materialize(fingerprints(docs, words), spark, "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    signed = [int.from_bytes((masks[i] | masks[j]).to_bytes(8, "big"), "big", signed=True) for i, j in combinations(range(blocks), 2)]
    rank = F.col("fingerprint")
    buckets = F.explode(F.array(*[
        F.xxhash64(F.lit(k), rank.bitwiseAND(F.lit(m))) for k, m in enumerate(signed)
    ])).alias("bucket")
    ranked = nodes
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn("rank", (rank if shift == 1 else F.col("rank")).bitwiseXOR(
            F.shiftrightunsigned(rank if shift == 1 else F.col("rank"), shift)))
    links = (
        ranked.select(buckets, "rank", "fingerprint", "node")
        .repartition("bucket").sortWithinPartitions("bucket", "rank")
        .mapInArrow(linked_in_buckets(max_bits), "a bigint, b bigint")
    )
    found = connected_components(spark, links).withColumnRenamed("node", "_node")
    named = nodes.join(found, F.col("node") == F.col("_node"), "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_first(spark: SparkSession, docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with the smallest doc_id of each group of near copies, all columns kept."""
    first = near_duplicates(spark, docs, words, max_bits).where("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(first, docs["doc_id"] == first["_id"], "left_semi")
