"""Hard negatives: rows of another label that an anchor scores nearly as high as its own.

Vectors are rotated by random signs and Hadamard transforms, which
spreads their length evenly over the components, and stored as a few
one-bit codes: the signs of the rotated vector, then the signs of what
is left after taking the code away, and so on.  With each code the index
keeps its alignment with the vector and the length of the rest.  A score
is estimated from bit counts of the codes; the true score lies within
the product of the anchor's length and the length of the rest
(Cauchy-Schwarz).  Only rows whose interval can still matter are scored
with their integer components, so the result is exact.

Anchors meet all rows in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.sources.storage import materialize

CODES = 4
QUERY_BITS = 6
BLOCK_BYTES = 32 << 20
SMALL_BLOCK = 4096
INDEX = "vec_id bigint, label bigint, vector array<bigint>, codes binary, align array<double>, rest array<double>"


def rotate(x: np.ndarray, seed: int = 7) -> np.ndarray:
    """Rotate rows whose length is a power of two; lengths and inner products stay."""
    n, d = x.shape
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, d)):
        x, half = x * signs, 1
        while half < d:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(n, d)
            half *= 2
        x = x / np.sqrt(d)
    return x


def padded(vectors: np.ndarray) -> np.ndarray:
    """Rows filled with zeros up to a power of two, at least one 64-bit word of signs."""
    width = 1 << max(6, (vectors.shape[1] - 1).bit_length())
    return np.pad(vectors.astype(np.float64), ((0, 0), (0, width - vectors.shape[1])))


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bits, alignment, length of the rest) after each of the codes, for integer rows."""
    rest, bits, align, left = rotate(padded(vectors)), [], [], []
    for _ in range(CODES):
        up = rest >= 0
        share = np.abs(rest).mean(axis=1)
        rest = rest - np.where(up, share[:, None], -share[:, None])
        bits.append(np.packbits(up, axis=1, bitorder="little"))
        align.append(share)
        left.append(np.sqrt(np.square(rest).sum(axis=1)))
    return np.stack(bits, 1), np.stack(align, 1), np.stack(left, 1)


def build_index(spark: SparkSession, vectors: DataFrame, scale: int) -> DataFrame:
    """Write vec_id, label, integer vector and codes of each row that takes part, with a row number."""
    parts = F.col("embedding").cast("array<double>")
    sound = F.forall(parts, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    used = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), parts.alias("embedding")).where(F.col("label").isNotNull() & sound)
    width = used.agg(F.max(F.size("embedding"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            column = batch.column(2)
            sizes = np.diff(column.offsets.to_numpy())
            rows = np.zeros((len(batch), width), np.int64)
            rows[np.arange(width) < sizes[:, None]] = np.floor(column.flatten().to_numpy() * scale)
            bits, align, rest = one_bit_codes(rows)
            lists = lambda a: pa.ListArray.from_arrays(np.arange(len(a) + 1, dtype=np.int32) * a.shape[1], a.ravel())
            codes = pa.array([b.tobytes() for b in bits], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists(rows), codes, lists(align), lists(rest)], ["vec_id", "label", "vector", "codes", "align", "rest"])

    return materialize(used.mapInArrow(run, INDEX).withColumn("row", F.monotonically_increasing_id()), spark, "one_bit_index")


@dataclass
class Block:
    """Rows of the index as arrays."""

    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    codes: np.ndarray
    align: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        n = len(table)
        flat = {c: table.column(c).combine_chunks() for c in ("vector", "codes", "align", "rest")}
        codes = np.frombuffer(b"".join(flat["codes"].to_pylist()), np.uint64).reshape(n, CODES, -1)
        numbers = (table.column(c).to_numpy() for c in ("row", "vec_id", "label"))
        return cls(*numbers, flat["vector"].flatten().to_numpy().reshape(n, -1), codes, *(flat[c].flatten().to_numpy().reshape(n, CODES) for c in ("align", "rest")))

    def in_reach(self, query: np.ndarray, at: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """The rows ``at`` that ``keep`` retains, given the least and greatest possible scores, code by code.

        The query is rounded to a few bits per component, one plane of
        bits each, so that an inner product with signs is a sum of bit
        counts; the interval allows for the rounding too.
        """
        turned = rotate(padded(query[None]))[0]
        top = 1 << QUERY_BITS - 1
        step = np.abs(turned).max() / (top - 1) or 1.0
        whole = np.rint(turned / step).astype(np.int64)
        length, lost = np.linalg.norm(turned), np.abs(turned - whole * step).sum()
        planes = [np.packbits(whole >> j & 1 == 1, bitorder="little").view(np.uint64) for j in range(QUERY_BITS)]
        weights = [1 << j for j in range(QUERY_BITS - 1)] + [-top]  # two's complement
        guess, slack = np.zeros(len(at)), np.zeros(len(at))
        for level in range(CODES):
            signs, dot = self.codes[at, level], np.zeros(len(at))
            for weight, plane in zip(weights, planes):
                dot += weight * (2.0 * np.bitwise_count(signs & plane).sum(axis=1, dtype=np.int64) - int(np.bitwise_count(plane).sum()))
            guess += self.align[at, level] * step * dot
            slack += self.align[at, level] * lost
            width = (slack + length * self.rest[at, level]) * (1 + 1e-9) + 1e-6 * (1 + np.abs(guess))
            stay = keep(guess - width, guess + width)
            at, guess, slack = at[stay], guess[stay], slack[stay]
        return at


def first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k greatest scores, ties by smaller id."""
    at = np.arange(len(scores)) if len(scores) <= k else np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def in_blocks(anchors: DataFrame, index: DataFrame, search, schema: str) -> DataFrame:
    """``search`` over every block of anchors with every block of rows, both of bounded size."""
    rows, asked = index.count(), anchors.count()
    width = index.select(F.size("vector")).first()
    most = max(1, BLOCK_BYTES // (8 * max(1, width[0] if width else 1)))
    parallel = index.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-rows // most), min(parallel, -(-rows // SMALL_BLOCK)))
    chunks = max(1, -(-asked // most))
    place = lambda n: F.pmod(F.xxhash64("row"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = anchors.withColumn("chunk", place(chunks)).withColumn("block", every(blocks))
    right = index.toDF(*index.columns).withColumn("block", place(blocks)).withColumn("chunk", every(chunks))
    return left.groupBy("chunk", "block").cogroup(right.groupBy("chunk", "block")).applyInArrow(search, schema)


def nearest_of_label(k: int):
    """For each anchor of a block, its first k other rows of the same label."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            asked, block = Block.of(anchors), Block.of(rows)
            reach = lambda low, high: high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)
            for a in range(len(asked.row)):
                at = np.flatnonzero((block.label == asked.label[a]) & (block.row != asked.row[a]))
                at = block.in_reach(asked.vector[a], at, reach)
                scores = block.vector[at] @ asked.vector[a]
                found += [(asked.row[a], asked.vec_id[a], block.row[at[i]], block.vec_id[at[i]], scores[i]) for i in first(scores, block.vec_id[at], k)]
        return columns(found, ["anchor_row", "anchor_id", "positive_row", "positive_id", "positive_score"])

    return search


def nearest_in_band(k: int, low_percent: int, high_percent: int):
    """For each anchor and positive of a block, its first k rows of other labels within the band of scores."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            asked, block = Block.of(anchors), Block.of(rows)
            for a, positives in enumerate(anchors.column("positives").to_pylist()):
                bands = [(low_percent * p["positive_score"], high_percent * p["positive_score"]) for p in positives]
                floor, ceiling = min(b[0] for b in bands) / 100, max(b[1] for b in bands) / 100
                at = np.flatnonzero(block.label != asked.label[a])
                at = block.in_reach(asked.vector[a], at, lambda low, high: (high >= floor) & (low <= ceiling))
                scores = block.vector[at] @ asked.vector[a]
                for p, (least, most) in zip(positives, bands):
                    inside = np.flatnonzero((100 * scores >= least) & (100 * scores <= most))
                    found += [(asked.row[a], p["positive_row"], block.vec_id[at[i]], scores[i]) for i in inside[first(scores[inside], block.vec_id[at[inside]], k)]]
        return columns(found, ["anchor_row", "positive_row", "negative_id", "negative_score"])

    return search


def columns(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names)


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of ``vectors``.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a
    condition on vec_id and label.  Components become
    floor(scale * component); a score is the integer inner product with
    the anchor and must fit in 64 bits.  Greater scores come first, ties
    by smaller vec_id.  An anchor's positives are its first other rows of
    the same label; each one's negatives are the first rows of another
    label that score from ``low_percent`` to ``high_percent`` of it.

    Rows with a null label, a null vector or a component that is null or
    not finite take no part.  A shorter vector is filled up with zeros.
    Repeated rows, ids included, count as rows of their own.  An anchor
    or positive without partners gives no row; an empty table none.
    """
    index = build_index(spark, vectors, scale)
    asked = index.where(anchors)
    in_order = lambda w, score, id_: F.row_number().over(w.orderBy(F.desc(score), id_))
    own = in_blocks(asked, index, nearest_of_label(positives), "anchor_row bigint, anchor_id bigint, positive_row bigint, positive_id bigint, positive_score bigint")
    own = own.withColumn("n", in_order(Window.partitionBy("anchor_row"), "positive_score", "positive_id")).where(F.col("n") <= positives).drop("n")
    own = materialize(own, spark, "positives")
    known = own.groupBy(F.col("anchor_row").alias("row")).agg(F.collect_list(F.struct("positive_row", "positive_score")).alias("positives"))
    other = in_blocks(asked.join(known, "row"), index, nearest_in_band(negatives, low_percent, high_percent),
                      "anchor_row bigint, positive_row bigint, negative_id bigint, negative_score bigint")
    other = other.withColumn("rank", in_order(Window.partitionBy("anchor_row", "positive_row"), "negative_score", "negative_id")).where(F.col("rank") <= negatives)
    return other.join(own, ["anchor_row", "positive_row"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
