"""Which tokens of two tokenizers stand for the same bytes of a text.

The spans that the tokenizers report are coarse cuts: one library counts
characters, the other bytes, and both give a character that is spread
over several tokens to all of them or to the last.  Inside such a
character the decoded bytes of the tokens place the cuts.

Words repeat, so each block of texts is taken apart at single spaces
between other characters, where neither tokenizer ever joins, and every
different piece is encoded once.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voltaic.llm.textarrays import slices
from voltaic.sources.storage import materialize

#: Texts and remembered pieces of one task; together they bound its memory to a few hundred megabytes.
BLOCK_BYTES = 4 << 20
MOST_PIECES = 400_000
CHUNK_CHARS = 1 << 14
#: Stands for a space in the pieces of the second tokenizer.
SPACE_MARK = "▁"
JOINT = re.compile(r"(?<=\S) (?=\S)")
BESIDE_BLANK = re.compile(r" (?:(?=\s)|(?<=\s ))")
COUNTS = ["n_a", "n_b", "n_groups"]
ALIGNED = "block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<int>, pairs array<bigint>, counts array<bigint>"


def byte_symbols() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes
    have the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def cuts(coarse: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte position where each token ends.

    ``coarse`` holds the ends that the spans give; those marked
    ``inside`` a character are moved to the last sure end before them
    plus the decoded bytes since.
    """
    last = np.maximum.accumulate(np.where(inside, -1, np.arange(len(coarse))))
    total = np.cumsum(sizes)
    before = np.where(last < 0, 0, coarse[last] - total[last])
    return np.where(inside, before + total, coarse)


class Aligner:
    """A byte-level tokenizer (A) beside one of sentence pieces (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        symbols = byte_symbols()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = [bytes(symbols[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(names)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in v]) for v in (self.bytes_a, self.bytes_b))
        self.divisible = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in names)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """(ids, ends) by A and by B of a text that starts with a space; None unless both give back its bytes."""
        raw = text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        pieces = self.b.encode(text[1:], return_type="proto").pieces
        spans = np.array([x for p in pieces for x in (p.id, p.begin, p.end)], np.int64).reshape(-1, 3)
        ids_a, ids_b = found.ids, spans[:, 0].tolist()
        if b"".join(map(self.bytes_a.__getitem__, ids_a)) != raw or b"".join(map(self.bytes_b.__getitem__, ids_b)) != raw:
            return None
        ids_a, (ids_b, begin_b, end_b) = np.array(ids_a, np.int64), spans.T
        start, end = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids_a)).reshape(-1, 2).T
        if len(raw) != len(text):  # from characters to bytes
            lead = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
            byte_end = np.append(lead, len(raw))[end]
        else:
            byte_end = end
        ends_a = cuts(byte_end, np.append(start[1:] < end[:-1], False), self.sizes_a[ids_a])
        return ids_a, ends_a, ids_b, cuts(end_b + 1, begin_b == end_b, self.sizes_b[ids_b])  # B adds the first space itself


class Pieces:
    """What is known of each different piece of text: counts, linked tokens and groups as text."""

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self.place: defaultdict[str, int] = defaultdict(count().__next__)
        self.counts = np.zeros((4, 0), np.int64)  # tokens of A, of B, groups, and 1 if the bytes don't come back
        self.links = np.zeros(0, np.int64)
        self.groups: list[str] = []
        a, b = len(aligner.bytes_a), len(aligner.bytes_b)
        self.words = [f"{i}{mark}" for n, marks in ((a, ",|"), (b, ",;")) for mark in marks for i in range(n)]

    def learn(self) -> None:
        """Encode the pieces that have a place but are not known yet, many at a time.

        A piece that ends in white space comes last, as it could merge with the next.
        """
        new = [" " + p for p in islice(self.place, len(self.groups), None)]
        ends = np.cumsum([len(p) for p in new])
        open_ended = [i + 1 for i, p in enumerate(new) if p[-1].isspace()] + [len(new)]
        counts, links, at = [self.counts], [self.links], 0
        while at < len(new):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_CHARS, "right")))
            to = min(to, open_ended[bisect_right(open_ended, at)])
            self._align(new[at:to], counts, links)
            at = to
        self.counts, self.links = np.concatenate(counts, axis=1), np.concatenate(links)

    def _align(self, pieces: list[str], counts: list[np.ndarray], links: list[np.ndarray]) -> None:
        """Encode pieces as one text; halve it where the bytes don't come back."""
        tokens = self.aligner.tokens("".join(pieces))
        if tokens is None:
            if len(pieces) == 1:
                counts.append(np.array([[0], [0], [0], [1]]))
                self.groups.append("")
                return
            half = len(pieces) // 2
            self._align(pieces[:half], counts, links)
            self._align(pieces[half:], counts, links)
            return
        ids_a, ends_a, ids_b, ends_b = tokens
        shared, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        links.append(ids_a[last_a] << 32 | ids_b[last_b])
        bounds = np.cumsum([len(p.encode()) for p in pieces])
        found = [np.diff(np.searchsorted(ends, bounds, "right"), prepend=0) for ends in (ends_a, ends_b, shared)]
        counts.append(np.stack([*found, np.zeros_like(bounds)]))
        # Tokens in the order of their groups, those of A first, each with the mark that follows it.
        a, b = ids_a.copy(), ids_b + 2 * len(self.aligner.bytes_a)
        a[last_a] += len(self.aligner.bytes_a)
        b[last_b] += len(self.aligner.bytes_b)
        group = np.concatenate((2 * np.searchsorted(shared, ends_a), 2 * np.searchsorted(shared, ends_b) + 1))
        words = list(map(self.words.__getitem__, np.concatenate((a, b))[np.argsort(group, kind="stable")].tolist()))
        stops = np.cumsum(found[0] + found[1]).tolist()
        self.groups += ["".join(words[i:j]) for i, j in zip([0, *stops], stops)]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1 ... of every stretch, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def sums(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sums of ``values`` up to each stop, from the one before."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[stops], prepend=0)


def align_block(pieces: Pieces, block: int, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """A row per text, then one with the linked token pairs of the block and how often each occurs.

    The links of a text are places in that list of pairs.
    """
    used = []
    for text in texts:
        if not text:
            parts = []
        elif not pieces.aligner.divisible:
            parts = [text]
        elif text[0] == " " or text[-1] == " " or BESIDE_BLANK.search(text):
            parts = JOINT.split(text)
        else:
            parts = text.split(" ")
        used.append(np.fromiter(map(pieces.place.__getitem__, parts), np.int64, len(parts)))
    pieces.learn()
    stops = np.cumsum([len(u) for u in used])
    bad = sums(pieces.counts[3][np.concatenate(used)], stops) > 0
    used = [u[:0] if b else u for u, b in zip(used, bad.tolist())]
    flat, stops = np.concatenate(used), np.cumsum([len(u) for u in used])
    totals = [sums(c[flat], stops) for c in pieces.counts[:3]]
    digests = [hashlib.sha256("".join(map(pieces.groups.__getitem__, u.tolist()))[:-1].encode()).hexdigest() if len(u) else "" for u in used]
    first = np.cumsum(pieces.counts[2]) - pieces.counts[2]
    links = pieces.links[ragged(first[flat], pieces.counts[2][flat])]
    pairs, links, often = np.unique(links, return_inverse=True, return_counts=True)
    links = links.astype(np.int32)
    n = len(texts)
    table = [
        pa.array([block] * (n + 1), pa.int64()), pa.concat_arrays([ids, pa.nulls(1, pa.int64())]),
        *[pa.array([*t.tolist(), None], pa.int64()) for t in totals], pa.array([*digests, None], pa.string()),
        pa.array([*np.split(links, np.cumsum(totals[2])[:-1]), None], pa.list_(pa.int32())),
        *[pa.array([None] * n + [v], pa.list_(pa.int64())) for v in (pairs, often)],
    ]
    return pa.RecordBatch.from_arrays(table, [f.split()[0] for f in ALIGNED.split(", ")])


@lru_cache(maxsize=1)
def loaded(byte_level: str, pieces: bytes) -> Aligner:
    """Kept for the next task of the same worker."""
    return Aligner(byte_level, pieces)


def align(spark: SparkSession, docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The rows of ``align_block`` for all of ``docs``, written and read back."""
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))  # a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        pieces = Pieces(loaded(*files.value))
        blocks = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for a, b, _, _ in slices(batch.column(1), BLOCK_BYTES):
                if len(pieces.groups) > MOST_PIECES:  # start afresh, to bound memory
                    pieces = Pieces(pieces.aligner)
                yield align_block(pieces, next(blocks), batch.column(0)[a:b], batch.column(1)[a:b].to_pylist())

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED), spark, "token_links")


def score_block(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum what is known of the corpus-wide pairs over the links of each text of a block."""
    order = np.argsort(pairs.column("place").to_numpy())
    total, best = (pairs.column(c).to_numpy()[order] for c in ("total", "best"))
    links = texts.column("links").combine_chunks()
    flat, stops = links.flatten().to_numpy(), np.cumsum(texts.column("n_groups").to_numpy())
    found = [sums(c[flat], stops) for c in (best, total)]
    kept = texts.select(["doc_id", *COUNTS])
    return pa.table([*kept.columns, kept.column("n_groups"), *map(pa.array, found), texts.column("groups_sha256")],
                    [*kept.column_names, "n_links", "n_best", "count_sum", "groups_sha256"])


def token_links(spark: SparkSession, docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of each text by a byte-level tokenizer (A) and one of sentence pieces (B) line up.

    Both see the text after one space.  Byte positions where a token of A
    and one of B end cut the text into groups; the two tokens that end
    there are linked.  Columns: doc_id, n_a, n_b, n_groups, n_links,
    n_best (links of the pair that is the most frequent of its B token in
    the corpus, ties included), count_sum (how often the pairs occur in
    the corpus, over all links), groups_sha256 of ``a1,a2|b1;a3|b2`` with
    the token ids of each group.

    Null and empty texts, and texts that either tokenizer changes, have
    no tokens: zeros and an empty digest.  Every row of ``docs`` gives one
    row, also if its doc_id is null or repeated.

    ``byte_level_file`` (JSON) and ``piece_file`` (model) are read where
    this is called.  Pairs are counted per block of texts before they are
    shuffled, and the totals go back to the blocks that hold the pair.
    """
    aligned = align(spark, docs, byte_level_file, piece_file)
    listed = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p"))
    listed = listed.select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n")).repartition("pair")
    totals = listed.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    places = listed.join(known, "pair").select("block", "place", "total", "best")
    texts = aligned.toDF(*aligned.columns).where("pairs is null").select("block", "doc_id", *COUNTS, "groups_sha256", "links")
    return texts.groupBy("block").cogroup(places.groupBy("block")).applyInArrow(
        score_block, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
