"""Benchmark passages in training text, found with a generalised suffix automaton.

The automaton of all test items accepts every run of words that occurs
in any item.  A document's words are streamed through it; the length of
the longest match that ends at each word tells which words lie in a
passage of ``window`` or more words taken from an item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.storage import materialize

WINDOW = 10
#: Words of items in one automaton; more items are searched in further blocks.
BLOCK_WORDS = 200_000

#: ASCII letters and digits, and all other characters beyond ASCII, make up words.
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Lower-case (ASCII only) words as UTF-8."""
    return (text or "").encode().translate(_TO_WORDS).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of several items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.short: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for name, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
                self.items[state].add(name)
            if 0 < len(words) < window:
                self.short[state].append((len(words), name))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.items[self.link[state]] |= self.items[state]
        self.least = min([window, *(n for found in self.short.values() for n, _ in found)])

    def _new(self, length: int, arrows: dict[bytes, int], link: int) -> int:
        self.next.append(arrows)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for exactly ``state``'s longest run and ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """(word spans inside an occurrence of a window, items with one).

        Items shorter than the window count where they occur whole.
        """
        arrows, link, length, least, window = self.next, self.link, self.length, self.least, self.window
        state = size = 0
        spans: list[tuple[int, int]] = []
        names: set[str] = set()

        def add(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))

        for i, word in enumerate(words, 1):
            to = arrows[state].get(word)
            if to is None:
                while to is None and state:
                    state = link[state]
                    to = arrows[state].get(word)
                size = length[state]
                if to is None:
                    continue
            state = to
            size += 1
            if size >= least:
                at = state
                if size >= window:
                    while length[link[at]] >= window:
                        at = link[at]
                    add(i - window, i)
                    names |= self.items[at]
                if self.short:
                    at = state
                    while at > 0:
                        for n, name in self.short.get(at, ()):
                            if n <= size:
                                add(i - n, i)
                                names.add(name)
                        at = link[at]
        return spans, names


def item_blocks(items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> Iterator[ItemAutomaton]:
    """Automata over all items, each of about ``block_words`` words at most.

    Items are streamed to the driver, which holds one block at a time.
    Items without text or words match nothing; an item without an id goes
    by an empty one.
    """
    block, size = [], 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = words_of(row[1])
        if block and size + len(words) > block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        if words:
            block.append((row[0], words))
            size += len(words)
    yield ItemAutomaton(block, window)


SPANS = "array<struct<start:bigint,end:bigint>>"


def find_items(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, text_hash, n_words, spans, items) of each document.

    ``spans`` are runs of words (end exclusive) taken from test items and
    ``items`` the ids of those items, in order.  Documents without words,
    null texts included, have none.  Rows repeated whole give one row if
    the items need more than one block, since what the blocks find is then
    brought together by doc_id and text_hash.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text"))
    parts = []
    for automaton in item_blocks(items, window, block_words):
        shared = spark.sparkContext.broadcast(automaton)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in batches:
                n_words, spans, names = [], [], []
                for text in batch.column(1):
                    words = words_of(text.as_py())
                    found, items = automaton.search(words)
                    n_words.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in found])
                    names.append(sorted(items))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(2), pa.array(n_words, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(names, pa.list_(pa.string())),
                ], ["doc_id", "text_hash", "n_words", "spans", "items"])

        parts.append(docs.mapInArrow(run, f"doc_id bigint, text_hash bigint, n_words bigint, spans {SPANS}, items array<string>"))
    if len(parts) == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def hit_words(spans) -> F.Column:
    """How many words lie in any of the sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(spans, start, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["to"]))).alias("n"), F.greatest(s["to"], x["end"]).alias("to")))["n"]


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters from each span's first word to its last."""
    at = [m.span() for m in WORD.finditer(text)]
    merged: list[list[int]] = []
    for a, b in sorted(spans):
        if merged and merged[-1][1] >= a:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    kept = [0, *(x for a, b in merged for x in (at[a][0], at[b - 1][1])), len(text)]
    return "".join(text[a:b] for a, b in list(pairwise(kept))[::2])


def remove_items(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """``docs`` without the passages of test items.

    Passages of ``window`` or more words are cut out of the text; a
    document goes as a whole if more than ``max_share`` of its words lie
    in them.  Other columns stay as they are.  Rows without a doc_id and
    different texts under one doc_id are each cut by their own passages.
    """
    found = find_items(spark, docs, items, window).where("size(spans) > 0")
    found = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.max("n_words").alias("_n"), F.max("spans").alias("_spans"))
    found = materialize(found, spark, "passages")
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash"))
    joined = docs.select(F.struct("*").alias("row")).join(found, same, "left").where(
        F.col("_spans").isNull() | (hit_words(F.col("_spans")) <= max_share * F.col("_n")))

    @F.udf("string", useArrow=True)
    def cut(text, spans):
        return cut_words(text, [(s["start"], s["end"]) for s in spans])

    touched = joined.where("_spans is not null").select(F.col("row").withField("text", cut("row.text", "_spans")).alias("row"))
    return joined.where("_spans is null").select("row").union(touched).select("row.*")
