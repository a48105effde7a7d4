"""Near-duplicate lines by a segment-partition edit join.

Two lines within ``max_edits`` edits share one of ``max_edits + 1``
segments of the shorter line unchanged, shifted by a few characters at
most.  Every line is indexed by its segments and probes the index with
the few substrings that can match, for its own length and up to
``max_edits`` less.  Longer lines are indexed in the same way by words,
where a changed word is one edit however long it is, and the limit grows
with the line.  A banded bit-parallel edit distance checks the
candidates.  Linked lines make a class, of which the first line stays.

In a large group of near copies nearly all pairs are close.  So each line
first meets one partner per shared segment; after that only pairs whose
lines are still in different classes are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from voltaic.llm.graph import broadcast_if_small, connected_components
from voltaic.llm.textarrays import IS_SPACE, SYMBOL_VALUE, RollingHash, mix, owner, runs, slices
from voltaic.sources.storage import materialize

MAX_EDITS = 2
#: A few edits change the meaning of shorter lines, so only equal ones count as repeats.
MIN_CHARS = 40
#: From so many words on one changed word makes no new line; each doubling allows one more.
MIN_WORDS = 16
#: A character that is no space.
WORD = r"[^ \t-\r]"
PAIRS_AT_ONCE = 1 << 20
KEYS_AT_ONCE = 1 << 18
KEY_ROWS = "key bigint, line bigint, marks bigint"
WORD_SKETCH = [f"words_{i}" for i in range(4)]
LETTER_SKETCH = [f"letters_{i}" for i in range(4)]
#: Lines a task remembers so as to index a repeated one once.
REMEMBERED = 1 << 19
#: So many numbers of repeated lines are sent to all tasks; with more, the texts are shuffled once.
FEW_LINES = 1_000_000


def segment(length: np.ndarray, i: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the i-th of ``parts`` even segments; longer ones come last."""
    short, extra = length // parts, length % parts
    longer_before = np.maximum(i - (parts - extra), 0)
    return i * short + longer_before, short + (i >= parts - extra)


def probes(max_edits: int) -> np.ndarray:
    """Rows (how much shorter the other line is, segment, shift) of all places where a segment can match."""
    parts = max_edits + 1
    return np.array([
        (less, i, shift) for less in range(parts) for i in range(parts)
        for shift in range(max(-i, less - max_edits + i), min(i, less + max_edits - i) + 1)])


class Sequences:
    """Lines as runs of codes (characters or words), with hashes of any part of them."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        mixed = mix(codes.astype(np.uint64) + np.uint64(1))
        self.hashes, self.starts, self.size = RollingHash(mixed), starts, ends - starts
        parity = np.zeros(len(codes) + 1, np.uint32)
        np.bitwise_xor.accumulate(np.uint32(1) << (mixed & np.uint64(31)).astype(np.uint32), out=parity[1:])
        #: The parity of the count of each of 32 classes of codes; an edit changes two of them at most.
        self.marks = (parity[ends] ^ parity[starts]).astype(np.int64)

    def index(self, max_edits: int, least: int, most: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(line numbers, keys) of the index and the probes.  The lowest bit of a key is set for a probe.

        For pairs whose shorter line has ``least`` codes or more, up to ``most``.
        """
        most = most or int(self.size.max(initial=0))
        some = np.flatnonzero((self.size >= least) & (self.size <= most + max_edits))
        if not len(some):
            return
        parts = max_edits + 1
        less, i, shift = (x[:, None] for x in probes(max_edits).T)
        step = max(1, KEYS_AT_ONCE // len(less))
        for at in range(0, len(some), step):
            lines = some[at : at + step]
            length = self.size[lines] - less
            begin, wide = segment(length, i, parts)
            begin = begin + shift
            ok = (length >= least) & (length <= most) & (begin >= 0) & (begin + wide <= self.size[lines])
            which, line = np.nonzero(ok)
            first = self.starts[lines[line]] + begin[ok]
            key = mix(self.hashes.of(first, first + wide[ok]) + mix((length[ok] * parts + i[which, 0]).astype(np.uint64)))
            yield lines[line], key & ~np.uint64(1) | ((less != 0) | (shift != 0))[which, 0].astype(np.uint64)


def word_edits(n_words: int) -> int:
    """How many words may change in a line, by the words of the shorter one of the pair."""
    return (n_words // MIN_WORDS).bit_length()


def index_lines(max_edits: int, min_chars: int):
    """A mapInArrow function from texts to (key, line, marks).

    Above the 32 bits of ``marks`` stand the edit limit (8 bits) and whether
    the key is one of words; both are the same for all rows of a key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                raw = data.tobytes()
                codes = np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
                char_at = np.zeros(len(data) + 1, np.int64)
                np.cumsum((data & 0xC0) != 0x80, out=char_at[1:])
                a, b = runs(data != 10, offsets)
                long = char_at[b] - char_at[a] >= min_chars
                a, b = a[long], b[long]
                names = [xxh64_intdigest(raw[x:y], 42) for x, y in zip(a.tolist(), b.tolist())]
                new = []
                for i, name in enumerate(names):
                    if name not in known:
                        known.add(name)
                        new.append(i)
                if len(known) > REMEMBERED:
                    known.clear()
                if not new:
                    continue
                a, b = a[new], b[new]
                name = np.array(names, np.uint64)[new].view(np.int64)
                letters = Sequences(codes, char_at[a], char_at[b])
                word, stop = runs(~IS_SPACE[data], offsets)
                words = Sequences(RollingHash(SYMBOL_VALUE[data]).of(word, stop), np.searchsorted(word, a), np.searchsorted(word, b))
                bands = [(letters, max_edits, min_chars, None)]
                least = MIN_WORDS
                while least <= words.size.max():
                    bands.append((words, word_edits(least), least, 2 * least - 1))
                    least *= 2
                for lines, *band in bands:
                    found = lines.marks | band[0] << 32 | int(lines is words) << 40
                    for line, key in lines.index(*band):
                        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(name[line]), pa.array(found[line])], ["key", "line", "marks"])

    return run


def by_key(work: Callable[..., Iterator[pa.RecordBatch]]):
    """A mapInArrow function that gives ``work`` the columns of its rows, a key never split.

    The rows are sorted by key; their first columns are key and line.  Keys
    with one row are left out, and so are repeated rows.
    """

    def run_whole(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        group = columns[0] >> 1
        same = group[1:] == group[:-1]
        several = np.flatnonzero(np.concatenate(([False], same)) | np.concatenate((same, [False])))
        order = several[np.lexsort((columns[1][several], columns[0][several]))]
        key, line = columns[0][order], columns[1][order]
        order = order[np.concatenate(([True], (key[1:] != key[:-1]) | (line[1:] != line[:-1])))[: len(order)]]
        if len(order):
            yield from work(*(x[order] for x in columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            if not len(batch):
                continue
            now = [c.to_numpy() for c in batch.columns]
            cut = int(np.searchsorted(now[0], now[0][-1] & ~1))
            if cut or held and held[-1][0][-1] >> 1 != now[0][0] >> 1:
                held.append([x[:cut] for x in now])
                yield from run_whole([np.concatenate(x) for x in zip(*held)])
                held = []
            held.append([x[cut:] for x in now])
        if held:
            yield from run_whole([np.concatenate(x) for x in zip(*held)])

    return run


def meetings(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first rows of the groups, their sizes, how many rows each row meets).

    Two lines meet under a key if at least one of them is indexed by it:
    each row meets the indexed rows before it, which come first.
    """
    group = key >> 1
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    size = np.diff(np.append(first, len(key)))
    place = np.arange(len(key)) - np.repeat(first, size)
    return first, size, np.minimum(place, np.repeat(np.add.reduceat(1 - (key & 1), first), size))


def may_be_close(marks: np.ndarray, sketch: Sequence[np.ndarray] = ()) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A test of rows a and b: whether their marks, and sketches if given, allow few enough edits."""

    def test(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        edits = marks[a] >> 32 & 255
        near = np.bitwise_count((marks[a] ^ marks[b]) & 0xFFFFFFFF) <= 2 * edits
        if len(sketch):
            some = np.flatnonzero(near)
            flips = sum(np.bitwise_count((x[a[some]] ^ x[b[some]]).view(np.uint64)).astype(np.int64) for x in sketch)
            near[some] = flips <= edits[some] * np.where(marks[a[some]] >> 40, 2, 4)
        return near

    return test


def first_partners(key: np.ndarray, line: np.ndarray, test: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each row the first row it meets that passes ``test``, or -1."""
    first, size, partners = meetings(key)
    start, partner = np.repeat(first, size), np.full(len(key), -1)
    open_rows, turn = np.flatnonzero(partners), 0
    while len(open_rows):
        other = start[open_rows] + turn
        found = test(other, open_rows) & (line[other] != line[open_rows])
        partner[open_rows[found]] = other[found]
        turn += 1
        open_rows = open_rows[~found & (partners[open_rows] > turn)]
    return partner


def shared_keys(key: np.ndarray, line: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of keys under which any two lines may be close."""
    first, size, _ = meetings(key)
    found = first_partners(key, line, may_be_close(marks)) >= 0
    keep = np.flatnonzero(np.repeat(np.logical_or.reduceat(found, first), size))
    if len(keep):
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (key, line, marks)], ["key", "line", "marks"])


def pair_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def first_pairs(key: np.ndarray, line: np.ndarray, marks: np.ndarray, kind: np.ndarray, *sketch: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each line with the first one under a key that may be close to it."""
    partner = first_partners(key, line, may_be_close(marks, sketch))
    some = np.flatnonzero(partner >= 0)
    yield pair_batch(line[partner[some]], line[some])


def open_pairs(key: np.ndarray, line: np.ndarray, marks: np.ndarray, kind: np.ndarray, *sketch: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All pairs that may be close and whose lines are of different classes."""
    first, size, partners = meetings(key)
    start, test = np.repeat(first, size), may_be_close(marks, sketch)
    done = np.concatenate(([0], np.cumsum(partners)))
    at = 0
    while at < len(key):
        to = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS_AT_ONCE, "right")) - 1)
        many = partners[at:to]
        b = np.repeat(np.arange(at, to), many)
        a = np.repeat(start[at:to], many) + np.arange(len(b)) - np.repeat(np.cumsum(many) - many, many)
        apart = kind[a] != kind[b]
        a, b = a[apart], b[apart]
        near = test(a, b)
        yield pair_batch(line[a[near]], line[b[near]])
        at = to


def parities(owners: np.ndarray, codes: np.ndarray, n: int) -> list[pa.Array]:
    """For each of n owners the parity of the count of each of 256 classes of its codes, in four columns."""
    counts = np.bincount(owners * 256 + (mix(codes) & np.uint64(255)).astype(np.int64), minlength=n * 256)
    return [pa.array(x) for x in np.packbits((counts & 1).astype(bool)).view(np.int64).reshape(n, 4).T.copy()]


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line, text) with sketches of the words and of the pairs of neighbouring characters.

    An edit changes two parities of words at most, or four of character pairs.
    """
    for batch in batches:
        for x, y, data, offsets in slices(batch.column(1)):
            word, stop = runs(~IS_SPACE[data], offsets)
            words = parities(owner(offsets, word), RollingHash(SYMBOL_VALUE[data]).of(word, stop), y - x)
            codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
            of = owner(offsets, np.flatnonzero((data & 0xC0) != 0x80))
            same = of[1:] == of[:-1]
            letters = parities(of[1:][same], (codes[:-1] << np.uint64(32) | codes[1:])[same], y - x)
            yield pa.RecordBatch.from_arrays([batch.column(0)[x:y], batch.column(1)[x:y], *words, *letters], ["line", "text", *WORD_SKETCH, *LETTER_SKETCH])


def within(a: Sequence, b: Sequence, most: int) -> bool:
    """Whether at most ``most`` edits turn one text or list of words into the other.

    Bit d of ``alive[e]`` stands for the cell on diagonal d - most of the
    edit table that e edits can reach; a step reads one item of a.
    """
    if abs(len(a) - len(b)) > most:
        return False
    least = min(len(a), len(b))
    same = next((i for i in range(least) if a[i] != b[i]), least)  # equal ends need no edits
    a, b, least = a[same:], b[same:], least - same
    same = next((i for i in range(least) if a[-1 - i] != b[-1 - i]), least)
    a, b = a[: len(a) - same], b[: len(b) - same]
    places: dict[object, int] = defaultdict(int)
    for i, c in enumerate(b):
        places[c] |= 1 << i + most
    band = (1 << 2 * most + 1) - 1
    alive = [(1 << e + 1) - 1 << most & band for e in range(most + 1)]
    for i, c in enumerate(a):
        same = places.get(c, 0) >> i
        before = now = 0
        for e, old in enumerate(alive):
            now = (old & same | before | before >> 1 | now << 1) & band
            alive[e], before = now, old
        if not now:
            return False
    return bool(alive[-1] >> len(b) - len(a) + most & 1)


def alike(a: str, b: str, max_edits: int) -> bool:
    """Whether two lines differ by ``max_edits`` characters, or by few words for their length."""
    x, y = a.encode().split(), b.encode().split()
    most = word_edits(min(len(x), len(y)))
    return most > 0 and within(x, y, most) or within(a, b, max_edits)


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no from 0, text, line: its hash) of all lines with a word."""
    return docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "text")).where(
        F.col("text").rlike(WORD)).withColumn("line", F.xxhash64("text"))


def by_partition(rows: DataFrame) -> DataFrame:
    """``rows`` sorted by key, with the index and the probes of a key in one partition."""
    return rows.repartition(F.shiftright("key", 1)).sortWithinPartitions("key")


class LineJoin:
    """The lines of ``docs`` that may be close to another one, with their keys and texts."""

    def __init__(self, spark: SparkSession, docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS):
        self.max_edits = max_edits
        rows = docs.select("text").mapInArrow(index_lines(max_edits, min_chars), KEY_ROWS)
        self.rows = materialize(by_partition(rows).mapInArrow(by_key(shared_keys), KEY_ROWS), spark, "line_keys")
        asked = broadcast_if_small(self.rows.select("line").distinct())
        texts = lines_of(docs).join(asked, "line", "left_semi").groupBy("line").agg(F.first("text").alias("text"))
        columns = ", ".join(f"{c} bigint" for c in (*WORD_SKETCH, *LETTER_SKETCH))
        self.texts = materialize(texts.mapInArrow(sketched, f"line bigint, text string, {columns}"), spark, "lines")

    def links(self, classes: DataFrame | None = None, work: Callable[..., Iterator[pa.RecordBatch]] = open_pairs) -> DataFrame:
        """(a, b): lines that are alike, of the pairs that ``work`` finds.

        By default these are all pairs whose lines are not in one class of
        ``classes`` (line, class) yet.
        """
        rows = self.rows.join(self.texts.drop("text"), "line").withColumn("class", F.col("line"))
        if classes is not None:
            rows = rows.drop("class").join(broadcast_if_small(classes), "line", "left").withColumn("class", F.coalesce("class", "line"))
        of_words = F.shiftright("marks", 40) > 0
        rows = rows.select("key", "line", "marks", "class", *[F.when(of_words, F.col(w)).otherwise(F.col(c)).alias(w) for w, c in zip(WORD_SKETCH, LETTER_SKETCH)])
        pairs = by_partition(rows).mapInArrow(by_key(work), "a bigint, b bigint").distinct()
        max_edits, texts = self.max_edits, self.texts.select("line", "text")

        @F.udf("boolean", useArrow=True)
        def close(a, b):
            return alike(a, b, max_edits)

        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return both.where(close("text_a", "text_b")).select("a", "b")


def close_lines(spark: SparkSession, docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(a, b): hashes of different lines that are alike, all pairs of them."""
    return LineJoin(spark, docs, max_edits, min_chars).links()


def line_classes(spark: SparkSession, docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(line, class) of lines linked to another one by a chain of lines that are alike."""
    join = LineJoin(spark, docs, max_edits, min_chars)
    classes = connected_components(spark, join.links(work=first_pairs)).toDF("line", "class")
    more = materialize(join.links(classes), spark, "line_links")
    if more.isEmpty():
        return classes
    return connected_components(spark, classes.toDF("a", "b").union(more)).toDF("line", "class")


def repeated_lines(spark: SparkSession, docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, removed: line numbers) of documents with lines seen before.

    Equal lines and lines linked by a chain of small changes make a class;
    its first line by (doc_id, line number) stays, the others are listed.
    Lines of under ``min_chars`` characters are linked to equal ones only.
    Lines without a word, nulls and empty texts take no part.
    """
    classes = line_classes(spark, docs, max_edits, min_chars)
    places = lines_of(docs.where("doc_id is not null")).select("line", "doc_id", "line_no")
    first = places.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
    first = first.join(classes, "line", "left").withColumn("class", F.coalesce("class", "line"))
    kept = first.groupBy("class").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    seen = first.select("line", "class").join(kept, "class").select("line", "kept")
    again = places.join(seen, "line").where(F.struct("doc_id", "line_no") > F.col("kept"))
    return again.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines of these numbers, from 0.

    Spark does this itself: a Python function would hold batches of whole
    texts in further worker processes, once more for each use of the column.
    """
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    return F.transform(F.array(F.split(text, "\n")), rest)[0]  # the text is split once, not for each line


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without repeated lines; a document left without a word goes.

    Other columns stay as they are, and so do texts without such lines.
    """
    found = materialize(repeated_lines(spark, docs, max_edits, min_chars).toDF("_id", "_removed"), spark, "repeated_lines")
    if (found.agg(F.sum(F.size("_removed"))).first()[0] or 0) <= FEW_LINES:
        found = F.broadcast(found)
    joined = docs.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id") == F.col("_id"), "left")
    whole = F.col("_removed").isNull() | F.col("row.text").isNull()
    rest = F.when(~whole, without_lines(F.col("row.text"), F.col("_removed"))).otherwise(F.col("row.text"))
    rows = joined.select(F.col("row").withField("text", rest).alias("row"), whole.alias("whole"))
    return rows.where(F.col("whole") | F.col("row.text").rlike(WORD)).select("row.*")
