"""Quality rules: a conditional random field tells content lines from boilerplate.

Every line of a text gets a few surface features.  A linear-chain
conditional random field scores the two labels of each line and the
steps between neighbouring lines; Viterbi decoding picks the best label
sequence.  A document stays if enough of its words are in content lines
and if it passes two plain rules (long enough, not mostly repetition).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.textarrays import IS_SPACE, RollingHash, SYMBOL_VALUE, mix, owner, runs, slices, totals

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT_SHARE = 0.5


def _bytes_in(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


IS_SYMBOL = _bytes_in("#*$%&|<>")
IS_UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
IS_DIGIT = _bytes_in("0123456789")
IS_MARK = _bytes_in("!?{}[]=_~^\\@")
IS_STOP = _bytes_in(".:;,")
#: A UTF-8 byte that begins a character.
IS_CHAR = (np.arange(256) & 0xC0) != 0x80
FEATURES = ("one", "symbols", "upper case", "digits", "marks", "stops", "word length", "few words", "repeated line", "repeated words", "echoes")


@dataclass
class Measures:
    """Per text: the rule counts.  Per line with a word, in order: its text, words and features."""

    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    repeated_lines: np.ndarray
    repeated_words: np.ndarray
    line_text: np.ndarray
    line_words: np.ndarray
    features: np.ndarray


def measure(data: np.ndarray, offsets: np.ndarray) -> Measures:
    """Count words, symbols and repetition in each text of a slice."""
    n = len(offsets) - 1
    inside = ~IS_SPACE[data]
    hashes = RollingHash(SYMBOL_VALUE[data])
    starts, ends = runs(inside, offsets)
    text_of = owner(offsets, starts)
    words = np.bincount(text_of, minlength=n)

    word = hashes.of(starts, ends)
    echo = np.append(False, (word[1:] == word[:-1]) & (text_of[1:] == text_of[:-1]))[: len(word)]
    repeated = np.zeros(len(starts), bool)
    last = len(starts) - REPEAT_WINDOW + 1
    if last > 0:
        window = np.zeros(last, np.uint64)
        for j in range(REPEAT_WINDOW):
            window = (window + word[j : j + last]) * np.uint64(0x9E3779B97F4A7C15)
        window = mix(window) ^ mix(text_of[:last].astype(np.uint64) + np.uint64(1))
        whole = text_of[:last] == text_of[REPEAT_WINDOW - 1 :]
        ordered = np.sort(window[whole])
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            hit = np.flatnonzero(whole & np.isin(window, twice))
            edge = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edge, hit, 1)
            np.add.at(edge, hit + REPEAT_WINDOW, -1)
            repeated = np.cumsum(edge[:-1]) > 0

    first, end = runs(data != 10, offsets)
    filled = totals(inside, first, end)
    first, end, filled = first[filled > 0], end[filled > 0], filled[filled > 0]
    line_text = owner(offsets, first)
    key = hashes.of(first, end) ^ mix(line_text.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False

    w0, w1 = np.searchsorted(starts, first), np.searchsorted(starts, end)
    line_words = w1 - w0
    chars = np.maximum(totals(inside & IS_CHAR[data], first, end), 1)
    share = lambda table: np.minimum(10 * totals(table[data], first, end) / chars, 5)
    features = np.column_stack([
        np.ones(len(first)), share(IS_SYMBOL), share(IS_UPPER), share(IS_DIGIT), share(IS_MARK), share(IS_STOP),
        np.minimum(chars / line_words, 20) / 10, 1 / line_words, again, totals(repeated, w0, w1) / line_words,
        np.minimum(10 * totals(echo, w0, w1) / line_words, 5),
    ]) if len(first) else np.zeros((0, len(FEATURES)))
    per_text = lambda flags: totals(flags, offsets[:-1], offsets[1:])
    return Measures(
        words, per_text(inside & IS_CHAR[data]), per_text(IS_SYMBOL[data]), np.bincount(line_text[again], minlength=n),
        np.bincount(text_of[repeated], minlength=n), line_text, line_words, features)


@dataclass
class LineField:
    """A linear-chain conditional random field with labels 0 (boilerplate) and 1 (content)."""

    weights: np.ndarray  # feature x label
    steps: np.ndarray  # label x next label

    @staticmethod
    def _columns(line_text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The t-th lines of all sequences that are long enough, longest first, for t = 0, 1, ..."""
        first = np.flatnonzero(np.concatenate(([True], line_text[1:] != line_text[:-1]))) if len(line_text) else np.zeros(0, int)
        sizes = np.diff(np.append(first, len(line_text)))
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        for t in range(sizes.max(initial=0)):
            yield first[: np.searchsorted(-sizes, -t)] + t, sizes

    def decode(self, line_text: np.ndarray, features: np.ndarray) -> np.ndarray:
        """The most probable label of each line (Viterbi); a tie goes to boilerplate."""
        score = features @ self.weights
        came, label = np.zeros(score.shape, np.int8), np.zeros(len(score), np.int8)
        columns = [at for at, _ in self._columns(line_text)]
        for at in columns[1:]:
            ways = score[at - 1][:, :, None] + self.steps
            came[at] = ways.argmax(axis=1)
            score[at] += ways.max(axis=1)
        last = np.append(line_text[1:] != line_text[:-1], True) if len(line_text) else np.zeros(0, bool)
        label[last] = score[last].argmax(axis=1)
        for at in columns[:0:-1]:
            label[at - 1] = came[at, label[at]]
        return label

    @classmethod
    def fit(cls, line_text: np.ndarray, features: np.ndarray, label: np.ndarray, turns: int = 300, ridge: float = 1e-4) -> LineField:
        """Maximum conditional likelihood by forward-backward and adaptive gradient steps."""
        field = cls(np.zeros((features.shape[1], 2)), np.zeros((2, 2)))
        if not len(label):
            return field
        columns = [at for at, _ in cls._columns(line_text)]
        one_hot = np.eye(2)[label]
        follows = np.concatenate([*columns[1:], np.zeros(0, int)]).astype(int)
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[follows - 1], label[follows]), 1)
        size = [np.full_like(field.weights, 1e-8), np.full_like(field.steps, 1e-8)]
        for _ in range(turns):
            emit = features @ field.weights
            ahead, back = emit.copy(), np.zeros_like(emit)
            for at in columns[1:]:
                ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + field.steps, axis=1)
            for at in columns[:0:-1]:
                back[at - 1] = np.logaddexp.reduce(field.steps + (emit[at] + back[at])[:, None, :], axis=2)
            both = ahead + back
            belief = np.exp(both - np.logaddexp.reduce(both, axis=1, keepdims=True))
            pair = ahead[follows - 1][:, :, None] + field.steps + (emit[follows] + back[follows])[:, None, :]
            pair = np.exp(pair - np.logaddexp.reduce(pair.reshape(-1, 4), axis=1)[:, None, None])
            slopes = (features.T @ (one_hot - belief) / len(label) - ridge * field.weights,
                      (seen - pair.sum(axis=0)) / len(label) - ridge * field.steps)
            for value, slope, total in zip((field.weights, field.steps), slopes, size):
                total += slope**2
                value += 0.5 * slope / np.sqrt(total)
        return field


def fit_field(docs: DataFrame, labels: DataFrame, max_documents: int = 3000) -> LineField:
    """Fit the field on at most ``max_documents`` documents with a quality label.

    Every line takes the label of its document.  Only line features leave
    the executors.  Without any labelled document all lines are content.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("_good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).withColumnRenamed("doc_id", "_id")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", F.col("_good").cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column(1).to_numpy()
            for a, b, data, offsets in slices(batch.column(0)):
                m = measure(data, offsets)
                length = np.bincount(m.line_text, minlength=b - a)
                x = m.features.astype(np.float32)
                cut = np.cumsum(length)[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p.tobytes() for p in np.split(x, cut)], pa.binary()), pa.array(good[a:b], pa.int32())], ["x", "good"])

    found = [(np.frombuffer(r.x, np.float32).reshape(-1, len(FEATURES)), r.good) for r in rows.mapInArrow(run, "x binary, good int").collect()]
    found = sorted((f for f in found if len(f[0])), key=lambda f: (f[0].tobytes(), f[1]))
    if not found:
        return LineField(np.outer(np.eye(len(FEATURES))[0], [0.0, 1.0]), np.zeros((2, 2)))
    sizes = [len(x) for x, _ in found]
    return LineField.fit(np.repeat(np.arange(len(found)), sizes), np.concatenate([x for x, _ in found]).astype(float),
                         np.repeat([int(y) for _, y in found], sizes))


RESULT = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "base_failed boolean, content_share double, kept boolean")


def judge(docs: DataFrame, field: LineField, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """One row per document with its counts, content share and verdict.

    A null or empty text has no words and fails the plain rules.  Lines
    are split at line feeds; those without a word take no part.  Repeated
    rows are judged one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, columns in verdicts(batch.column(1), field, min_content_share):
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *columns], [c.split()[0] for c in RESULT.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RESULT)


def verdicts(texts: pa.Array, field: LineField, min_content_share: float) -> Iterator[tuple[int, int, list[pa.Array]]]:
    """(first row, row after the last, the columns of RESULT after doc_id) for stretches of ``texts``."""
    for a, b, data, offsets in slices(texts):
        m = measure(data, offsets)
        label = field.decode(m.line_text, m.features)
        content = np.bincount(m.line_text, weights=m.line_words * label, minlength=b - a) / np.maximum(m.words, 1)
        failed = (m.words < MIN_WORDS) | (100 * m.repeated_words > MAX_REPEAT_PERCENT * m.words)
        counts = [pa.array(x.astype(np.int64)) for x in (m.words, m.word_chars, m.symbols, m.repeated_lines, m.repeated_words)]
        yield a, b, [*counts, pa.array(failed), pa.array(content), pa.array(~failed & (content >= min_content_share))]


def keep_content(docs: DataFrame, field: LineField, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """The documents that pass, with all their columns.

    Each row is judged where it is read, so repeated rows and rows without
    doc_id stay if their text is good, and no text is shuffled.
    """
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, columns in verdicts(batch.column(place), field, min_content_share):
                yield batch.slice(a, b - a).filter(columns[-1])

    return docs.mapInArrow(run, docs.schema)
