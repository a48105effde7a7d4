"""Counts against a word-by-word restatement, decoding against all label sequences."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np

from voltaic.llm import line_quality as q

TEXT = "doc_id bigint, text string, score double"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    twice = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(twice) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice), failed)


def made_up_texts():
    rng = random.Random(1)
    odd = [None, "", " \n\t", "a", "\n\n", "x \n x \n x ", "é ü b c " * 9, "a b " * 40, "one\x0btwo\x0cthree\r\n" * 12]
    return odd + ["".join(rng.choice(["a", "bb", "ñ", "#", "日本", " ", " ", "\n", "\t"]) for _ in range(rng.randint(1, 400))) for _ in range(200)]


def test_counts_equal_the_plain_restatement(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], TEXT)
    field = q.LineField(np.zeros((len(q.FEATURES), 2)), np.zeros((2, 2)))
    for r in q.judge(docs, field).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id]), texts[r.doc_id]


def test_decoding_finds_the_best_label_sequence():
    rng = np.random.default_rng(3)
    text = np.repeat([0, 2, 5], [4, 1, 6])
    features, field = rng.normal(size=(11, 3)), q.LineField(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    got = field.decode(text, features)
    for t in (0, 2, 5):
        x, y = features[text == t] @ field.weights, got[text == t]
        value = lambda s: sum(x[i, v] for i, v in enumerate(s)) + sum(field.steps[a, b] for a, b in itertools.pairwise(s))
        assert abs(value(y) - max(map(value, itertools.product((0, 1), repeat=len(x))))) < 1e-9


def test_empty_tables_and_no_labels(spark):
    docs, labels = spark.createDataFrame([], TEXT), spark.createDataFrame([], "doc_id bigint, quality int")
    field = q.fit_field(docs, labels)
    assert q.judge(docs, field).count() == 0
    one = spark.createDataFrame([(1, "plain words " + " ".join(map(str, range(30))), 1.0)], TEXT)
    assert q.judge(one, field).first().kept


def test_held_out_documents_are_told_apart(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    field = q.fit_field(docs, labels.where("doc_id % 2 = 0"))
    held = q.judge(docs, field).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    good = [r.kept for r in held if r.quality == 1]
    assert sum(good) >= 0.97 * len(good)
    assert sum(r.kept == bool(r.quality) for r in held) >= 0.95 * len(held)


def test_rows_stay_or_go_by_their_own_text(spark):
    """Also rows without doc_id and repeated ones; other columns, whatever their name, come along."""
    good, field = "plain words " + " ".join(map(str, range(30))), q.LineField(np.outer(np.eye(len(q.FEATURES))[0], [0.0, 1.0]), np.zeros((2, 2)))
    rows = [(None, good, "a"), (1, good, "b"), (1, good, "b"), (1, "short", "c"), (2, None, "d"), (3, "", None)]
    kept = q.keep_content(spark.createDataFrame(rows, "doc_id bigint, text string, _id string"), field)
    assert kept.columns == ["doc_id", "text", "_id"]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(rows[:3], key=repr)
