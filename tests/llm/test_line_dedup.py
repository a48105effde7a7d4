"""Classes of lines against edit distances of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

from voltaic.llm import line_dedup as d


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, text, n):
    for _ in range(min(n, len(text) - 1)):
        i, c = rng.randrange(len(text)), rng.choice("abé日")
        text = rng.choice([text[:i] + text[i + 1 :], text[:i] + c + text[i:], text[:i] + c + text[i + 1 :]])
    return text


def test_bounded_distance_equals_the_full_table():
    rng = random.Random(6)
    for _ in range(3000):
        a = "".join(rng.choice("abé") for _ in range(rng.randint(1, 14)))
        b = changed(rng, a, rng.randint(0, 4)) if a and rng.random() < 0.8 else "ab"
        for most in (0, 1, 2, 3):
            assert d.within(a, b, most) == (edits(a, b) <= most), (a, b, most)


def plain_removed(docs, most, least):
    lines = sorted((i, k, x) for i, t in docs for k, x in enumerate((t or "").split("\n")) if x.strip())
    linked = lambda a, b: a == b or min(len(a), len(b)) >= least and abs(len(a) - len(b)) <= most and edits(a, b) <= most
    root = list(range(len(lines)))
    for a in range(len(lines)):
        stack = [a] if root[a] == a else []
        while stack:
            x = stack.pop()
            for y in range(len(lines)):
                if root[y] > a and linked(lines[x][2], lines[y][2]):
                    root[y] = a
                    stack.append(y)
    out = {}
    for at, (i, k, _) in enumerate(lines):
        if root[at] != at:
            out.setdefault(i, []).append(k)
    return out


def test_removed_lines_equal_all_pairs(spark):
    rng = random.Random(7)
    pool = ["".join(rng.choice("abcdé日 ") for _ in range(rng.randint(9, 24))) for _ in range(20)]
    texts = [None, "", "\n\n", *("\n".join(changed(rng, rng.choice(pool), rng.randint(0, 3)) for _ in range(rng.randint(1, 4))) for _ in range(45))]
    docs = list(zip(rng.sample(range(900), len(texts)), texts))
    table = spark.createDataFrame([(*x, "z") for x in docs], "doc_id bigint, text string, line string")
    want = plain_removed(docs, 2, 12)
    assert {r.doc_id: r.removed for r in d.repeated_lines(spark, table, 2, 12).collect()} == want
    assert len(want) > 15
    kept = {r.doc_id: r.text for r in d.drop_repeated_lines(spark, table, 2, 12).collect()}
    for i, t in docs:
        rest = t and "\n".join(x for k, x in enumerate(t.split("\n")) if k not in want.get(i, ()))
        assert kept.get(i, "gone") == (rest if i not in want or rest.strip() else "gone")


def test_lines_meet_in_many_partitions(spark):
    """Each line of a pair has one letter more or less, so an index row must meet a probe."""
    rng = random.Random(11)
    lines = ["".join(rng.choice("abcdefgh ") for _ in range(60)) for _ in range(40)]
    docs = [(i, x) for i, x in enumerate(lines)] + [(100 + i, x[:30] + "z" + x[30:]) for i, x in enumerate(lines)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = d.repeated_lines(spark, spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.doc_id for r in found) == list(range(100, 140))


def test_short_lines_repeat_only_if_equal(spark):
    docs = [(1, "Share this\n \nold"), (2, "new\nShare this\n "), (3, "Share thus\nold\nold")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    assert {r.doc_id: r.removed for r in d.repeated_lines(spark, table).collect()} == {2: [1], 3: [1, 2]}


def test_changed_words_in_long_lines_equal_all_pairs(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(5, 12)))
    lines = []
    for n in (8, 15, 16, 20, 31, 32, 33, 50, 63, 64, 66, 130):
        base = [word() for _ in range(n)]
        lines.append(base)
        for k in range(1, 6):
            new = list(base)
            for _ in range(k):
                at = rng.randrange(len(new))
                new[at : at + rng.randint(0, 1)] = [word()] * rng.randint(0, 1)
            lines.append(new)
    texts = [" ".join(x) for x in lines]
    found = {frozenset((r.text_a, r.text_b)) for r in named_pairs(spark, texts)}
    want = {frozenset((texts[i], texts[j])) for i, a in enumerate(lines) for j, b in enumerate(lines[:i]) if texts[i] != texts[j] and (
        d.within(texts[i], texts[j], 2) or edits(a, b) <= (min(len(a), len(b)) // 16).bit_length() > 0)}
    assert found == want and len(want) >= 40


def named_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    names = docs.selectExpr("xxhash64(text) as line", "text").distinct()
    pairs = d.close_lines(spark, docs)
    return pairs.join(names.toDF("a", "text_a"), "a").join(names.toDF("b", "text_b"), "b").collect()


def test_empty_table(spark):
    assert d.repeated_lines(spark, spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_texts_meet_their_repeated_lines_in_one_join(spark, monkeypatch, few):
    monkeypatch.setattr(d, "FEW_LINES", few)
    docs = spark.createDataFrame([(1, "one\ntwo"), (2, "two\nthree"), (3, "one"), (4, None), (5, " ")], "doc_id bigint, text string")
    left = d.drop_repeated_lines(spark, docs)
    assert sorted(map(tuple, left.collect())) == [(1, "one\ntwo"), (2, "three"), (4, None), (5, " ")]
    assert left._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1


def test_texts_are_cut_without_python_workers(spark):
    """A Python function in the plan would take a worker process of its own for each use, with batches of whole texts."""
    docs = spark.createDataFrame([(1, "one\ntwo"), (2, "two\n\nthree\none\n"), (2, None), (3, "one\n")], "doc_id bigint, text string")
    left = d.drop_repeated_lines(spark, docs)
    assert "EvalPython" not in left._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, left.collect())) == sorted(map(str, [Row(doc_id=1, text="one\ntwo"), Row(doc_id=2, text="\nthree\n"), Row(doc_id=2, text=None)]))
