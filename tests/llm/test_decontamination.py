"""Hits against a search for every window at every word."""

from __future__ import annotations

import random
import re

from voltaic.llm import decontamination as d


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        w = plain_words(item)
        for i in range(max(1, len(w) - 9) if w else 0):
            window = w[i : i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_hits_equal_the_plain_search(spark):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["a", "B", "c", "é", "1"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 6, 10, 11, 14]))) for i in range(3, 12) if i != 4] + [(20, None), (21, "--"), (22, some(30)), (22, some(12))]
    items = [(i, t) for i, t in items if not t or len(t.split()) > 2]
    texts = [None, "", "...", *(some(rng.randint(1, 120)) for _ in range(60)), *(f"x {t}, y; {t}" for _, t in items if t)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, items int")
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    want = {i: plain_hits(t, items) for i, t in enumerate(texts)}
    for block in (d.BLOCK_WORDS, 20):
        found = d.find_items(spark, docs, tests, block_words=block).withColumn("hit", d.hit_words(d.F.col("spans")))
        assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found.collect()} == want


def test_passages_are_cut_and_mostly_copied_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rest = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"{rest}. {item.upper()}! {rest}", 5), (2, f"so {item}", 6), (3, rest, 7), (4, None, 8)], "doc_id bigint, text string, end int")
    tests = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert sorted(map(tuple, d.remove_items(spark, docs, tests).collect())) == [(1, f"{rest}. ! {rest}", 5), (3, rest, 7), (4, None, 8)]


def test_empty_tables(spark):
    docs, tests = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([], "item_id bigint, text string")
    assert d.find_items(spark, docs, tests).first().spans == []
    assert d.find_items(spark, docs.limit(0), tests).count() == 0


def test_texts_under_one_id_or_none_are_cut_by_their_own_passages(spark):
    item = "one two three four five six seven eight nine ten"
    rest = " ".join(f"w{i}" for i in range(20))
    texts = [(1, f"{rest} {item}"), (1, f"{item} {rest}"), (1, "short"), (None, f"{rest} {item}"), (None, None), (2, f"{rest} {item}"), (2, f"{rest} {item}")]
    docs, tests = spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = [tuple(r) for r in d.remove_items(spark, docs, tests).collect()]
    want = [(1, f"{rest} "), (1, f" {rest}"), (1, "short"), (None, f"{rest} "), (None, None), (2, f"{rest} "), (2, f"{rest} ")]
    assert sorted(found, key=str) == sorted(want, key=str)
