"""Removed bytes against a search for every 50-byte string."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from voltaic.llm import repeated_passages as r


def plain(docs):
    first = {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        for a in range(len(data) - 49):
            first.setdefault(data[a : a + 50], i)
    for i, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for a in range(len(data) - 49):
            if first[data[a : a + 50]] < i:
                gone[a : a + 50] = True
        gone[-1] = False
        rest = bytes(b for b, g in zip(data, gone) if not g)
        yield i, len(data), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), hashlib.sha256(rest).hexdigest()


def made_up_documents():
    rng = random.Random(8)
    some = lambda n: "".join(rng.choice("ab cé") for _ in range(n))
    pool = [some(rng.choice([49, 50, 51, 70, 200])) for _ in range(12)] + ["a" * 120, "ab" * 70, "\0" * 60, "xyz" * 40]
    texts = [None, "", "a" * 300, "short", *("".join(rng.choice(pool)[rng.randint(0, 3) :] + some(rng.randint(0, 9)) for _ in range(rng.randint(1, 6))) for _ in range(60))]
    texts += texts[10:20]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


def test_what_is_left_equals_the_plain_search(spark, monkeypatch):
    docs = made_up_documents()
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, start int")
    assert sorted(map(tuple, r.without_repeats(table).collect())) == sorted(plain(docs))


def test_groups_that_fill_several_shards(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(r, "SHARD_BYTES", 700)
    docs = sorted((i, t) for i, t in made_up_documents() if t)
    ids, texts = pa.array([i for i, _ in docs], pa.int64()), pa.array([t for _, t in docs])
    found = pa.Table.from_batches(list(r.anchors_of([pa.RecordBatch.from_arrays([ids, texts], ["doc_id", "text"])])))
    wanted = {i: [] for i, _ in docs}
    for a, i in zip(*(c.to_pylist() for c in found.columns)):
        wanted[i].append(a)
    rows = pa.RecordBatch.from_arrays([ids, texts, pa.array([wanted[i] for i, _ in docs], pa.list_(pa.int64()))], ["doc_id", "text", "anchors"])
    pieces = pa.Table.from_batches(list(r.stretches([rows]))).sort_by([("anchor", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    batches = [b for at in range(0, len(pieces), 3) for b in pieces.slice(at, 3).to_batches()]
    spans = {i: [] for i, _ in docs}
    for b in r.repeated_spans(batches):
        for i, x, y in zip(*(c.to_pylist() for c in b.columns)):
            spans[i].append((x, y))
    got = {i: (sum(b - a for a, b in r.merge(s)), len(r.merge(s))) for i, s in spans.items()}
    assert got == {i: (n, k) for i, _, n, k, _ in plain(docs)}


def test_suffixes_and_common_prefixes():
    rng = np.random.default_rng(1)
    for data in (rng.integers(97, 99, 900).astype(np.uint8), np.zeros(40, np.uint8), np.frombuffer(b"abcabcabc" * 60, np.uint8)):
        order, raw = r.suffix_array(data), data.tobytes()
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = [0] + [next((k for k in range(30) if raw[a + k : a + k + 1] != raw[b + k : b + k + 1] or b + k >= len(raw) or a + k >= len(raw)), 30) for a, b in zip(order, order[1:])]
        assert r.common_prefixes(data, order, 30).tolist() == shared


def test_suffixes_are_sorted_no_further_than_asked():
    data = np.frombuffer(b"abcabcabd" * 60, np.uint8)
    order, raw = r.suffix_array(data, 20), data.tobytes()
    heads = [raw[i : i + 20] for i in order]
    assert heads == sorted(heads) and sorted(order) == list(range(len(raw)))


def test_empty_table(spark):
    assert r.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
