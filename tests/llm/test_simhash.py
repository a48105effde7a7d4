"""Fingerprints and groups against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from voltaic.llm import simhash as s
from voltaic.llm.graph import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    root = {n: n for n in nodes}
    for a in sorted(nodes):
        stack = [a] if root[a] == a else []
        while stack:
            x = stack.pop()
            for y in nodes:
                if root[y] > a and near(x, y):
                    root[y] = a
                    stack.append(y)
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("ab cd Éf gh ij KL mn".split()) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts = [None, "", " ", *base, *base[:20], *(t + " tail" for t in base), "w " * 50_000]
    ids = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id bigint, text string, component int")
    want = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    root = components(ids, lambda a, b: (want[a] ^ want[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in s.near_duplicates(spark, docs).collect()}
    assert got == {i: (want[i], root[i]) for i in ids}
    assert len(set(root.values())) < len(ids) - 20
    assert {r.doc_id for r in s.keep_first(spark, docs).collect()} == set(root.values())


def test_tree_search_equals_all_pairs():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 40).astype(np.uint64).repeat(12)
    for _ in range(3):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
    prints = np.unique(prints)
    bucket = (prints >> np.uint64(60)).astype(np.int64)
    order = np.lexsort((s.gray_rank(prints), bucket))
    bucket, prints = bucket[order], prints[order]
    near = lambda a, b: bucket[a] == bucket[b] and int(prints[a] ^ prints[b]).bit_count() <= 4
    assert s.close_sets(bucket, prints, 4).tolist() == list(components(range(len(prints)), near).values())


def test_components_of_chains_and_empty_graphs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (95, 100), (7, 7), (None, 3)]
    found = connected_components(spark, spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}
    assert connected_components(spark, spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_empty_table(spark):
    assert s.near_duplicates(spark, spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
