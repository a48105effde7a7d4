"""Aligned tokens against whole texts encoded one by one and cut by decoded bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from voltaic.llm import token_alignment as t

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def aligner():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        return t.Aligner(a.read(), b.read())


def groups_of(known, text):
    """[(A ids, B ids)] of each group; none if the bytes don't come back."""
    if not text:
        return []
    sides = []
    for ids, table in ((known.a.encode(" " + text, add_special_tokens=False).ids, known.bytes_a), (known.b.encode(text), known.bytes_b)):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return []
        sides.append(dict(zip(np.cumsum([len(table[i]) for i in ids]).tolist(), ids)))
    found, group = [], ([], [])
    for end in sorted({*sides[0], *sides[1]}):
        for side, ids in zip(sides, group):
            if end in side:
                ids.append(side[end])
        if end in sides[0] and end in sides[1]:
            found.append(group)
            group = ([], [])
    return found


def made_up_texts():
    rng = random.Random(3)
    parts = ["the", "Grüße", " ", "  ", "\n", "\n\n", "\t", "👍🏽", "日本語", "１ﬁ", "don't", "'s", "<|endoftext|>", "<s>", "<0x0A>", "\x00", "é", " ", "\r\n", "12,5", "};", "a" * 300]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(120)]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(120)]
    return [None, "", " ", "\n", "a▁b", "a ▁ b", " lead", "trail ", "x y " * 30_000, " " * 1000, *texts, *texts[:20]]


def test_groups_and_counts_equal_plain_encoding(spark):
    texts, known = made_up_texts(), aligner()
    want = [groups_of(known, x) for x in texts]
    pairs = Counter((a[-1], b[-1]) for g in want for a, b in g)
    most = Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i if i else None, x, 1) for i, x in enumerate(texts)], "doc_id bigint, text string, block int").repartition(3)
    got = {r.doc_id or 0: r for r in t.token_links(spark, docs, *FILES).collect()}
    assert len(got) == len(texts) and not want[texts.index("a▁b")]
    for i, groups in enumerate(want):
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        assert tuple(got[i])[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links), digest), texts[i]


def test_spans_agree_with_decoded_bytes():
    known = aligner()
    for text in filter(None, made_up_texts()):
        if found := known.tokens(" " + text):
            ids_a, ends_a, ids_b, ends_b = found
            assert np.array_equal(ends_a, np.cumsum(known.sizes_a[ids_a])) and np.array_equal(ends_b, np.cumsum(known.sizes_b[ids_b]))


def test_a_block_lists_only_pairs_of_its_own_texts():
    pieces, texts = t.Pieces(aligner()), ["one two two", "three"]
    for block, text in enumerate(texts):
        links = Counter(a[-1] << 32 | b[-1] for a, b in groups_of(pieces.aligner, text))
        *_, pairs, counts = t.align_block(pieces, block, pa.array([1]), [text]).to_pylist()[-1].values()
        assert dict(zip(pairs, counts, strict=True)) == links


def test_empty_table(spark):
    assert t.token_links(spark, spark.createDataFrame([], "doc_id bigint, text string"), *FILES).count() == 0
