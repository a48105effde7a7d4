"""Mined negatives against a comparison of all pairs, and the interval bound itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from voltaic.llm import hard_negatives as h

SCHEMA = "vec_id bigint, label int, embedding array<float>, row int"


def by_all_pairs(rows, anchor, k):
    sound = [(i, l, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, l, v in rows
             if l is not None and v is not None and None not in v and np.isfinite(v).all()]
    found = []
    for n, (i, l, v) in enumerate(sound):
        if not anchor(i):
            continue
        scored = sorted((-int(v[: len(w)] @ w[: len(v)]), j, m, o) for o, (j, m, w) in enumerate(sound) if o != n)
        for p, pid, _, _ in [s for s in scored if s[2] == l][:k]:
            band = [s for s in scored if s[2] != l and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            found += [(i, pid, r + 1, s[1], -p, -s[0]) for r, s in enumerate(band)]
    return sorted(found)


@pytest.mark.parametrize("width", [3, 64, 100])
def test_negatives_equal_all_pairs(spark, width, monkeypatch):
    monkeypatch.setattr(h, "BLOCK_BYTES", 8 * width * 70)  # several blocks of rows and of anchors
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(12, width))
    near = centres[rng.integers(0, 12, 400)] + 0.6 * rng.normal(size=(400, width))
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    rows = [(int(i), int(l), v.tolist()) for i, l, v in zip(rng.permutation(2000), rng.integers(0, 3, 400), near)]
    rows += [(5000 + i, l, v) for i, (_, l, v) in enumerate(rows[:40])]  # ties
    rows += [rows[0], rows[0], (6001, None, rows[1][2]), (6002, 1, None), (6003, 1, [None] * width), (6004, 1, [float("nan")] * width),
             (6005, 1, [float("inf")] * width), (6006, 1, []), (6007, 2, [0.0] * width), (6008, 1, rows[2][2][:2])]
    got = h.hard_negatives(spark, spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), h.F.col("vec_id") % 4 == 0).collect()
    want = by_all_pairs(rows, lambda i: i % 4 == 0, 5)
    assert sorted(map(tuple, got)) == want and len(want) > 500


def test_scores_lie_in_their_intervals():
    rng = np.random.default_rng(1)
    x = np.floor(256 * rng.normal(size=(500, 64))).astype(np.int64)
    bits, align, rest = h.one_bit_codes(x)
    block = h.Block(np.arange(500), np.arange(500), np.zeros(500), x, bits.reshape(500, h.CODES, -1).view(np.uint64), align, rest)
    widths = []

    def keep(low, high):
        assert (low <= x @ x[7]).all() and (x @ x[7] <= high).all()
        widths.append((high - low).mean())
        return np.ones(500, bool)

    assert len(block.in_reach(x[7], np.arange(500), keep)) == 500
    assert widths == sorted(widths, reverse=True) and widths[-1] < widths[0] / 2


def test_empty_table(spark):
    assert h.hard_negatives(spark, spark.createDataFrame([], SCHEMA), h.F.lit(True)).count() == 0
