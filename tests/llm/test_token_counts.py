"""Totals after a history of changes against a recount of what is left."""

from __future__ import annotations

import os
from collections import Counter

from voltaic.llm.token_counts import TokenTotals, count_tokens
from voltaic.sources.storage import new_run_dir

SCHEMA = "doc_id bigint, source string, lang string, text string, sign int"


def test_totals_follow_changes(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    count = lambda rows: count_tokens(spark, spark.createDataFrame([(*r, 1) for r in rows], SCHEMA), ranks)
    first = [(1, "a", "en", "one two"), (2, "a", "en", "three"), (3, "b", None, None), (4, None, "de", "Grüße " * 500), (None, "a", "en", "lost")]
    second = [(2, "b", "en", "three and more"), (3, "b", None, None), (5, "a", "en", ""), (5, "a", "en", "")]
    store = TokenTotals(spark, new_run_dir(spark, "token_test"))
    assert store.totals().count() == 0
    assert store.apply("1", count(first))
    assert store.apply("2", count(second), spark.createDataFrame([(1,), (2,), (99,), (None,)], "doc_id bigint"))
    assert not store.apply("1", count(first))
    left = {r[0]: r for r in first + second if r[0] not in (None, 1)}
    want = Counter()
    for r in count(left.values()).collect():
        want[r.source, r.lang, "docs"] += 1
        want[r.source, r.lang, "tokens"] += r.n_tokens
    got = {(r.source, r.lang, k): v for r in TokenTotals(spark, store.base).totals().collect() for k, v in (("docs", r.n_docs), ("tokens", r.n_tokens))}
    assert got == dict(want)
