"""Rates against their targets, and the classifier on held-out documents."""

from __future__ import annotations

import random

from voltaic.llm import source_mixing as m


def test_expected_tokens_meet_the_targets(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        a, b = rng.random() ** 3, rng.random()
        rows.append((i, rng.randrange(0, 900), [1 - a, a * b, a * (1 - b)]))
    scored = spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint, posterior array<double>")
    targets = [0.9, 0.07, 0.03]
    steps = m.fit_rates(scored, targets)
    rates = {r.doc_id: r.rate for r in scored.withColumn("rate", m.rate(m.F.col("posterior"), steps)).collect()}
    total = sum(n for _, n, _ in rows)
    assert min(rates.values()) >= 0
    for k, t in enumerate(targets):
        assert abs(sum(n * p[k] * rates[i] for i, n, p in rows) / total - t) < 0.003
    assert len(steps) <= 10


def test_targets_out_of_reach_end_early(spark):
    scored = spark.createDataFrame([(i, 10, [1.0, 0.0]) for i in range(9)], "doc_id bigint, n_tokens bigint, posterior array<double>")
    steps = m.fit_rates(scored, [0.8, 0.2])
    assert len(steps) == 1
    assert abs(scored.select(m.rate(m.F.col("posterior"), steps)).first()[0] - 0.8) < 1e-6


def test_held_out_documents_get_their_domain(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    kinds = m.kinds(labels)
    scored = m.domain_posteriors(spark, docs, kinds.where("doc_id % 2 = 0"), list(m.TARGETS))
    rows = scored.join(kinds.where("doc_id % 2 = 1"), "doc_id").collect()
    right = [max(range(3), key=r.posterior.__getitem__) == list(m.TARGETS).index(r.domain) for r in rows]
    assert sum(right) > 0.85 * len(right)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "some words", "x"), (None, "w", "x")], "doc_id bigint, text string, rate string")
    none = spark.createDataFrame([], "doc_id bigint, domain string")
    assert m.mix(spark, docs, none).count() == 4
    assert m.mixing_rates(spark, docs.limit(0), none).count() == 0
    one = spark.createDataFrame([(3, "good")], "doc_id bigint, domain string")
    assert {r.doc_id for r in m.mix(spark, docs, one).collect()} == {1, 2, 3, None}
