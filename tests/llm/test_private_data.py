"""Plain spans against Python's regular expressions; added spans on planted cases.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random
import re

from voltaic.llm import private_data as p

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(n):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(n))) % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            n = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                  "card": 13 <= len(n) <= 19 and luhn(n), "phone": 9 <= len(n) <= 15}[kind]
            if ok:
                yield kind, m.start(), m.end()


def made_up_texts():
    rng = random.Random(11)
    bits = ["a.b@c.de", "x@y", "a@b.c@d.e_f@g.hi", "1.2.3.4", "0001.255.0.09", "1.2.3.256", "5.6.7.8.9.10.11.12", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+1 (555) 010-9999", "+12", "+44 20.7946-0000 ", "é", "😀", " ", ".", "-", "12", "@", "+", "日本 ", "\n", "378282246310005"]
    return [None, "", "a." * 3000 + "@x.y", "q@" + "a." * 6000 + "b", "9" * 5000, *("".join(rng.choice(bits) for _ in range(rng.randint(1, 30))) for _ in range(300))]


def test_plain_spans_equal_the_patterns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id bigint, text string, kind string")
    got = docs.select("doc_id", p.plain_spans(p.F.coalesce("text", p.F.lit(""))).alias("s")).collect()
    for r in got:
        assert [(s.kind, s.start, s.end) for s in r.s] == list(plain_spans(texts[r.doc_id])), texts[r.doc_id]


def test_numbers_side_by_side_are_added(spark):
    rng = random.Random(2)

    def card():
        n = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        return next(n + d for d in "0123456789" if luhn(n + d))

    rows = [(i, f"pay with {card()} please") for i in range(60)] + [(100 + i, f"order {rng.randrange(10**15, 10**16)} came") for i in range(60)]
    twice = f"é {card()} {card()} end"
    rows += [(500, twice), (501, None)]
    found = {r.doc_id: r for r in p.find_private_data(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(found) == len(rows)
    assert [(s.start, s.end) for s in sorted(found[500].added, key=lambda s: s.start)] == [(2, 18), (19, 35)]
    assert found[501].plain == found[501].added == []


def test_every_proposal_counts_for_the_threshold(spark):
    schema = "doc_id bigint, m string, known boolean, " + ", ".join(f"{c} double" for c in p.FEATURES)
    many = spark.range(30_000).selectExpr("id", "'x'", "id % 2 = 0", "3D", "if(id % 2 = 0, 16D, 12D)", *["0D"] * (len(p.FEATURES) - 2)).toDF(*[c.split()[0] for c in schema.split(", ")])
    pick = p.F.xxhash64("doc_id", "m")
    late = many.orderBy(pick.desc()).limit(6_000).select("doc_id", "m", (p.F.col("known") & p.F.lit(False)).alias("known"), *p.FEATURES)
    early = many.orderBy(pick).limit(24_000)
    _, threshold = p.fit_judge(early.union(late))
    assert threshold == 1.0  # a fifth of the likely ones are wrong, all of them late in the order


def test_empty_table(spark):
    assert p.find_private_data(spark, spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
