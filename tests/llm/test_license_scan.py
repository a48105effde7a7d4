"""Licence paragraphs by family; notices in variants that the classifier was not given."""

from __future__ import annotations

import textwrap

from voltaic.llm import license_scan as s


def test_families_and_unknown_licences(spark):
    texts = {
        1: ("ordinary words\nThis file is licensed under the Apache License, Version 2.0!", [(1, "apache")]),
        2: ("It was released under the MIT License, 2020.\n\nno more", [(0, "mit")]),
        3: ("The fishing license of my uncle was blue", [(0, "unknown")]),
        4: ("Licensed under CC BY-NC 4.0", [(0, "cc-by-nc")]),
        5: (None, []), 6: ("", []), 7: ("nothing here\n" * 50, []),
        8: ("Our work is licensed under the GNU General Public License, version 3.\nLicensed under the Zebra Terms", [(0, "gpl"), (1, "unknown")]),
    }
    docs = spark.createDataFrame([(i, t, "f") for i, (t, _) in texts.items()], "doc_id bigint, text string, family string")
    rows = s.find_licenses(spark, docs).collect()
    assert {i: sorted((r.paragraph_no, r.family) for r in rows if r.doc_id == i) for i in texts} == {i: want for i, (_, want) in texts.items()}


def test_notices_wrapped_over_lines(spark):
    notices = {family: max((n for f, n in s.NOTICES if f == family), key=len) for family in ("mit", "gpl", "bsd")}
    docs, want = [], {}
    for i, (family, notice) in enumerate(notices.items()):
        for k, width in enumerate((30, 50, 78)):
            wrapped = "\n".join("# " + x for x in textwrap.wrap(notice, width))
            docs.append((10 * i + k, f"#!/bin/sh\n\n{wrapped}\n\nimport os\nmy fishing license"))
            want[10 * i + k] = [(2, family), (2 + wrapped.count("\n") + 3, "unknown")]
    rows = s.find_licenses(spark, spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {i: sorted((r.paragraph_no, r.family) for r in rows if r.doc_id == i) for i in want} == want


def test_empty_table(spark):
    assert s.find_licenses(spark, spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
