"""Column expressions on hand-worked values, odd text included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from voltaic.functions.expressions import double_text, num, percent_text, range_bounds, round_half_even, strip


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_num_reads_plain_numbers_only(spark):
    vals = ["12", " 12 ", "\t3.5 ", "-4", "+2.", ".5", "1e-3", "12.0", "1,200", "12%", "3.2 kWh", "NA", "nan",
            "n/a", "--", "", None, "inf", "1d"]
    got = [r[0] for r in one_col(spark, vals).select(num("x")).collect()]
    assert got == [12.0, 12.0, 3.5, -4.0, 2.0, 0.5, 0.001, 12.0] + [None] * 11


def test_strip_removes_unicode_whitespace(spark):
    got = [r[0] for r in one_col(spark, ["  Varenna \t", " Kalinor　", "a b", None]).select(strip("x")).collect()]
    assert got == ["Varenna", "Kalinor", "a b", None]


@pytest.mark.parametrize(
    "text,mid,low,high",
    [
        ("100-200", 150.0, 100.0, 200.0),
        ("100 - 200", 150.0, 100.0, 200.0),
        ("150", 150.0, 150.0, 150.0),
        ("-5", -5.0, -5.0, -5.0),
        ("1e-3", 0.001, 0.001, 0.001),
        ("10--20", -5.0, 10.0, -20.0),
        (None, None, None, None),
        ("", None, None, None),
        ("abc", None, None, None),
        ("TBD", None, None, None),
        ("10-20-30", None, None, None),
        ("90,000 - 1,60,000", None, None, None),
    ],
)
def test_range_bounds(spark, text, mid, low, high):
    lo, hi, m = range_bounds("x")
    row = one_col(spark, [text]).select(m.alias("m"), lo.alias("lo"), hi.alias("hi")).first()
    assert (row["m"], row["lo"], row["hi"]) == (mid, low, high)


def test_double_text_matches_python_spelling(spark):
    got = [r[0] for r in one_col(spark, [125000.0, 3.2, 12500000.0, None], "double").select(double_text("x")).collect()]
    assert got == ["125000.0", "3.2", "12500000.0", None]


def test_round_half_even_on_scaled_values(spark):
    # Half-even on x * 100 as a double, like NumPy's round: 2.675 * 100 is exactly 267.5.
    got = [r[0] for r in one_col(spark, [0.125, 2.675, 1.005, -0.125, 0.135, None], "double")
           .select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 2.68, 1.0, -0.12, 0.14, None]


def test_percent_text(spark):
    got = [r[0] for r in one_col(spark, [0.0875, 0.1, None], "double").select(percent_text("x")).collect()]
    assert got == ["8.75%", "10.00%", None]


def test_min_by_skips_null_orderings(spark):
    df = spark.createDataFrame([("a", None), ("b", 2.0), ("c", 1.0)], "k string, v double")
    row = df.agg(F.min_by("k", F.when(F.col("v").isNotNull(), F.struct(-F.col("v"), F.col("k"))))).first()
    assert row[0] == "b"
