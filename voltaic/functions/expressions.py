"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII whitespace, the
# information separators U+001C..U+001F, NEXT LINE, NO-BREAK SPACE and
# the Unicode space, line and paragraph separators.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Grouped digits, units, percent signs, 'nan' and
# words do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding whitespace, Unicode spaces and tabs included.

    A character-set trim, linear in the text length (no regex), which
    matters for free-text notes thousands of characters long.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def num(c: str | Column) -> Column:
    """Read text as a double when it is a plain number, else NULL.

    The text is stripped first.  '1,200', '12%', '3.2 kWh', 'NA', 'nan'
    and blanks give NULL.  The regex guard runs before the cast, so the
    cast never sees text it could reject or read loosely.
    """
    s = strip(col_of(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def double_text(c: str | Column) -> Column:
    """A double as text the way Python prints it: 125000.0, 3.2.

    Spark prints integral doubles from 1e7 on in scientific notation;
    whole numbers below 1e15 are spelled out instead.
    """
    x = col_of(c)
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        whole, F.concat(x.cast("long").cast("string"), F.lit(".0"))
    ).otherwise(x.cast("string"))


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round half to even on the binary value, as NumPy does."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def safe_div(num_: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.try_divide(col_of(num_).cast("double"), col_of(den).cast("double"))


def percent_text(c: str | Column, digits: int = 2) -> Column:
    """Fraction as percent text with fixed decimals: 0.0875 -> '8.75%'."""
    pct = round_half_even(col_of(c) * F.lit(100.0), digits)
    return F.when(
        pct.isNotNull(),
        F.concat(F.format_string(f"%.{digits}f", pct), F.lit("%")),
    )


def range_bounds(c: str | Column) -> tuple[Column, Column, Column]:
    """(low, high, midpoint) of price-range text.

    The text is split at its first '-'.  When both halves are plain
    numbers they are the bounds and the midpoint is their mean;
    otherwise the whole text is read as one number (low = high = it),
    else all three are NULL.  '100 - 200' -> 150, '-5' -> -5,
    '10--20' -> -5, '10-20-30' and '85,000 - 1,45,000' -> NULL.
    """
    text = col_of(c)
    pos = F.instr(text, "-")
    left = num(F.substring_index(text, "-", 1))
    right = num(F.substring(text, pos + 1, F.lit(2147483647)))
    both = (pos > 0) & left.isNotNull() & right.isNotNull()
    whole = num(text)
    low = F.when(both, left).otherwise(whole)
    high = F.when(both, right).otherwise(whole)
    mid = F.when(both, (left + right) / F.lit(2.0)).otherwise(whole)
    return low, high, mid


def month_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "month").cast("date")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """A 64-bit hash of these columns that also tells where NULLs are, which the plain hash skips."""
    cols = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(F.lit(seed), *cols, *[c.isNull() for c in cols])


def first_by_order(value: Column, *order: Column) -> Column:
    """Value of the row smallest in `order` (an aggregate)."""
    return F.min_by(value, F.struct(*order))


def arg_max_name(name: Column, metric: Column) -> Column:
    """Name with the largest non-NULL metric, ties to the smallest name.

    Use inside an aggregate over rows whose metric is non-NULL or the
    NULL rows are skipped by the struct ordering trick: the aggregate
    takes the minimum of (-metric, name) among rows with a metric.
    """
    return F.min_by(name, F.when(metric.isNotNull(), F.struct(-metric, name)))
