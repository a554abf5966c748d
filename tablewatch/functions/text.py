"""Number formatting for alert messages.

Messages print counts with comma thousands separators and percentages or
hours with one decimal. Halves round to even, judged on the exact binary
value of the double, the way printf-style formatting does it.

Spark's ``bround`` and ``format_string`` both look at the shortest decimal
text of a double instead: 20.15 is stored as 20.1499999..., which printf
rounds to 20.1 while ``bround`` gives 20.2. :func:`round_one_decimal`
therefore splits ``10 * x`` into an exact sum of two doubles (Dekker's
product) and rounds that exact value. Whole-number rounding needs no such
care, because an exact half at that scale is itself a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _times_ten_exact(x: Column) -> tuple[Column, Column]:
    """``(hi, lo)`` with ``hi + lo == 10 * x`` exactly and ``hi`` rounded."""
    hi = x * F.lit(10.0)
    c = x * F.lit(_SPLIT)
    x_hi = c - (c - x)
    x_lo = x - x_hi
    lo = (x_hi * F.lit(10.0) - hi) + x_lo * F.lit(10.0)
    return hi, lo


def round_one_decimal(x: Column) -> Column:
    """``x`` rounded to one decimal, halves to even on its exact value."""
    x = x.cast("double")
    mag = F.abs(x)
    hi, lo = _times_ten_exact(mag)
    base = F.floor(hi).cast("double")
    frac = hi - base
    # the exact fraction is frac + lo; lo only matters when frac is 1/2 or 0
    up = (
        F.when(frac > F.lit(0.5), F.lit(True))
        .when(frac < F.lit(0.5), F.lit(False))
        .when(lo > 0, F.lit(True))
        .when(lo < 0, F.lit(False))
        .otherwise(F.pmod(base, F.lit(2.0)) == F.lit(1.0))
    )
    whole = F.when(up, base + F.lit(1.0)).otherwise(base)
    # an exact value just below a whole number (frac == 0, lo < 0) rounds
    # to that whole number, which ``whole`` already is
    rounded = whole / F.lit(10.0)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(
        F.when(_negative(x), -rounded).otherwise(rounded)
    )


def _negative(x: Column) -> Column:
    """Whether the sign bit of double ``x`` is set (``-0.0`` included)."""
    return x.cast("string").startswith("-")


def thousands(x: Column) -> Column:
    """Whole number with comma thousands separators, halves to even; a
    negative value that rounds to zero keeps its sign (``-0``)."""
    x = x.cast("double")
    rounded = F.bround(x, 0)
    return F.when(_negative(x) & (rounded == 0), F.lit("-0")).otherwise(
        F.format_number(rounded, 0)
    )


def whole_thousands(n: Column) -> Column:
    """An integer count with comma thousands separators."""
    return F.format_number(n.cast("long"), 0)


def one_decimal(x: Column) -> Column:
    """Fixed one-decimal text, halves to even."""
    return F.format_string("%.1f", round_one_decimal(x))


def signed_one_decimal(x: Column) -> Column:
    """One-decimal text with an explicit sign, halves to even."""
    return F.format_string("%+.1f", round_one_decimal(x))
