"""Exact row-count drift test.

A count ``n`` drifts from a baseline of ``k`` observations summing to ``s``
when ``s > 0`` and ``|n*k - s| > threshold * s``. The test cross-multiplies
in integers so that ties such as 14 against a mean of 35/3 are judged
exactly; a floating-point mean would misjudge them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

BASELINE = "BASELINE"
NORMAL = "NORMAL"
DRIFT_DETECTED = "DRIFT_DETECTED"


def exact_fraction(threshold: float | str | Fraction) -> Fraction:
    """The threshold as an exact fraction, read from its decimal text."""
    if isinstance(threshold, Fraction):
        return threshold
    return Fraction(str(threshold))


def drift_status(
    n: Column,
    k: Column,
    s: Column,
    threshold: float | Fraction = 0.2,
    zero_baseline_drifts: bool = False,
) -> Column:
    """``BASELINE`` / ``DRIFT_DETECTED`` / ``NORMAL`` for count ``n``.

    ``k`` is the number of baseline observations and ``s`` their sum.
    With ``zero_baseline_drifts`` a non-zero count over an all-zero
    baseline is flagged as drift; by default a zero baseline is normal.
    """
    frac = exact_fraction(threshold)
    big = "decimal(38,0)"
    nk = n.cast(big) * k.cast(big)
    s_dec = s.cast(big)
    lhs = F.abs(nk - s_dec) * F.lit(frac.denominator).cast(big)
    rhs = s_dec * F.lit(frac.numerator).cast(big)
    drifted = (s_dec > 0) & (lhs > rhs)
    if zero_baseline_drifts:
        drifted = drifted | ((s_dec == 0) & (n.cast(big) != 0))
    return (
        F.when(k.isNull() | (k == 0), F.lit(BASELINE))
        .when(drifted, F.lit(DRIFT_DETECTED))
        .otherwise(F.lit(NORMAL))
    )
