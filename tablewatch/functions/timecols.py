"""Time expressions that do not depend on the session time zone.

Spark's ``to_date`` and timestamp-to-date casts use the session zone. The
monitors define days and ages in UTC, so these helpers work on epoch
microseconds instead and give the same answer in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def midnight_utc(d: Column | str) -> Column:
    """Timestamp of 00:00 UTC on a date column."""
    days = F.unix_date(_col(d)).cast("long")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed hours from ``earlier`` to ``later`` as an unrounded double.

    Subtracting epoch microseconds keeps fractions (``timestampdiff`` would
    truncate) and ignores clock changes.
    """
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff.cast("double") / F.lit(float(MICROS_PER_HOUR))
