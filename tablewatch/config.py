"""Monitoring clock and thresholds.

Every monitor takes an explicit ``as_of`` instant instead of reading the
wall clock, so a rerun of an old day gives the same answer. ``as_of`` may
be a ``datetime`` (naive values are taken as UTC) or ISO text such as
``"2024-01-31 02:00:00"`` or ``"2024-01-31T02:00:00Z"``.

The named jobs in :mod:`tablewatch.plans.jobs` take their clock from the
session setting ``spark.tablewatch.asOf`` when it is set, else from
:data:`DEFAULT_AS_OF`, the clock of the warehouse snapshot this deployment
watches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Monitoring clock used when neither the caller nor the session sets one.
DEFAULT_AS_OF = "2024-01-31 02:00:00"
AS_OF_CONF = "spark.tablewatch.asOf"

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Thresholds:
    """The monitors' limits: stale after ``max_hours``, drift over ``drift``
    relative to the mean of the ``days`` previous days."""

    max_hours: float = 25.0
    days: int = 7
    drift: float = 0.2


DEFAULTS = Thresholds()


def parse_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A timezone-aware UTC datetime from text, a datetime or a date."""
    if isinstance(value, dt.datetime):
        out = value
    elif isinstance(value, dt.date):
        out = dt.datetime(value.year, value.month, value.day)
    else:
        text = value.strip().replace("Z", "+00:00")
        out = dt.datetime.fromisoformat(text)
    if out.tzinfo is None:
        out = out.replace(tzinfo=UTC)
    return out.astimezone(UTC)


def day_of(value: str | dt.datetime | dt.date) -> dt.date:
    """UTC calendar date of an instant."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    return parse_instant(value).date()


def micros_of(value: str | dt.datetime | dt.date) -> int:
    """Epoch microseconds of an instant."""
    delta = parse_instant(value) - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """Timestamp literal of an instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(micros_of(value)))


def date_lit(value: str | dt.datetime | dt.date) -> Column:
    """Date literal of the UTC day of an instant."""
    return F.lit(day_of(value))


def session_as_of(spark: SparkSession, as_of=None) -> dt.datetime:
    """The caller's ``as_of``, else the session setting, else the default."""
    if as_of is not None:
        return parse_instant(as_of)
    return parse_instant(spark.conf.get(AS_OF_CONF, DEFAULT_AS_OF))
