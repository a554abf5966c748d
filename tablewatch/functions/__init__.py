"""Column expressions shared by the operators."""

from tablewatch.functions.drift import drift_status, exact_fraction
from tablewatch.functions.text import (
    one_decimal,
    round_one_decimal,
    signed_one_decimal,
    thousands,
    whole_thousands,
)
from tablewatch.functions.timecols import hours_between, midnight_utc, utc_date

__all__ = [
    "hours_between",
    "midnight_utc",
    "utc_date",
    "drift_status",
    "exact_fraction",
    "thousands",
    "whole_thousands",
    "one_decimal",
    "round_one_decimal",
    "signed_one_decimal",
]
