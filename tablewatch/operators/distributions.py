"""How the values of each day differ from those of the days before.

Row counts and averages stay calm when a feed starts to swap codes or to scale
amounts. This compares whole distributions, exactly, from a table of how often
each value came on each day.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.drift import BASELINE, DRIFT_DETECTED, NORMAL, exact_fraction

#: Ranges that the amounts of a column are cut into, to be summed in parallel.
RANGES = 64


def value_counts(df: DataFrame, date: Column, codes: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """``n``, how often each value came: per ``load_date`` and
    ``column_name``, with the value in ``code`` or in ``amount``."""
    def entry(name: str, code: Column, amount: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.lit(name in amounts).alias("is_amount"),
                        code.cast("string").alias("code"), amount.cast("double").alias("amount"))

    none = F.lit(None)
    entries = [entry(c, F.col(c), none) for c in codes] + [entry(c, none, F.col(c)) for c in amounts]
    return df.select(date.alias("load_date"), F.explode(F.array(*entries)).alias("_e")).groupBy(
        "load_date", "_e.column_name", "_e.is_amount", "_e.code", "_e.amount").agg(F.count("*").alias("n"))


def _with_days_before(counts: DataFrame, keys: list[str], days: int) -> DataFrame:
    """``_own``, the sum of ``n`` on each date, and ``_before``, on the ``days`` before it."""
    later = counts.withColumn("_later", F.explode(F.sequence(F.lit(0), F.lit(days))))
    own = F.col("_later") == 0
    return later.groupBy(F.date_add("load_date", F.col("_later")).alias("load_date"), *keys).agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("_own"), F.sum(F.when(own, 0).otherwise(F.col("n"))).alias("_before"))


def _summed_up(amounts: DataFrame, counts: DataFrame) -> DataFrame:
    """``amounts`` with ``_own`` and ``_before`` summed over all values up to
    each one: inside ranges of values first, then over the ranges below."""
    cuts = counts.where("is_amount and not isnan(amount)").groupBy("column_name").agg(
        F.percentile_approx("amount", [i / RANGES for i in range(1, RANGES)], 1000).alias("_cuts"))
    place = F.when(F.col("amount").isNull(), -1).otherwise(
        F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col("amount"))), F.lit(0)))
    # one row of cuts for each column
    ranged = amounts.join(F.broadcast(cuts), "column_name", "left").withColumn("_range", place).drop("_cuts")
    series = ["load_date", "column_name"]
    below = Window.partitionBy(*series).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*series, "_range").agg(F.sum("_own").alias("_o"), F.sum("_before").alias("_b")).select(
        *series, "_range", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(c) for c in ("_o", "_b")))
    inside = Window.partitionBy(*series, "_range").orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumns({c: F.sum(c).over(inside) for c in ("_own", "_before")}).join(starts, [*series, "_range"]).select(
        *series, (F.col("_own") + F.col("_o")).alias("_own"), (F.col("_before") + F.col("_b")).alias("_before"))


def distribution_drift(counts: DataFrame, days: int = 7, threshold: float | Fraction = 0.2) -> DataFrame:
    """Each date's ``distance`` from the ``days`` before it, per column.

    ``counts`` is a stored table of :func:`value_counts`. Codes: half the sum
    of differences between the shares of each value. Amounts: the greatest
    difference between the shares of rows up to a value; null is lowest, NaN
    highest. Dates without rows before them are ``BASELINE``.
    """
    big, limit = "decimal(38,0)", exact_fraction(threshold)
    keys = ["column_name", "is_amount", "code", "amount"]
    columns = counts.groupBy("load_date", "column_name").agg(F.sum("n").alias("n"))
    sizes = _with_days_before(columns, ["column_name"], days).where("_own > 0").select(
        "load_date", "column_name", F.col("_own").alias("rows"), F.col("_before").alias("baseline_rows"))
    values = _with_days_before(counts, keys, days)
    gap = F.abs(F.col("_own").cast(big) * F.col("baseline_rows").cast(big) - F.col("_before").cast(big) * F.col("rows").cast(big))
    series = ["load_date", "column_name", "rows", "baseline_rows"]

    def gaps(found: DataFrame, total, weight: int) -> DataFrame:
        return found.join(sizes, series[:2]).groupBy(*series).agg(total(gap).cast(big).alias("_gap")).withColumn("_weight", F.lit(weight))

    both = gaps(values.where("not is_amount"), F.sum, 2).unionByName(gaps(_summed_up(values.where("is_amount"), counts), F.max, 1))
    whole = F.col("rows").cast(big) * F.col("baseline_rows").cast(big) * F.col("_weight").cast(big)
    known = F.col("baseline_rows") > 0
    drifted = F.col("_gap") * F.lit(limit.denominator).cast(big) > whole * F.lit(limit.numerator).cast(big)
    return both.select(
        *series, F.when(known, F.col("_gap").cast("double") / whole.cast("double")).alias("distance"),
        F.when(~known, BASELINE).when(drifted, DRIFT_DETECTED).otherwise(NORMAL).alias("drift_status"))
