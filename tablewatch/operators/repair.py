"""A table without repeated keys and without rows that break its rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.operators.failing_rows import judged_rows
from tablewatch.operators.reconciliation import latest_versions


def latest_rows(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row of ``df`` for each ``key``: the greatest by ``order``, then by
    the other columns as they come. Null is lowest, NaN highest."""
    rest = [c for c in df.columns if c != key and c not in order]
    return latest_versions(df, key, [*order, *rest]).select(*df.columns)


def sorted_out(rows: DataFrame, specs: DataFrame, tables: Mapping[str, DataFrame], table: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` of ``table`` that break no rule, and the others with
    their ``broken_rules``.

    Whether a value is repeated is judged among ``rows``; parents are looked up
    in ``tables``.
    """
    judged = judged_rows(specs, tables, table, rows.columns, rows, settle=True).withColumn(
        "broken_rules", F.sort_array(F.array_distinct("broken_rules")))
    return judged.where(F.size("broken_rules") == 0).select(*rows.columns), judged.where(F.size("broken_rules") > 0)
