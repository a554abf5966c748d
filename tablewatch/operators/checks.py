"""Declared metric checks.

A check names a table, a metric, an optional column and a condition:
``metric op bound_lo`` or, for ``between``, ``bound_lo <= metric <=
bound_hi`` with both ends included. Metrics:

* ``row_count``: all rows, repeated rows included.
* ``missing_count``: rows where the column is NULL.
* ``min``, ``max``, ``avg``: over non-NULL values.
* ``duplicate_count``: distinct non-NULL values occurring more than once.

The outcome is ``pass`` or ``fail``, or ``not_evaluated`` when the value is
NULL or the column does not exist.

All ungrouped metrics of one table are computed in a single aggregate, so
the table is scanned once whatever the number of checks, and only the
checked columns are read. Each ``duplicate_count`` adds one grouped pass
whose map-side combine keeps hot values cheap.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.config import ts_lit

METRIC_CHECKS = ("row_count", "missing_count", "min", "max", "avg", "duplicate_count")
UNGROUPED = ("row_count", "missing_count", "min", "max", "avg")


# Types whose minimum, maximum and mean a check can compare with its bounds.
NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


@dataclass(frozen=True)
class Check:
    """One declared check."""

    check_id: int
    table_name: str
    check_name: str
    metric: str
    column_name: str | None = None
    op: str | None = None
    bound_lo: float | None = None
    bound_hi: float | None = None


def checks_of(specs: DataFrame, metrics=METRIC_CHECKS, table: str | None = None) -> list[Check]:
    """The declared checks of a spec table with one of ``metrics``.

    Specs are configuration (tens of rows), read once to plan the scans.
    """
    rows = specs.where(F.col("metric").isin(*metrics))
    if table is not None:
        rows = rows.where(F.col("table_name") == F.lit(table))
    return [
        Check(r.check_id, r.table_name, r.check_name, r.metric, r.column_name,
              r.op, r.bound_lo, r.bound_hi)
        for r in rows.select(
            "check_id", "table_name", "check_name", "metric", "column_name",
            "op", "bound_lo", "bound_hi",
        ).collect()
    ]


def metric_expr(metric: str, column: str | None, types: Mapping[str, str]) -> Column:
    """Aggregate expression of an ungrouped metric, as double.

    ``types`` has the table's columns and their types. A NULL literal when
    the metric needs a column the table lacks, or a number and the column
    has none.
    """
    if metric == "row_count":
        return F.count(F.lit(1)).cast("double")
    if column is None or column not in types:
        return F.lit(None).cast("double")
    c = F.col(column)
    if metric == "missing_count":
        return F.count_if(c.isNull()).cast("double")
    if not types[column].startswith(NUMERIC):
        return F.lit(None).cast("double")
    if metric == "min":
        return F.min(c).cast("double")
    if metric == "max":
        return F.max(c).cast("double")
    if metric == "avg":
        return F.avg(c).cast("double")
    raise ValueError(f"not an ungrouped metric: {metric}")


def duplicate_count(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values occurring twice or more."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).cast("double").alias("value"))
    )


def condition_holds(value: Column, op: Column, lo: Column, hi: Column) -> Column:
    """Whether ``value op bounds`` holds; NULL for an unknown operator."""
    return (
        F.when(op == "=", value == lo)
        .when(op == ">", value > lo)
        .when(op == ">=", value >= lo)
        .when(op == "<", value < lo)
        .when(op == "<=", value <= lo)
        .when(op == "between", (value >= lo) & (value <= hi))
    )


def outcome(value: Column, op: Column, lo: Column, hi: Column) -> Column:
    """``pass``, ``fail`` or ``not_evaluated``."""
    holds = condition_holds(value, op, lo, hi)
    return (
        F.when(value.isNull() | holds.isNull(), F.lit("not_evaluated"))
        .when(holds, F.lit("pass"))
        .otherwise(F.lit("fail"))
    )


def condition_text(metric: Column, column: Column, op: Column, lo: Column, hi: Column) -> Column:
    """Readable form of a check, such as ``avg(fare_amount) between 10.0 and 50.0``."""
    subject = F.when(column.isNull(), metric).otherwise(F.concat(metric, F.lit("("), column, F.lit(")")))
    bound = F.when(
        op == "between",
        F.concat(lo.cast("string"), F.lit(" and "), hi.cast("string")),
    ).otherwise(lo.cast("string"))
    return F.concat_ws(" ", subject, op, bound)


def _unpivot(row: DataFrame, ids: list[int]) -> DataFrame:
    """Turn one row with columns ``m<i>`` into rows ``(check_id, value)``."""
    pairs = F.array(
        *[F.struct(F.lit(i).cast("long").alias("check_id"), F.col(f"m{n}").alias("value"))
          for n, i in enumerate(ids)]
    )
    return row.select(F.inline(pairs))


def table_metrics(df: DataFrame, checks: list[Check]) -> DataFrame:
    """``(check_id, value)`` of the checks of one table."""
    cols = df.columns
    parts = []
    simple = [c for c in checks if c.metric in UNGROUPED]
    if simple:
        row = df.agg(*[metric_expr(c.metric, c.column_name, dict(df.dtypes)).alias(f"m{n}")
                       for n, c in enumerate(simple)])
        parts.append(_unpivot(row, [c.check_id for c in simple]))
    for c in checks:
        if c.metric != "duplicate_count":
            continue
        if c.column_name in cols:
            value = duplicate_count(df, c.column_name)
        else:
            value = df.sparkSession.range(1).select(F.lit(None).cast("double").alias("value"))
        parts.append(value.select(F.lit(c.check_id).cast("long").alias("check_id"), "value"))
    return reduce(DataFrame.unionByName, parts)


def check_suite(
    specs: DataFrame, tables: Mapping[str, DataFrame], as_of
) -> DataFrame:
    """Run every declared metric check; one outcome row per check.

    Checks on tables not in ``tables`` are reported ``not_evaluated``.
    """
    checks = checks_of(specs)
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table_name, []).append(c)
    parts = [table_metrics(tables[t], cs) for t, cs in by_table.items() if t in tables]
    spec = specs.where(F.col("metric").isin(*METRIC_CHECKS))
    if parts:
        values = reduce(DataFrame.unionByName, parts)
        joined = spec.join(values, "check_id", "left")
    else:
        joined = spec.withColumn("value", F.lit(None).cast("double"))
    v, op, lo, hi = F.col("value"), F.col("op"), F.col("bound_lo"), F.col("bound_hi")
    return joined.select(
        "check_id",
        "table_name",
        "check_name",
        "metric",
        "column_name",
        v.alias("value"),
        condition_text(F.col("metric"), F.col("column_name"), op, lo, hi).alias("condition"),
        outcome(v, op, lo, hi).alias("outcome"),
        ts_lit(as_of).alias("checked_at"),
    )


def checks_by_group(
    df: DataFrame, checks: list[Check], group: Column, group_name: str
) -> DataFrame:
    """Ungrouped metric checks evaluated per value of ``group``.

    One grouped pass computes every check's value for every group.
    Returns ``check_id, check_name, <group_name>, value, outcome``.
    """
    types = dict(df.dtypes)
    usable = [c for c in checks if c.metric in UNGROUPED]
    grouped = df.groupBy(group.alias(group_name)).agg(
        *[metric_expr(c.metric, c.column_name, types).alias(f"m{n}") for n, c in enumerate(usable)]
    )
    pairs = F.array(
        *[F.struct(
            F.lit(c.check_id).cast("long").alias("check_id"),
            F.lit(c.check_name).alias("check_name"),
            F.lit(c.op).cast("string").alias("op"),
            F.lit(c.bound_lo).cast("double").alias("bound_lo"),
            F.lit(c.bound_hi).cast("double").alias("bound_hi"),
            F.col(f"m{n}").alias("value"),
        ) for n, c in enumerate(usable)]
    )
    rows = grouped.select(group_name, F.inline(pairs))
    v = F.col("value")
    return rows.select(
        "check_id",
        "check_name",
        group_name,
        v.alias("value"),
        outcome(v, F.col("op"), F.col("bound_lo"), F.col("bound_hi")).alias("outcome"),
    )
