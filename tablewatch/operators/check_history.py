"""What the declared metric checks would have said at the end of each day.

Rows are assigned to the day they landed. One grouped pass gives each day's
part of every metric, and running totals over the days, of which there are
few, make each day's value. A repeated value counts from the day its second
row landed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.timecols import utc_date
from tablewatch.operators.checks import METRIC_CHECKS, NUMERIC, Check, checks_of, outcome


def margin(value: Column, op: Column, lo: Column, hi: Column) -> Column:
    """How far a value lies within its bounds; negative outside."""
    return (
        F.when(op.isin(">", ">="), value - lo)
        .when(op.isin("<", "<="), lo - value)
        .when(op == "=", -F.abs(value - lo))
        .when((op == "between") & lo.isNotNull() & hi.isNotNull(), F.least(value - lo, hi - value))
    )


def _repeated_from(rows: DataFrame, column: str) -> DataFrame:
    """``_day`` and ``value``: how many values got their second row that day.
    Rows are counted per value and day first, so a value has one entry a day
    however common it is."""
    per_day = rows.where(F.col(column).isNotNull()).groupBy(column, "_day").agg(F.count("*").alias("n"))
    days = F.array_sort(F.collect_list(F.struct("_day", "n")))
    second = F.when(F.col("days")[0]["n"] > 1, F.col("days")[0]["_day"]).otherwise(F.get("days", F.lit(1))["_day"])
    return per_day.groupBy(column).agg(days.alias("days")).select(second.alias("_day")).where("_day is not null").groupBy("_day").agg(
        F.count("*").cast("double").alias("value"))


def metrics_by_day(df: DataFrame, checks: Sequence[Check], days: Sequence[dt.date], landed: str | None) -> DataFrame:
    """``check_date``, ``check_id`` and ``value`` of the checks on one table
    over the rows that had landed by the end of each day. Without a column
    ``landed`` all rows always count."""
    spark, types = df.sparkSession, dict(df.dtypes)
    day = F.greatest(utc_date(landed), F.lit(days[0])) if landed else F.lit(days[0])
    rows = df.withColumn("_day", day).where(F.col("_day") <= F.lit(days[-1]))
    calendar = spark.createDataFrame([(d,) for d in days], "_day date")
    so_far = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each day
    parts, values, repeated = {"rows": F.count("*")}, {}, {}
    for i, c in enumerate(checks):
        if c.metric == "row_count":
            values[i] = F.coalesce(F.sum("rows").over(so_far), F.lit(0)).cast("double")
        elif c.column_name not in types or (c.metric in ("min", "max", "avg") and not types[c.column_name].startswith(NUMERIC)):
            values[i] = F.lit(None).cast("double")
        elif c.metric == "missing_count":
            parts[f"m{i}"] = F.count_if(F.col(c.column_name).isNull())
            values[i] = F.coalesce(F.sum(f"m{i}").over(so_far), F.lit(0)).cast("double")
        elif c.metric == "avg":
            parts[f"m{i}"], parts[f"n{i}"] = F.sum(F.col(c.column_name).cast("double")), F.count(c.column_name)
            values[i] = F.try_divide(F.sum(f"m{i}").over(so_far), F.sum(f"n{i}").over(so_far))
        elif c.metric == "duplicate_count":
            repeated[i] = c
        else:
            kind = {"min": F.min, "max": F.max}[c.metric]
            parts[f"m{i}"] = kind(F.col(c.column_name).cast("double"))
            values[i] = kind(f"m{i}").over(so_far)

    def pairs(found: dict[int, Column]) -> Column:
        return F.inline(F.array(*(F.struct(
            F.lit(checks[i].check_id).cast("long").alias("check_id"), v.alias("value")) for i, v in found.items())))

    out = []
    if values:
        daily = calendar.join(rows.groupBy("_day").agg(*(e.alias(n) for n, e in parts.items())), "_day", "left")
        wide = daily.select(F.col("_day").alias("check_date"), *(v.alias(f"v{i}") for i, v in values.items()))
        out.append(wide.select("check_date", pairs({i: F.col(f"v{i}") for i in values})))
    for i, c in repeated.items():
        daily = calendar.join(_repeated_from(rows, c.column_name), "_day", "left")
        total = F.coalesce(F.sum("value").over(so_far), F.lit(0.0))
        out.append(daily.select(F.col("_day").alias("check_date"), total.alias("value")).select("check_date", pairs({i: F.col("value")})))
    return reduce(DataFrame.unionByName, out)


def check_history(specs: DataFrame, tables: Mapping[str, DataFrame], landed: Mapping[str, str], days: Sequence[dt.date]) -> DataFrame:
    """Value, outcome and margin of every declared metric check on each of
    ``days`` (ascending). ``landed`` names the column that tells when a row
    of a table arrived. Checks of a table not in ``tables`` have no value."""
    by_table: dict[str, list[Check]] = {}
    for c in checks_of(specs):
        by_table.setdefault(c.table_name, []).append(c)
    parts = [metrics_by_day(tables[t], cs, days, landed.get(t)) for t, cs in by_table.items() if t in tables]
    dates = specs.where(F.col("metric").isin(*METRIC_CHECKS)).select(
        "check_id", "check_name", "op", "bound_lo", "bound_hi", F.explode(F.array(*map(F.lit, days))).alias("check_date"))
    values = reduce(DataFrame.unionByName, parts) if parts else specs.sparkSession.createDataFrame(
        [], "check_date date, check_id long, value double")
    bounds = [F.col(c) for c in ("value", "op", "bound_lo", "bound_hi")]
    return dates.join(values, ["check_date", "check_id"], "left").select(
        "check_date", "check_id", "check_name", "value", outcome(*bounds).alias("outcome"), margin(*bounds).alias("margin"))
