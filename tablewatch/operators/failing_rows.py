"""The rows behind failing checks and tests.

A declared check tells that a table breaks a rule; this names the rows that
do. Rules on a single value are judged in one scan of the table. Whether a
value is repeated or has a parent is looked up in a table of such values,
which adaptive execution sends to every task when it is small; otherwise both
sides are shuffled, and the rows of a very common value are split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewatch.operators.checks import NUMERIC
from tablewatch.sources.store import settled

MISSING, REPEATED = ("missing_count", "not_null"), ("unique", "duplicate_count")


def value_rule(rule: Row, value: Column, numeric: bool) -> Column | None:
    """When ``value`` breaks a rule on one value; ``None`` for other rules and
    those that lack their bound or list."""
    if rule.metric in MISSING:
        return value.isNull()
    if rule.metric == "accepted_values" and rule.accepted is not None:
        return ~value.cast("string").isin([a for a in rule.accepted if a is not None])
    if not numeric or rule.bound_lo is None:
        return None
    return {
        ("min", ">"): value <= rule.bound_lo,
        ("min", ">="): value < rule.bound_lo,
        ("max", "<="): value > rule.bound_lo,
    }.get((rule.metric, rule.op))


def _looked_up(rows: DataFrame, column: str, values: DataFrame, mark: str) -> DataFrame:
    """``rows`` with ``mark``, true where the value of ``column`` is one of
    the distinct ``values`` (one column) and null elsewhere."""
    side = values.toDF("_value").withColumn(mark, F.lit(True))
    return rows.join(side, rows[f"`{column}`"] == side["_value"], "left").drop("_value")


def judged_rows(specs: DataFrame, tables: Mapping[str, DataFrame], table: str, keep: Sequence[str],
                rows: DataFrame | None = None, settle: bool = False) -> DataFrame:
    """The columns ``keep`` of every row of ``table`` and ``broken_rules``, the
    ``check_id`` and ``check_name`` of each rule of ``specs`` that it breaks.

    A row breaks ``missing_count`` and ``not_null`` by a null; ``min`` and
    ``max`` by a value beyond the bound (NaN is above every number);
    ``unique`` and ``duplicate_count`` when another row has the same value;
    ``accepted_values`` by a value outside the list; ``relationships`` by one
    that no parent has. Nulls break only the first kind. Other metrics have
    no single rows to blame, and rules that name something missing are left out.
    ``rows``, if given, are judged in place of the whole table; parents are
    still looked up in ``tables``. With ``settle``, repeated values are stored
    first: where they turn out few, wide rows are judged without a shuffle.
    """
    df = tables[table] if rows is None else rows
    types = dict(df.dtypes)
    rules = [r for r in specs.where(F.col("table_name") == table).collect() if r.column_name in types]
    used = sorted({r.column_name for r in rules})
    rows = df.select(*keep, *(F.col(f"`{c}`").alias(f"_{c}") for c in used))
    found, marks = [], {}
    for rule in rules:
        column = f"_{rule.column_name}"
        broken = value_rule(rule, F.col(f"`{column}`"), types[rule.column_name].startswith(NUMERIC))
        parent = tables.get(rule.ref_table) if rule.metric == "relationships" else None
        if rule.metric in REPEATED:
            own = F.col(f"`{rule.column_name}`")
            values = df.groupBy(own).count().where((F.col("count") > 1) & own.isNotNull()).drop("count")
            values = settled(values) if settle and (column,) not in marks else values
            key = (column,)
        elif parent is not None and rule.ref_column in parent.columns:
            values = parent.select(F.col(f"`{rule.ref_column}`")).distinct()
            key = (column, rule.ref_table, rule.ref_column)
        else:
            values = None
        if values is not None:
            if key not in marks:
                marks[key] = f"_mark{len(marks)}"
                rows = _looked_up(rows, column, values, marks[key])
            known = F.col(marks[key])
            broken = known if len(key) == 1 else F.col(f"`{column}`").isNotNull() & known.isNull()
        if broken is not None:
            found.append(F.when(broken, F.struct(
                F.lit(rule.check_id).cast("long").alias("check_id"), F.lit(rule.check_name).alias("check_name"))))
    broken_rules = F.array_compact(F.array(*found)) if found else F.expr(
        "cast(array() as array<struct<check_id: bigint, check_name: string>>)")
    return rows.select(*keep, broken_rules.alias("broken_rules"))


def failing_rows(specs: DataFrame, tables: Mapping[str, DataFrame], table: str, keep: Sequence[str]) -> DataFrame:
    """``check_id``, ``check_name`` and the columns ``keep`` of each row of
    ``table`` that breaks a rule of ``specs``, once for each such rule (see
    :func:`judged_rows`)."""
    judged = judged_rows(specs, tables, table, keep)
    return judged.select(F.explode("broken_rules").alias("rule"), *keep).select("rule.*", *keep)
