"""Data tests that would hold, or nearly hold, on the tables as they are.

Every test is judged from one table of value counts, so each monitored column is
read once, whatever the number of possible parents.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.sources.store import settled

#: A column's own names in the table of value counts.
OWN = ["table_name", "column_name", "type"]
#: Values that at least one row in this many holds are taken as accepted.
COMMON, MOST_ACCEPTED = 1000, 20


def _text(name: str, kind: str) -> Column:
    """A value as text that is equal exactly where the value is."""
    value = F.col(f"`{name}`")
    if kind == "timestamp":
        return F.unix_micros(value).cast("string")
    if kind in ("double", "float"):
        return (value + F.lit(0).cast(kind)).cast("string")  # one zero, not two
    return value.cast("string")


def column_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``n`` rows per value of every column: ``table_name``, ``column_name``,
    ``type`` and the ``value`` as text.

    Columns are counted apart, so a task holds the values of one column only.
    """
    def counted(table: str, df: DataFrame, column: str, kind: str) -> DataFrame:
        return df.groupBy(_text(column, kind).alias("value")).agg(F.count("*").alias("n")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("type"), "value", "n")

    return reduce(DataFrame.unionByName, [counted(t, df, c, kind) for t, df in tables.items() for c, kind in df.dtypes])


def _counts_of(columns: Iterable[tuple[str, str]]) -> Column:
    """Whether a value count is of one of ``columns``, given by table and name.

    Literals, so that a scan passes over the files of other columns.
    """
    return reduce(Column.__or__, [(F.col("table_name") == t) & (F.col("column_name") == c) for t, c in sorted(columns)], F.lit(False))


def suggested_tests(counts: DataFrame, specs: DataFrame, tolerance: int = 10) -> DataFrame:
    """Tests that at most one row in ``tolerance`` breaks, with the
    ``breaking_rows`` and whether ``specs`` has the test already.

    ``counts`` is a stored table of :func:`column_value_counts`. Parents are
    the columns of other tables that have no null and no repeated value.
    The totals of each column are stored first: they tell which columns can be
    parent or child, and only the values of those are compared.
    """
    known = F.col("value").isNotNull()
    columns = settled(counts.groupBy(*OWN).agg(
        F.sum("n").alias("rows"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("filled"),
        F.sum(F.when(known & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("repeated")).where("filled > 0"))
    nothing = {"accepted": F.lit(None).cast("array<string>"), "ref_table": F.lit(None).cast("string"), "ref_column": F.lit(None).cast("string")}

    def tests(df: DataFrame, metric: str, breaking: Column, **more: Column) -> DataFrame:
        extra = [c.alias(n) for n, c in (nothing | more).items()]
        return df.select("table_name", "column_name", F.lit(metric).alias("metric"), *extra, breaking.alias("breaking_rows"), "rows")

    # a row for each column: sent to every task, so that the values of a column stay spread
    common = counts.where(known & (F.col("type") == "string")).join(F.broadcast(columns.select(*OWN, "rows", "filled")), OWN).where(
        F.col("n") * COMMON >= F.col("rows")).groupBy(*OWN, "rows", "filled").agg(
        F.sort_array(F.collect_list("value")).alias("_values"), F.sum("n").alias("_held")).where(F.size("_values") <= MOST_ACCEPTED)
    parents = columns.where("filled = rows and repeated = 0").select(
        F.col("table_name").alias("_table"), F.col("column_name").alias("_column"), "type")
    pairs = columns.join(parents, "type").where("table_name <> _table")
    linked = pairs.select("table_name", "column_name", "_table", "_column").collect()
    # stored, so that Spark sees when parents have few values and leaves those of the children where they are
    held = settled(counts.where(_counts_of({(r._table, r._column) for r in linked})).select(
        F.col("table_name").alias("_table"), F.col("column_name").alias("_column"), "type", "value"))
    matched = counts.where(known & _counts_of({(r.table_name, r.column_name) for r in linked})).join(
        held, ["type", "value"]).where("table_name <> _table").groupBy(*OWN, "_table", "_column").agg(F.sum("n").alias("_found"))
    related = pairs.join(matched, [*OWN, "_table", "_column"], "left")
    found = reduce(DataFrame.unionByName, [
        tests(columns, "not_null", F.col("rows") - F.col("filled")),
        tests(columns, "unique", F.col("repeated")),
        tests(common, "accepted_values", F.col("filled") - F.col("_held"), accepted=F.col("_values")),
        tests(related, "relationships", F.col("filled") - F.coalesce("_found", F.lit(0)), ref_table=F.col("_table"), ref_column=F.col("_column")),
    ]).where(F.col("breaking_rows") * tolerance <= F.col("rows"))
    parent = F.col("metric") == "relationships"
    declared = specs.select(*(F.col(c).alias(f"_{c}") for c in ("table_name", "column_name", "metric")),
                            *(F.when(parent, F.col(c)).alias(f"_{c}") for c in ("ref_table", "ref_column"))).distinct().withColumn("_declared", F.lit(True))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("table_name", "column_name", "metric", "ref_table", "ref_column")])
    return found.join(declared, same, "left").select(
        "table_name", "column_name", "metric", "accepted", "ref_table", "ref_column", "breaking_rows",
        F.coalesce("_declared", F.lit(False)).alias("declared"))
