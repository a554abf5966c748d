"""Running totals along the order of rows within a key.

A window over a key would put all of its rows in one task. Here rows are
dealt out by ranges of the key and the order, so that one key may span many
tasks; each task totals its own part, and the parts' totals are carried over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.tables import stored

#: How totals of two parts become one.
SUM: tuple[Callable, Callable] = (F.sum, lambda a, b: a + b)
XOR: tuple[Callable, Callable] = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def dealt(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``df`` as a table with one more column ``_part``: the range of
    (``key``, ``order``) that a row lies in. Nulls come first."""
    by = [F.col(c).asc_nulls_first() for c in (key, *order)]
    return stored(df.repartitionByRange(*by).withColumn("_part", F.spark_partition_id()), "ranges")


def running(parts: DataFrame, key: str, order: list[str], kind: tuple[Callable, Callable], **values: Column) -> DataFrame:
    """Adds the running total of each of ``values`` over the rows of its
    ``key`` up to and with each row. ``parts`` comes from :func:`dealt`."""
    total, both = kind
    inside = Window.partitionBy(key, "_part").orderBy(*(F.col(c).asc_nulls_first() for c in order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(key, "_part").agg(*(total(v).alias(n) for n, v in values.items()))
    starts = sums.select(
        F.col(key).alias("_key"), F.col("_part").alias("_range"),
        *(F.coalesce(total(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in values))
    return parts.join(starts, parts[key].eqNullSafe(starts["_key"]) & (parts["_part"] == starts["_range"])).select(
        *(parts[c] for c in parts.columns), *(both(starts[f"_{n}"], total(v).over(inside)).alias(n) for n, v in values.items()))
