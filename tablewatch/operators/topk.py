"""Exact top-k per group without sorting a whole group in one task.

``rank`` is 1 plus the number of rows of the group with a strictly larger
value, so ties share a rank and every row tied at the edge is kept.

A group can hold a large share of all rows. The rows are first spread
over ``buckets`` sub-groups by a hash of the row, and each sub-group keeps
its own top ``k`` (with ties). Every row of the true top ``k`` survives
this step, because its rank inside a sub-group is never larger than its
rank in the group. Ranking the few survivors per group then gives the
exact ranks: a survivor outside the true top ``k`` still has at least
``k`` true-top rows above it.

The exact ranks come from the distinct survivor values of each group and
their row counts (at most ``buckets * k`` values per group), so rows tied
on one value are never gathered into one task to be ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(
    df: DataFrame, groups: list[str], value: str, k: int, buckets: int = 64
) -> DataFrame:
    """Rows of ``df`` whose rank by ``value`` (descending) is at most ``k``,
    with a ``rank`` column. NULL values rank last."""
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    salted = df.withColumn("_bucket", salt)
    local = Window.partitionBy(*groups, "_bucket").orderBy(F.desc_nulls_last(value))
    survivors = (
        salted.withColumn("_r", F.rank().over(local))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    gcols = [f"_g{i}" for i in range(len(groups))]
    above = (
        Window.partitionBy(*gcols)
        .orderBy(F.desc_nulls_last("_v"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        survivors.groupBy(*[F.col(g).alias(c) for g, c in zip(groups, gcols)],
                          F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("rank", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int"))
        .where(F.col("rank") <= k)
        .drop("_n")
    )
    on = [F.col(g).eqNullSafe(F.col(c)) for g, c in zip(groups, gcols)]
    on.append(F.col(value).eqNullSafe(F.col("_v")))
    return survivors.join(ranks, on).select(*df.columns, "rank")
