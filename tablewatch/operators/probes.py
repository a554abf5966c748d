"""Runbook drill-downs behind failing checks and tests.

Each probe narrows a failure to the rows or keys that cause it. All are
grouped aggregates with map-side combine, so a key holding a large share
of the rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.operators.assertions import key_counts


def null_probe(df: DataFrame, column: str) -> DataFrame:
    """The NULL group of ``column`` with its row count, or no row when clean."""
    return (
        df.where(F.col(column).isNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def orphan_key_probe(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    field: str,
    key_name: str,
) -> DataFrame:
    """Each unknown key used in any of ``columns`` with its row count per
    column (``<column>_rows``, 0 when unused there).

    Rows are first counted per key and column, then the per-column counts
    are merged with a full outer join on the key and the parent keys are
    removed with an anti join: only distinct keys cross the joins.
    """
    counted = [
        key_counts(child, c).select(
            F.col("value").alias(key_name), F.col("n").alias(f"{c}_rows")
        )
        for c in columns
    ]
    merged = reduce(lambda a, b: a.join(b, key_name, "full_outer"), counted)
    parents = parent.select(F.col(field).alias(key_name)).where(F.col(key_name).isNotNull())
    orphans = merged.join(parents, key_name, "left_anti")
    return orphans.select(
        key_name,
        *[F.coalesce(F.col(f"{c}_rows"), F.lit(0)).cast("long").alias(f"{c}_rows") for c in columns],
    )


def duplicate_key_probe(
    df: DataFrame, key: str, value: str, refreshed: str
) -> DataFrame:
    """Each non-NULL ``key`` on more than one row: copies, distinct
    non-NULL ``value`` count and latest ``refreshed``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(F.col(value)).cast("long").alias("distinct_counts"),
            F.max(refreshed).alias("latest_refresh"),
        )
        .where(F.col("n") > 1)
    )


def duplicate_rows(df: DataFrame, key: str, batch: str, loaded: str) -> DataFrame:
    """Each ``key`` stored on more than one row: copies, distinct rows
    (all columns compared, NULL equal to NULL), distinct batches and the
    first and last load time.

    Copies, batches and load times come from the key, batch and load
    columns alone, aggregated on the map side. Whole rows are compared
    only for the repeated keys: their rows are picked with a semi join
    (broadcast by adaptive execution when the repeated keys are few), so
    the full width of the table is shuffled only for those rows.
    """
    repeated = (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct(F.col(batch)).cast("long").alias("batches"),
            F.min(loaded).alias("first_loaded_at"),
            F.max(loaded).alias("last_loaded_at"),
        )
        .where(F.col("rows") > 1)
    )
    keys = repeated.select(F.col(key).alias("_key"))
    distinct = (
        df.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
        .distinct()
        .groupBy(F.col(key).alias("_key"))
        .agg(F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    )
    return repeated.join(distinct, F.col(key).eqNullSafe(F.col("_key"))).select(
        key, "rows", "distinct_rows", "batches", "first_loaded_at", "last_loaded_at"
    )
