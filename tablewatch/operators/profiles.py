"""Profiles of the large fact table and of table-count readings.

Per-day summaries are grouped aggregates keyed by a UTC date, so every
task combines its rows before the shuffle and the shuffled data is one
row per task and day. Approximate profiles use Spark's sketches
(HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles), whose
partial states merge across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.config import DEFAULTS, ts_lit
from tablewatch.functions.timecols import hours_between, utc_date
from tablewatch.operators.checks import NUMERIC
from tablewatch.operators.freshness import as_instant, freshness_status
from tablewatch.operators.volume import qualified_name


def negative_values_by_day(
    df: DataFrame, value: str, ts_col: str, threshold: float = -1000.0
) -> DataFrame:
    """Negative ``value`` rows per UTC day of ``ts_col`` (NULL day kept):
    count, minimum, rows below ``threshold`` and their sum."""
    v = F.col(value)
    return (
        df.where(v < 0)
        .groupBy(utc_date(ts_col).alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("negative_rows"),
            F.min(v).alias("min_fare"),
            F.count_if(v < F.lit(threshold)).cast("long").alias("below_threshold"),
            F.sum(v).alias("negative_total"),
        )
    )


def late_arrival_profile(df: DataFrame, load_col: str, event_col: str) -> DataFrame:
    """Per UTC load day: rows, rows landing over 1 and 24 hours after the
    event, and the worst delay in hours."""
    delay = hours_between(F.col(load_col), F.col(event_col))
    return df.groupBy(utc_date(load_col).alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 1).cast("long").alias("late_1h"),
        F.count_if(delay > 24).cast("long").alias("late_24h"),
        F.max(delay).alias("max_delay_hours"),
    )


def approx_distinct_by_day(
    df: DataFrame, key: str, ts_col: str, rsd: float = 0.01
) -> DataFrame:
    """Per UTC day: exact rows and a HyperLogLog++ estimate of distinct
    non-NULL ``key`` values (relative standard deviation ``rsd``)."""
    return df.groupBy(utc_date(ts_col).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_distinct_ids"),
    )


def approx_quantiles_by_day(
    df: DataFrame,
    value: str,
    ts_col: str,
    quantiles=(0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Per UTC day: exact count of non-NULL ``value`` and approximate
    quantiles that are values of the group (rank error at most
    ``1/accuracy`` of the count)."""
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    grouped = (
        df.where(F.col(value).isNotNull())
        .groupBy(utc_date(ts_col).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    names = [f"p{round(x * 100)}" for x in quantiles]
    return grouped.select(
        "pickup_date",
        "n",
        *[F.get("_q", i).cast("double").alias(n) for i, n in enumerate(names)],
    )


def count_change_freshness(
    observations: DataFrame, as_of, max_hours: float = DEFAULTS.max_hours
) -> DataFrame:
    """Freshness of every table from its row-count readings.

    A table is as fresh as the last time its count changed: readings
    before ``as_of`` are ordered by time (then count), a reading is a
    change when it is the first or differs from the one before, and the
    table is ``STALE`` when its latest change is over ``max_hours`` old.
    Only grouped aggregates and joins with one row per table are used, so
    a table with very many readings is never sorted in one task.
    """
    readings = observations.where(
        F.col("row_count").isNotNull() & (F.col("observed_at") < ts_lit(as_of))
    ).select(
        qualified_name().alias("table_name"), "observed_at", "row_count"
    )
    # readings in (observed_at, row_count) order; the latest change is the
    # first reading after the last one whose count differs from the final
    # count, or the first reading when the count never changed
    reading = F.struct("observed_at", "row_count")
    readings = readings.withColumn("_r", reading)
    last = readings.groupBy("table_name").agg(F.max("_r").alias("_last"))
    with_last = readings.join(last, "table_name")
    differs = with_last.groupBy("table_name").agg(
        F.max(F.when(F.col("row_count") != F.col("_last.row_count"), F.col("_r")))
        .alias("_differs")
    )
    after = with_last.join(differs, "table_name").where(
        F.col("_differs").isNull() | (F.col("_r") > F.col("_differs"))
    )
    per_table = after.groupBy("table_name").agg(
        F.min("_r").getField("observed_at").alias("last_change_at"),
        F.max("_last").alias("_last"),
    )
    all_tables = observations.select(qualified_name().alias("table_name")).distinct()
    joined = all_tables.join(per_table, "table_name", "left")
    hours = hours_between(ts_lit(as_of), F.col("last_change_at"))
    return joined.select(
        "table_name",
        "last_change_at",
        hours.alias("hours_since_change"),
        F.col("_last.row_count").alias("last_row_count"),
        freshness_status(hours, max_hours).alias("status"),
    )


def _profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of a table, from one pass over it. Distinct values
    are counted by sketches of their hashes, so all types cost the same."""
    figures, rows = {"rows": F.count(F.lit(1))}, []
    for i, f in enumerate(df.schema.fields):
        c, kind = F.col(f"`{f.name}`"), f.dataType.simpleString()
        number, time = kind.startswith(NUMERIC), kind.startswith(("date", "timestamp"))
        value = c.cast("double") if number else F.lit(None).cast("double")
        instant = as_instant(c, f.dataType) if time else F.lit(None).cast("timestamp")
        own = {
            "nulls": F.count_if(c.isNull()),
            "approx_distinct": F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(14))),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "mean_value": F.avg(value),
            "earliest": F.min(instant),
            "latest": F.max(instant),
        }
        figures |= {f"{n}{i}": e for n, e in own.items()}
        rows.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.col("rows").alias("rows"),
            *(F.col(f"{n}{i}").alias(n) for n in own)))
    return df.agg(*(e.alias(n) for n, e in figures.items())).select(F.inline(F.array(*rows)))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: ``rows``, ``nulls``,
    ``approx_distinct`` (of the values that are not null, mostly within 2 %),
    ``min_value``, ``max_value`` and ``mean_value`` of numbers (NaN is above
    all others), and ``earliest`` and ``latest`` of dates and timestamps."""
    return reduce(DataFrame.unionByName, [_profile(n, df) for n, df in tables.items()])
