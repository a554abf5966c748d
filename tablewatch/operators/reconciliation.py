"""A daily rollup side by side with the rows that it summarises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.timecols import utc_date


def latest_versions(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """For each ``key``, the values of ``order`` in its row with the greatest
    ones, compared in that order; null is lowest, NaN highest.

    A grouped maximum, combined before the shuffle: a key that was loaded over
    and over costs one row for each task.
    """
    return df.groupBy(key).agg(F.max(F.struct(*order)).alias("_row")).select(key, "_row.*")


def rollup_reconciliation(rollup: DataFrame, trips: DataFrame) -> DataFrame:
    """Trip counts and revenue of each date, by the rollup and by the trips.

    Each ``trip_id`` counts once, by the version loaded last; the rollup by
    the row refreshed last, with ``rollup_rows`` telling how many it has. A
    date that one side lacks has counts of 0 and no other figures there.
    """
    versions = latest_versions(trips, "trip_id", ["loaded_at", "batch_id", "pickup_ts", "total_amount"])
    facts = versions.where("pickup_ts is not null").groupBy(utc_date("pickup_ts").alias("trip_date")).agg(
        F.count("*").alias("fact_trips"), F.sum("total_amount").alias("fact_revenue"))
    latest = F.max(F.struct("refreshed_at", "trip_count", "total_revenue")).alias("_row")
    rolled = rollup.groupBy("trip_date").agg(F.count("*").alias("rollup_rows"), latest)
    none = F.lit(0).cast("long")
    return facts.join(rolled, "trip_date", "full").select(
        "trip_date",
        F.coalesce("rollup_rows", none).alias("rollup_rows"),
        F.col("_row.trip_count").alias("rollup_trips"),
        F.coalesce("fact_trips", none).alias("fact_trips"),
        (F.col("_row.trip_count") - F.coalesce("fact_trips", none)).alias("trip_gap"),
        F.col("_row.total_revenue").alias("rollup_revenue"),
        "fact_revenue",
    )
