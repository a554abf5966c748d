"""What each load batch brought that was new, and what it repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_audit(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """One row per ``batch_id``, with the earlier batch that it repeats most.

    Batches are ordered by their first ``loaded_at``. Keys that lie in the same
    batches are counted together before batches are paired, so a load that
    was doubled costs one pair and not one for each of its keys.
    """
    batches = df.groupBy("batch_id").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"), F.count("*").alias("rows"))
    held = df.select(key, "batch_id").distinct().join(batches.select("batch_id", "first_loaded_at"), "batch_id")
    sets = held.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("first_loaded_at", "batch_id"))).alias("batches")).groupBy(
        "batches").agg(F.count("*").alias("_keys"))
    each = sets.select("batches", "_keys", F.posexplode("batches").alias("_place", "_batch"))
    own = each.groupBy(F.col("_batch.batch_id").alias("batch_id")).agg(
        F.sum("_keys").alias("trips"), F.sum(F.when(F.col("_place") == 0, F.col("_keys")).otherwise(0)).alias("new_trips"))
    shared = (
        each.where("_place > 0")
        .select(F.col("_batch.batch_id").alias("batch_id"), F.explode(F.slice("batches", F.lit(1), F.col("_place"))).alias("_earlier"), "_keys")
        .groupBy("batch_id", "_earlier").agg(F.sum("_keys").alias("_shared"))
        .groupBy("batch_id").agg(F.min(F.struct((-F.col("_shared")).alias("less"), "_earlier")).alias("_most"))
    )
    return batches.join(own, "batch_id").join(shared, "batch_id", "left").select(
        "batch_id", "first_loaded_at", "last_loaded_at", "rows", "trips", "new_trips",
        F.col("_most._earlier.batch_id").alias("source_batch_id"), F.coalesce(-F.col("_most.less"), F.lit(0)).alias("shared_trips"))
