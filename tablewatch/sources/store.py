"""Result tables and daily histories on shared storage.

Monitor outputs are Parquet tables under a *store* folder. Current-state
tables are rebuilt in full; daily histories are partitioned by their date
column so that a run rewrites only the dates it touches and reads of
earlier dates are partition-pruned.

Writes are idempotent: running the same batch twice leaves the same table.
Plain Parquet has no transactions, so one writer per table is assumed.
Before a history is rewritten from rows that were read out of that same
history, the merged rows are checkpointed into the session's checkpoint
folder; the write then no longer depends on the files it replaces, and a
lost executor recomputes from the checkpoint, not from a half-written
table.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Also makes it the SparkContext's checkpoint folder so ``checkpoint()``
    works. Where the session names none, a context that runs in one local
    process gets a temporary folder; on a cluster that is an error.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if re.fullmatch(r"local(\[[^-]*\])?", context.master) is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; monitor stores and checkpoints "
                "need a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="tablewatch-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def new_store(spark: SparkSession, label: str = "store") -> str:
    """A fresh, empty store folder under the shared folder."""
    return f"{shared_dir(spark)}/tablewatch-{label}-{uuid.uuid4().hex[:12]}"


def table_in(store: str, name: str) -> str:
    """Path of result table ``name`` in a store."""
    return f"{store.rstrip('/')}/{name}"


def settled(df: DataFrame) -> DataFrame:
    """``df`` as a table of its own, for results that several steps read or
    whose size Spark should know before it plans the next step."""
    path = new_store(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Read a stored table with its declared schema; ``None`` if absent."""
    try:
        df = spark.read.schema(schema).parquet(path)
        _ = df.schema  # resolves the path now, so absence is seen here
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return df.select(*schema.fieldNames())


def history_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_col: str,
    since=None,
    until=None,
) -> DataFrame | None:
    """Earlier output of a monitor between two dates (both inclusive).

    Returns ``None`` when the history does not exist yet, which the
    monitors treat as their first run. The bounds are literals on the
    partition column, so only the needed date folders are read.
    """
    df = read_stored(spark, path, schema)
    if df is None:
        return None
    if since is not None:
        df = df.where(F.col(date_col) >= F.lit(since))
    if until is not None:
        df = df.where(F.col(date_col) <= F.lit(until))
    return df


def write_replace(df: DataFrame, path: str) -> None:
    """Rebuild a table in full with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_replace_date(df: DataFrame, path: str, date_col: str) -> None:
    """Replace the dates present in ``df`` and keep every other date.

    The table is created when absent. A batch with no rows changes
    nothing. Rerunning the same batch gives the same table.
    """
    (
        rebalanced(df, date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def rebalanced(df: DataFrame, date_col: str) -> DataFrame:
    """``df`` grouped into write tasks by date, so each date is written as
    few files; adaptive execution still splits a date that is too large
    for one task and merges small ones."""
    return df.hint("rebalance", date_col)


def write_upsert(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    keys: list[str],
    date_col: str,
    schema: StructType,
) -> None:
    """Insert or replace rows of ``df`` by ``keys``; keep all other rows.

    ``date_col`` must be one of the keys and is the partition column. Only
    dates present in the batch are rewritten: their stored rows whose key
    is not in the batch are carried over next to the batch rows. Where the
    date is the whole key there are none, so the batch replaces its dates.
    """
    if date_col not in keys:
        raise ValueError("the partition column must be part of the key")
    batch = df.select(*schema.fieldNames())
    old = read_stored(spark, path, schema) if set(keys) != {date_col} else None
    if old is None:
        write_replace_date(batch, path, date_col)
        return
    touched = batch.select(date_col).distinct()
    kept = old.join(touched, date_col, "left_semi").join(
        batch.select(*keys).hint("merge"), keys, "left_anti"
    )
    merged = kept.unionByName(batch)
    shared_dir(spark)
    merged = merged.checkpoint(eager=True)
    write_replace_date(merged, path, date_col)
