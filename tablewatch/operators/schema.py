"""Schema: column-level snapshots of tables and the changes between them.

A snapshot is one row per column: ``table_schema, table_name,
column_name, data_type, is_nullable, ordinal_position``. Snapshots come
from a daily catalog export (:func:`catalog_snapshots`) or from the
schemas of DataFrames (:func:`schema_snapshot`).

A column of today is compared with the previous snapshot of its table on
the three name keys, exactly and case-sensitively. The first match wins:
``COLUMN_ADDED``, ``TYPE_CHANGED``, ``NULLABILITY_CHANGED``, ``UNCHANGED``.
Positions are kept but never compared. Columns of the previous snapshot
missing today give ``COLUMN_REMOVED`` rows carrying their old type,
nullability and position. ``BASELINE`` labels a first run.

Catalog exports repeat the same names day after day, so their files are many
times smaller than their rows. Joins of snapshots are therefore merge joins:
by file size, Spark would send whole snapshots through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.window import Window

from tablewatch.config import date_lit, day_of, ts_lit
from tablewatch.functions.timecols import utc_date

COLUMN_ADDED = "COLUMN_ADDED"
TYPE_CHANGED = "TYPE_CHANGED"
NULLABILITY_CHANGED = "NULLABILITY_CHANGED"
UNCHANGED = "UNCHANGED"
COLUMN_REMOVED = "COLUMN_REMOVED"
BASELINE = "BASELINE"

KEYS = ["table_schema", "table_name", "column_name"]
ATTRS = ["data_type", "is_nullable", "ordinal_position"]
SNAPSHOT_COLUMNS = KEYS + ATTRS + ["snapshot_date", "snapshot_at"]
HISTORY_COLUMNS = SNAPSHOT_COLUMNS + ["schema_change"]

HISTORY_SCHEMA = StructType(
    [
        StructField("table_schema", StringType()),
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("is_nullable", StringType()),
        StructField("ordinal_position", IntegerType()),
        StructField("snapshot_date", DateType()),
        StructField("snapshot_at", TimestampType()),
        StructField("schema_change", StringType()),
    ]
)


def catalog_snapshots(catalog: DataFrame, since=None, until=None, as_of=None) -> DataFrame:
    """Each table's snapshot per UTC date from a column-catalog export.

    The snapshot of a date is the table's latest export that date (largest
    ``snapshot_at``); an export run twice a day counts once, and a column
    listed twice in one export with identical values gives one row. Exports
    after ``as_of`` are ignored; ``since``/``until`` bound the dates.

    Returns the snapshot columns with ``snapshot_date`` and the export's
    ``snapshot_at``. The latest export is a grouped maximum per (table,
    date), joined back with a semi join, so a very wide or often exported
    table is never gathered into one task.
    """
    cat = catalog
    if as_of is not None:
        cat = cat.where(F.col("snapshot_at") <= ts_lit(as_of))
    if since is not None:
        cat = cat.where(F.col("snapshot_at") >= ts_lit(day_of(since)))
    cat = cat.withColumn("snapshot_date", utc_date("snapshot_at"))
    if until is not None:
        cat = cat.where(F.col("snapshot_date") <= date_lit(until))
    day_keys = ["table_schema", "table_name", "snapshot_date"]
    last = cat.groupBy(*day_keys).agg(F.max("snapshot_at").alias("snapshot_at"))
    latest = cat.join(last.hint("merge"), day_keys + ["snapshot_at"], "left_semi")
    return latest.select(*SNAPSHOT_COLUMNS).dropDuplicates()


def schema_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    as_of,
    table_schema: str = "default",
) -> DataFrame:
    """Snapshot rows of the schemas of some DataFrames.

    Types are Spark's ``simpleString``; nullability is ``YES``/``NO`` and
    positions start at 1. Only the (small) schemas pass through the
    driver, never data.
    """
    rows = [
        (table_schema, name, f.name, f.dataType.simpleString(),
         "YES" if f.nullable else "NO", pos)
        for name, df in tables.items()
        for pos, f in enumerate(df.schema.fields, start=1)
    ]
    schema = "table_schema string, table_name string, column_name string, " \
        "data_type string, is_nullable string, ordinal_position int"
    snap = spark.createDataFrame(rows, schema)
    return snap.select(
        *KEYS, *ATTRS,
        date_lit(as_of).alias("snapshot_date"),
        ts_lit(as_of).alias("snapshot_at"),
    )


def schema_first_run(snapshot: DataFrame) -> DataFrame:
    """Every column of a first run labelled ``BASELINE``."""
    return snapshot.withColumn("schema_change", F.lit(BASELINE)).select(*HISTORY_COLUMNS)


def change_label(today: str = "t", prev: str = "p") -> Column:
    """The change label of a today/previous column pair (first match wins)."""
    def t(c: str) -> Column:
        return F.col(f"{today}.{c}")

    def p(c: str) -> Column:
        return F.col(f"{prev}.{c}")

    return (
        F.when(p("column_name").isNull(), F.lit(COLUMN_ADDED))
        .when(~t("data_type").eqNullSafe(p("data_type")), F.lit(TYPE_CHANGED))
        .when(~t("is_nullable").eqNullSafe(p("is_nullable")), F.lit(NULLABILITY_CHANGED))
        .otherwise(F.lit(UNCHANGED))
    )


def previous_snapshot(history: DataFrame, day) -> DataFrame:
    """The stored snapshot of ``day`` without its ``COLUMN_REMOVED`` rows."""
    return history.where(
        (F.col("snapshot_date") == date_lit(day))
        & (F.col("schema_change") != F.lit(COLUMN_REMOVED))
    ).select(*KEYS, *ATTRS)


def schema_diff(today: DataFrame, prev: DataFrame) -> DataFrame:
    """Label today's columns against a previous snapshot (three-key join)."""
    joined = today.alias("t").join(
        prev.select(*KEYS, *ATTRS).alias("p").hint("merge"),
        [F.col(f"t.{k}") == F.col(f"p.{k}") for k in KEYS],
        "left",
    )
    return joined.select(
        *[F.col(f"t.{c}") for c in SNAPSHOT_COLUMNS],
        change_label().alias("schema_change"),
    )


def schema_removed(today: DataFrame, prev: DataFrame, day, snapshot_at) -> DataFrame:
    """``COLUMN_REMOVED`` rows for previous columns missing today.

    A table absent today loses all of its columns. ``snapshot_at`` may be
    an instant or ``None`` (stored as NULL).
    """
    gone = prev.select(*KEYS, *ATTRS).join(today.select(*KEYS).hint("merge"), KEYS, "left_anti")
    at = ts_lit(snapshot_at) if snapshot_at is not None else F.lit(None).cast("timestamp")
    return gone.select(
        *KEYS, *ATTRS,
        date_lit(day).alias("snapshot_date"),
        at.alias("snapshot_at"),
        F.lit(COLUMN_REMOVED).alias("schema_change"),
    )


def schema_daily(today: DataFrame, history: DataFrame | None, as_of) -> DataFrame:
    """One day of the schema job: labelled columns plus removals.

    ``today`` is the day's snapshot; ``history`` the stored schema table, or
    ``None`` on the first run (all ``BASELINE``, no removals). The previous
    snapshot is yesterday's stored snapshot without its removal rows.
    """
    if history is None:
        return schema_first_run(today)
    day = day_of(as_of)
    prev = previous_snapshot(history, day - dt.timedelta(days=1))
    return schema_diff(today, prev).unionByName(schema_removed(today, prev, day, as_of))


def first_snapshot_date(snapshots: DataFrame) -> dt.date | None:
    """The date of the earliest export, from snapshots or, without building
    these, from the catalog itself."""
    return snapshots.agg(utc_date(F.min("snapshot_at"))).first()[0]


def _labelled_history(snaps: DataFrame, prev: DataFrame, first_day: dt.date | None) -> DataFrame:
    """Every row of ``snaps`` with its change label, and a removal row for
    each column of ``prev`` that ``snaps`` lacks on the same date.

    ``prev`` holds for each date the columns to compare with. One full join
    gives both kinds of rows.
    """
    t = snaps.withColumn("_listed", F.lit(True)).alias("t")
    p = prev.alias("p").hint("merge")
    keys = [F.col(f"t.{k}") == F.col(f"p.{k}") for k in KEYS + ["snapshot_date"]]
    listed = F.col("t._listed").isNotNull()
    return t.join(p, keys, "full").select(
        *[F.when(listed, F.col(f"t.{c}")).otherwise(F.col(f"p.{c}")).alias(c) for c in KEYS + ATTRS + ["snapshot_date"]],
        F.col("t.snapshot_at").alias("snapshot_at"),
        F.when(~listed, F.lit(COLUMN_REMOVED))
        .when(F.col("t.snapshot_date") == F.lit(first_day), F.lit(BASELINE))
        .otherwise(change_label())
        .alias("schema_change"),
    ).select(*HISTORY_COLUMNS)


def schema_backfill(snapshots: DataFrame, last_day, first_day: dt.date | None) -> DataFrame:
    """The whole schema history, each day against the day before.

    ``snapshots`` holds every table's snapshot per date (see
    :func:`catalog_snapshots`). ``first_day``, the first date of any snapshot,
    is all ``BASELINE``. Later columns are labelled against the same table's
    snapshot of the previous calendar day, so a missed export makes every
    column look added the next day. Removals are emitted for every date
    after the first up to ``last_day``, with a NULL ``snapshot_at``.
    """
    prev = snapshots.select(
        *KEYS, *ATTRS,
        F.date_add("snapshot_date", 1).alias("snapshot_date"),
    )
    return _labelled_history(snapshots, prev, first_day).where(
        (F.col("schema_change") != F.lit(COLUMN_REMOVED)) | (F.col("snapshot_date") <= date_lit(last_day))
    )


def schema_diff_vs_latest(snapshots: DataFrame, first_day: dt.date | None) -> DataFrame:
    """Schema history comparing each day with each column's latest state.

    For a table's snapshot on a date, the previous state of a column is
    what it was on the table's previous snapshot date, whatever the gap:
    missed export days raise no false additions. A column's latest state
    is its row on that date, or absent if it had none (a removal row
    there, or nothing because it was already gone). Removals are emitted
    only on dates the table has a snapshot. ``first_day``, the first date of any
    snapshot, is all ``BASELINE``.
    """
    table_days = snapshots.select("table_schema", "table_name", "snapshot_date").distinct()
    w = Window.partitionBy("table_schema", "table_name").orderBy("snapshot_date")
    following = table_days.withColumn("next_date", F.lead("snapshot_date").over(w)).where("next_date is not null")
    prev = snapshots.join(following.hint("merge"), ["table_schema", "table_name", "snapshot_date"]).select(
        *KEYS, *ATTRS, F.col("next_date").alias("snapshot_date")
    )
    return _labelled_history(snapshots, prev, first_day)


def report_schema_changes(history: DataFrame) -> DataFrame:
    """Every change in a schema history, newest first."""
    return (
        history.where(~F.col("schema_change").isin(UNCHANGED, BASELINE))
        .select(*KEYS, "data_type", "schema_change", "snapshot_date")
        .orderBy(F.desc("snapshot_date"), *KEYS)
    )
