"""The daily monitoring jobs and their restartable variants.

Every job writes through :mod:`tablewatch.sources.store` and is safe to
rerun: current-state tables are overwritten, histories are upserted by
key on the dates a run touches, and the test-result log is replaced by
run date. A job stopped part-way is simply run again.

Result tables in a store:

``dq_table_freshness``  freshness of each monitored table (overwrite)
``dq_rowcount_drift``   daily counts and drift status (by ``checked_date``)
``schema_snapshots``    daily column snapshots and changes (by ``snapshot_date``)
``dq_run_results``      the test-result log (by ``run_date``)
``quarantine``          artifacts that could not be loaded (overwrite)
``check_results``       outcome of each declared check (overwrite)
``alerts``              today's alert rows (overwrite)
``load_totals``         results loaded, passed and failed per run date of the last load
``quarantine_by_day``   unloadable artifacts of each received day (incremental loader)
``load_progress``       received days already loaded by the incremental loader
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tablewatch.config import DEFAULTS, day_of, ts_lit
from tablewatch.functions.timecols import utc_date
from tablewatch.operators import alerts as al
from tablewatch.operators import checks as ck
from tablewatch.operators import freshness as fr
from tablewatch.operators import results as rs
from tablewatch.operators import schema as sc
from tablewatch.operators import volume as vo
from tablewatch.sources import artifacts as ar
from tablewatch.sources.store import (
    history_scan,
    read_stored,
    rebalanced,
    table_in,
    write_replace,
    write_replace_date,
    write_upsert,
)

DRIFT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("checked_date", DateType()),
        StructField("checked_at", TimestampType()),
        StructField("row_count", LongType()),
        StructField("avg_7day_row_count", DoubleType()),
        StructField("drift_status", StringType()),
    ]
)
FRESHNESS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("last_record_ts", TimestampType()),
        StructField("checked_at", TimestampType()),
        StructField("hours_since_last_record", DoubleType()),
        StructField("freshness_status", StringType()),
    ]
)
ALERT_SCHEMA = StructType(
    [
        StructField("alert_date", DateType()),
        StructField("kind", StringType()),
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("message", StringType()),
    ]
)
PROGRESS_SCHEMA = StructType([StructField("received_date", DateType())])

DRIFT_KEYS = ["table_name", "checked_date"]
SCHEMA_KEYS = sc.KEYS + ["snapshot_date"]


def stored(spark: SparkSession, store: str, name: str, schema: StructType) -> DataFrame | None:
    """A result table of a store, or ``None`` if it was never written."""
    return read_stored(spark, table_in(store, name), schema)


# ---------------------------------------------------------------- volume


def rowcount_drift_day(
    spark: SparkSession,
    observations: DataFrame,
    store: str,
    day,
    as_of,
    checked_at: str = "as_of",
    days: int = DEFAULTS.days,
    threshold: float = DEFAULTS.drift,
) -> DataFrame:
    """Run the volume job for one date and upsert its rows.

    The counts are the day's latest readings before ``as_of``; the
    baseline is read from the stored history of the ``days`` dates before.
    ``checked_at`` is ``"as_of"`` (the run's clock) or ``"reading"`` (the
    time of the chosen reading, as a backfill records it). Returns the
    day's rows as stored.
    """
    d = day_of(day)
    counts = vo.observed_daily_counts(observations, as_of, since=d, until=d)
    at = ts_lit(as_of) if checked_at == "as_of" else F.col("observed_at")
    counts = counts.select("table_name", "checked_date", at.alias("checked_at"), "row_count")
    path = table_in(store, "dq_rowcount_drift")
    history = history_scan(
        spark, path, DRIFT_SCHEMA, "checked_date", d - dt.timedelta(days=days), d - dt.timedelta(days=1)
    )
    rows = vo.drift_baseline(counts, history, days, threshold)
    write_upsert(spark, rows, path, DRIFT_KEYS, "checked_date", DRIFT_SCHEMA)
    return history_scan(spark, path, DRIFT_SCHEMA, "checked_date", d, d)


def rowcount_drift_backfill_store(
    spark: SparkSession, observations: DataFrame, store: str, as_of, until=None,
    days: int = DEFAULTS.days, threshold: float = DEFAULTS.drift,
) -> None:
    """Rebuild the stored volume history in one job (all dates up to
    ``until``, default the date of ``as_of``), replacing it."""
    last = day_of(until if until is not None else as_of)
    daily = vo.observed_daily_counts(observations, as_of, until=last).select(
        "table_name", "checked_date", F.col("observed_at").alias("checked_at"), "row_count"
    )
    rows = vo.drift_backfill(daily, days, threshold)
    rebalanced(rows, "checked_date").write.mode("overwrite").partitionBy(
        "checked_date"
    ).parquet(table_in(store, "dq_rowcount_drift"))


def rowcount_drift_catch_up(
    spark: SparkSession, observations: DataFrame, store: str, as_of,
    days: int = DEFAULTS.days, threshold: float = DEFAULTS.drift,
) -> DataFrame:
    """Resume the daily volume job after a stop.

    Finds the last stored date and runs the job once for each following
    date up to the date of ``as_of``, in order; each run reads the history
    the runs before it stored. Returns the whole stored history.
    """
    path = table_in(store, "dq_rowcount_drift")
    end = day_of(as_of)
    old = read_stored(spark, path, DRIFT_SCHEMA)
    last = old.agg(F.max("checked_date")).first()[0] if old is not None else None
    if last is None:
        first = observations.agg(F.min(utc_date("observed_at"))).first()[0]
        day = first
    else:
        day = last + dt.timedelta(days=1)
    while day is not None and day <= end:
        rowcount_drift_day(spark, observations, store, day, as_of, "reading", days, threshold)
        day += dt.timedelta(days=1)
    return read_stored(spark, path, DRIFT_SCHEMA)


# ---------------------------------------------------------------- schema


def schema_snapshot_day(spark: SparkSession, catalog: DataFrame, store: str, as_of) -> DataFrame:
    """Run the schema job for the date of ``as_of`` and upsert its rows.

    Today's snapshot is each table's latest export of the day; it is
    compared with yesterday's stored snapshot (removal rows excluded).
    Returns today's rows as stored.
    """
    d = day_of(as_of)
    today = sc.catalog_snapshots(catalog, since=d, until=d, as_of=as_of).withColumn(
        "snapshot_at", ts_lit(as_of)
    )
    path = table_in(store, "schema_snapshots")
    history = history_scan(
        spark, path, sc.HISTORY_SCHEMA, "snapshot_date", d - dt.timedelta(days=1), d - dt.timedelta(days=1)
    )
    if history is not None and read_stored(spark, path, sc.HISTORY_SCHEMA).isEmpty():
        history = None  # a history without rows is none: this is the first run
    rows = sc.schema_daily(today, history, as_of)
    write_upsert(spark, rows, path, SCHEMA_KEYS, "snapshot_date", sc.HISTORY_SCHEMA)
    return history_scan(spark, path, sc.HISTORY_SCHEMA, "snapshot_date", d, d)


def schema_backfill_store(spark: SparkSession, catalog: DataFrame, store: str, until) -> None:
    """Rebuild the stored schema history up to ``until``, replacing it."""
    last = day_of(until)
    snaps = sc.catalog_snapshots(catalog, until=last)
    rows = sc.schema_backfill(snaps, last, sc.first_snapshot_date(catalog)).select(*sc.HISTORY_COLUMNS)
    rebalanced(rows, "snapshot_date").write.mode("overwrite").partitionBy(
        "snapshot_date"
    ).parquet(table_in(store, "schema_snapshots"))


# ---------------------------------------------------------------- test results


def _replace_results(docs: DataFrame, store: str, project: str) -> DataFrame:
    """Replace the log's rows of every run date in ``docs`` by those of its
    latest document there, even if it has none. Returns the new rows."""
    latest = rs.latest_documents(docs)
    rows = rs.results_log(latest, project)
    write_replace_date(rs.with_loaded_dates(rows, latest), table_in(store, "dq_run_results"), "run_date")
    return rows


def load_run_results(
    spark: SparkSession, artifacts: DataFrame, store: str, project: str = "warehouse"
) -> DataFrame:
    """Load delivered artifacts into the stored log.

    Bad documents are written to ``quarantine``; the log's rows of every
    run date in the batch are replaced and other dates kept. The loaded,
    passed and failed totals per run date of the batch are stored as
    ``load_totals`` and returned.
    """
    write_replace(ar.run_artifacts_quarantine(artifacts), table_in(store, "quarantine"))
    rows = _replace_results(ar.valid_documents(artifacts), store, project)
    totals = table_in(store, "load_totals")
    write_replace(rs.run_summary(rows), totals)
    return spark.read.parquet(totals)


def stored_log(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored test-result log."""
    log = stored(spark, store, "dq_run_results", rs.LOG_SCHEMA)
    return None if log is None else rs.logged(log)


def incremental_results_load(
    spark: SparkSession, artifacts: DataFrame, store: str, project: str = "warehouse"
) -> DataFrame:
    """Load artifacts by received day, in order, resuming after a stop.

    Each received day is a batch: its bad documents replace that day's in
    ``quarantine_by_day``, and per run date its latest document replaces the
    log's rows. The day is then recorded in ``load_progress``. A later call
    starts with the last recorded day, which may have got more deliveries;
    earlier days are not read. Returns the stored log.
    """
    progress_path = table_in(store, "load_progress")
    done = read_stored(spark, progress_path, PROGRESS_SCHEMA)
    last = done.agg(F.max("received_date")).first()[0] if done is not None else None
    pending = artifacts
    if last is not None:
        pending = pending.where(F.col("received_at") >= ts_lit(last))
    days = [r[0] for r in pending.select(utc_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        batch = pending.where(
            (F.col("received_at") >= ts_lit(day)) & (F.col("received_at") < ts_lit(day + dt.timedelta(days=1))))
        bad = ar.run_artifacts_quarantine(batch).withColumn("received_date", F.lit(day))
        write_replace_date(bad, table_in(store, "quarantine_by_day"), "received_date")
        _replace_results(ar.valid_documents(batch), store, project)
        spark.createDataFrame([(day,)], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(progress_path)
    log = stored_log(spark, store)
    return spark.createDataFrame([], rs.LOG_SCHEMA) if log is None else log


# ---------------------------------------------------------------- daily run


def daily_run(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    freshness_columns: Sequence[tuple[str, str]],
    store: str,
    as_of,
    project: str = "warehouse",
    title: str = "Warehouse Health",
    thresholds=DEFAULTS,
) -> DataFrame:
    """One day of monitoring, end to end.

    ``tables`` holds the monitored tables and the inputs ``check_specs``,
    ``table_counts``, ``column_catalog`` and ``run_artifacts``;
    ``freshness_columns`` lists ``(table, time column)`` pairs. Steps:
    load test results, freshness (overwrite), volume and schema (upsert
    today), checks (overwrite), alerts (overwrite). Each step is
    idempotent, so the whole run can be repeated after a stop. Returns the
    status board read back from the stored tables.
    """
    d = day_of(as_of)
    load_run_results(spark, tables["run_artifacts"], store, project)
    fresh = fr.freshness_report(
        [(name, tables[name], column) for name, column in freshness_columns],
        as_of,
        thresholds.max_hours,
    )
    write_replace(fresh, table_in(store, "dq_table_freshness"))
    rowcount_drift_day(
        spark, tables["table_counts"], store, d, as_of, "as_of", thresholds.days, thresholds.drift
    )
    schema_snapshot_day(spark, tables["column_catalog"], store, as_of)
    checks = ck.check_suite(tables["check_specs"], tables, as_of)
    write_replace(checks, table_in(store, "check_results"))
    fresh_s = stored(spark, store, "dq_table_freshness", FRESHNESS_SCHEMA)
    drift_s = stored(spark, store, "dq_rowcount_drift", DRIFT_SCHEMA)
    schema_s = stored(spark, store, "schema_snapshots", sc.HISTORY_SCHEMA)
    feed = al.alert_feed(drift_s, fresh_s, schema_s, d, thresholds.max_hours)
    write_replace(feed, table_in(store, "alerts"))
    return al.health_summary(fresh_s, drift_s, stored_log(spark, store), d)
