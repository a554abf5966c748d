"""The daily run on a store that lasts.

Each run adds its own day to the stored histories and reads only input that
arrived since the run before. All of its tables are published as one release
(:mod:`tablewatch.sources.releases`): a run that stops changes nothing and is
simply run again, and repeating a finished run does nothing.

Tables: ``dq_rowcount_drift`` (by ``checked_date``), ``schema_snapshots`` (by
``snapshot_date``), ``dq_run_results`` and ``loaded_runs``, the document that
each run date's results came from (both by ``run_date``), ``quarantine`` (by
``checked_date``, the day of the run that met the document), ``boards`` (status
boards, by ``board_date``), and of the latest run ``dq_table_freshness``, ``check_results`` and ``alerts``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewatch.config import DEFAULTS, date_lit, day_of, parse_instant, ts_lit
from tablewatch.operators import alerts as al
from tablewatch.operators import checks as ck
from tablewatch.operators import freshness as fr
from tablewatch.operators import results as rs
from tablewatch.operators import schema as sc
from tablewatch.operators import volume as vo
from tablewatch.plans.daily import DRIFT_SCHEMA
from tablewatch.sources import artifacts as ar
from tablewatch.sources.releases import Release, Update, open_release, publish
from tablewatch.sources.store import settled

BOARD_SCHEMA = StructType().add("board_date", "date").add("check", "string").add("status", "string").add("detail", "string")
RUNS_SCHEMA = StructType().add("run_date", "date").add("run_at", "timestamp").add("artifact_id", "long")
#: When a row of each input arrived; the other inputs are read whole.
ARRIVAL = {
    "trips": "loaded_at",
    "daily_trips": "refreshed_at",
    "table_counts": "observed_at",
    "column_catalog": "snapshot_at",
    "run_artifacts": "received_at",
}


def arrived(tables: Mapping[str, DataFrame], before, arrival: Mapping[str, str] = ARRIVAL) -> dict[str, DataFrame]:
    """The tables as they stood at an instant."""
    return {n: df.where(F.col(arrival[n]) < ts_lit(before)) if n in arrival else df for n, df in tables.items()}


def results_update(now: Release, artifacts: DataFrame, project: str) -> dict[str, Update]:
    """Updates of ``dq_run_results`` and ``loaded_runs`` by newly received
    documents. One replaces a run date's results only if it is from a later
    run than those; of copies the one with the lowest id counts."""
    spark = artifacts.sparkSession
    latest = rs.latest_documents(ar.valid_documents(artifacts))
    old = now.read("loaded_runs", RUNS_SCHEMA)
    if old is not None:
        have = old.select("run_date", F.struct("run_at", -F.col("artifact_id")).alias("have"))
        newer = F.col("have").isNull() | (F.struct("run_at", -F.col("artifact_id")) > F.col("have"))
        latest = latest.join(have, "run_date", "left").where(newer).drop("have")
    latest = settled(latest)  # parsed once, for both tables and the list of days
    days = [r[0] for r in latest.select("run_date").distinct().collect()]
    return {
        "dq_run_results": Update(rs.results_log(latest, project), "run_date", days),
        "loaded_runs": Update(latest.select(*RUNS_SCHEMA.fieldNames()), "run_date", days),
    }


def start_store(spark: SparkSession, tables: Mapping[str, DataFrame], store: str, before, project: str = "warehouse") -> bool:
    """Fills a new store with the history that daily runs up to ``before``
    would have left, from all readings, exports and documents until then."""
    seen = arrived(tables, before)
    last = day_of(parse_instant(before) - dt.timedelta(microseconds=1))
    counts = vo.observed_daily_counts(seen["table_counts"], before, until=last).select(
        "table_name", "checked_date", F.col("observed_at").alias("checked_at"), "row_count")
    documents = seen["run_artifacts"]
    catalog = seen["column_catalog"]
    columns = sc.schema_backfill(sc.catalog_snapshots(catalog, until=last), last, sc.first_snapshot_date(catalog))
    updates = {
        "dq_rowcount_drift": Update(vo.drift_backfill(counts), "checked_date"),
        "schema_snapshots": Update(columns.select(*sc.HISTORY_COLUMNS), "snapshot_date"),
        "quarantine": Update(ar.run_artifacts_quarantine(documents).withColumn("checked_date", date_lit(last)), "checked_date"),
    } | results_update(open_release(spark, store), documents, project)
    return publish(spark, store, "start", updates, before)


def run_day(spark: SparkSession, tables: Mapping[str, DataFrame], freshness_columns: Sequence[tuple[str, str]], store: str, as_of,
            project: str = "warehouse", thresholds=DEFAULTS) -> DataFrame:
    """Monitors the last day before ``as_of`` and returns its status board.

    ``tables`` holds the monitored tables and the inputs ``check_specs``,
    ``table_counts``, ``column_catalog`` and ``run_artifacts``; only rows that
    arrived before ``as_of`` are seen. Of the documents, only those are parsed
    that arrived since the release before. A day that was already published
    is not run again.
    """
    now, label = open_release(spark, store), f"daily {parse_instant(as_of).isoformat()}"
    last = parse_instant(as_of) - dt.timedelta(microseconds=1)
    day, week, eve = day_of(last), day_of(last) - dt.timedelta(days=thresholds.days), day_of(last) - dt.timedelta(days=1)
    if label not in now.labels:
        seen = arrived(tables, as_of)
        documents = seen["run_artifacts"]
        if now.seen_micros is not None:
            documents = documents.where(F.col("received_at") >= F.timestamp_micros(F.lit(now.seen_micros)))
        counts = vo.observed_daily_counts(seen["table_counts"], as_of, since=day, until=day).select(
            "table_name", "checked_date", ts_lit(as_of).alias("checked_at"), "row_count")
        drift = settled(vo.drift_baseline(
            counts, now.read("dq_rowcount_drift", DRIFT_SCHEMA, week, eve), thresholds.days, thresholds.drift))
        columns = sc.catalog_snapshots(seen["column_catalog"], since=day, until=day)
        changes = settled(sc.schema_daily(columns, now.read("schema_snapshots", sc.HISTORY_SCHEMA, eve, eve), last))
        fresh = settled(fr.freshness_report([(n, seen[n], c) for n, c in freshness_columns], as_of, thresholds.max_hours))
        updates = results_update(now, documents, project)
        log = updates["dq_run_results"]
        tests = log.rows if day in log.only else now.read("dq_run_results", rs.LOG_SCHEMA, day, day)
        board = al.health_summary(fresh, drift, log.rows if tests is None else tests, day)
        feed = al.alert_feed(drift, fresh.withColumn("checked_at", ts_lit(last)), changes, day, thresholds.max_hours)
        bad = ar.run_artifacts_quarantine(documents).withColumn("checked_date", date_lit(day))
        publish(spark, store, label, updates | {
            "dq_rowcount_drift": Update(drift, "checked_date", [day]),
            "schema_snapshots": Update(changes, "snapshot_date", [day]),
            "quarantine": Update(bad, "checked_date", [day]),
            "dq_table_freshness": Update(fresh),
            "check_results": Update(ck.check_suite(seen["check_specs"], seen, as_of)),
            "alerts": Update(feed),
            "boards": Update(board.withColumn("board_date", date_lit(day)), "board_date", [day]),
        }, as_of)
    return open_release(spark, store).read("boards", BOARD_SCHEMA, day, day)
