"""Named jobs over a folder of warehouse tables.

Each job takes ``(spark, base)``, where ``base`` is a folder holding one
``<name>.parquet`` per table, and returns a DataFrame. The input tables
are ``trips`` (the fact table, on ``pickup_ts``/``loaded_at``),
``daily_trips`` (its daily rollup, on ``trip_date``), ``zones``,
``check_specs``, ``table_counts`` (row-count readings of every warehouse
table), ``column_catalog`` (daily column-catalog exports) and
``run_artifacts`` (delivered test-run documents).

The monitoring clock comes from :func:`tablewatch.config.session_as_of`.
Jobs that store results write into a fresh store under the session's
``spark.checkpoint.dir`` and return what they read back from it. Where a
daily job needs the history that earlier days' runs would have left, the
history is first rebuilt from the same inputs with the backfill jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.config import DEFAULTS, date_lit, day_of, session_as_of, ts_lit
from tablewatch.functions.timecols import utc_date
from tablewatch.operators import alerts as al
from tablewatch.operators import assertions as at
from tablewatch.operators import backtest as bt
from tablewatch.operators import check_history as ch
from tablewatch.operators import checks as ck
from tablewatch.operators import distributions as ds
from tablewatch.operators import failing_rows as fa
from tablewatch.operators import freshness as fr
from tablewatch.operators import incidents as ic
from tablewatch.operators import load_audit as la
from tablewatch.operators import probes as pr
from tablewatch.operators import profiles as pf
from tablewatch.operators import reconciliation as rc
from tablewatch.operators import repair as rp
from tablewatch.operators import results as rs
from tablewatch.operators import schema as sc
from tablewatch.operators import suggestions as sg
from tablewatch.operators import volume as vo
from tablewatch.plans import daily as dl
from tablewatch.plans import lasting as ls
from tablewatch.sources import artifacts as ar
from tablewatch.sources import releases as rl
from tablewatch.sources.store import new_store, read_stored, table_in, write_replace, write_replace_date
from tablewatch.sources.tables import existing, read_table, table_path

MONITORED_FRESHNESS = (("trips", "pickup_ts"), ("daily_trips", "trip_date"))
CHECKED_TABLES = ("trips", "daily_trips", "zones")
HISTORY_DAYS = 30
TRIP_CODES = ("vendor_code", "payment_type", "store_flag", "pickup_zone", "dropoff_zone", "passenger_count")
TRIP_AMOUNTS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")


# Ways to pay that the trips feed may name.
PAYMENT_TYPES = ["card", "cash", "no_charge", "dispute", "unknown"]


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _checked(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {n: _t(spark, base, n) for n in CHECKED_TABLES}


def _yesterday(as_of) -> dt.date:
    return day_of(as_of) - dt.timedelta(days=1)


# ------------------------------------------------------------ freshness


def freshness_rows(spark: SparkSession, base: str, as_of) -> DataFrame:
    return fr.freshness_report(
        [(n, _t(spark, base, n), c) for n, c in MONITORED_FRESHNESS], as_of
    )


def freshness_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Freshness of the monitored tables, rebuilt in full in the store."""
    as_of = session_as_of(spark)
    store = new_store(spark, "freshness")
    write_replace(freshness_rows(spark, base, as_of), table_in(store, "dq_table_freshness"))
    return dl.stored(spark, store, "dq_table_freshness", dl.FRESHNESS_SCHEMA)


def report_stale(spark: SparkSession, base: str) -> DataFrame:
    """Stale monitored tables, stalest first."""
    return fr.report_stale(freshness_rows(spark, base, session_as_of(spark)))


def fleet_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Freshness of every warehouse table from when its count last changed."""
    return pf.count_change_freshness(_t(spark, base, "table_counts"), session_as_of(spark))


def freshness_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Freshness of trips as seen at the clock's time of day on each of
    the last 30 days."""
    as_of = session_as_of(spark)
    cps = [as_of - dt.timedelta(days=i) for i in range(HISTORY_DAYS - 1, -1, -1)]
    return fr.freshness_timeline(_t(spark, base, "trips"), "trips", "pickup_ts", "loaded_at", cps)


def zone_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Freshness of trips per pickup zone, known zones and unknown ids."""
    as_of = session_as_of(spark)
    per_zone = fr.freshness_by_key(_t(spark, base, "trips"), "pickup_zone", "pickup_ts", as_of)
    zones = _t(spark, base, "zones").select(F.col("zone_id"), F.lit(True).alias("known"))
    joined = zones.join(
        per_zone.withColumnRenamed("pickup_zone", "zone_id"), "zone_id", "full_outer"
    )
    hours = F.col("hours_since_last_record")
    return joined.select(
        "zone_id",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("trips"),
        "last_record_ts",
        hours.alias("hours_since_last_record"),
        fr.freshness_status(hours).alias("freshness_status"),
    )


# ------------------------------------------------------------ volume


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Dated whole-table row counts of the checked tables."""
    return vo.row_counts(_checked(spark, base), session_as_of(spark))


def _drift_store(spark: SparkSession, base: str, until, label: str) -> str:
    store = new_store(spark, label)
    dl.rowcount_drift_backfill_store(
        spark, _t(spark, base, "table_counts"), store, session_as_of(spark), until
    )
    return store


def rowcount_drift_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Today's volume rows after the earlier days' history is in place."""
    as_of = session_as_of(spark)
    store = _drift_store(spark, base, _yesterday(as_of), "drift")
    return dl.rowcount_drift_day(spark, _t(spark, base, "table_counts"), store, as_of, as_of)


def rowcount_drift_first_run(spark: SparkSession, base: str) -> DataFrame:
    """Volume job with no stored history: every count is a baseline."""
    as_of = session_as_of(spark)
    store = new_store(spark, "drift-first")
    return dl.rowcount_drift_day(spark, _t(spark, base, "table_counts"), store, as_of, as_of)


def rowcount_drift_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The whole volume history rebuilt in one job."""
    as_of = session_as_of(spark)
    store = _drift_store(spark, base, None, "drift-backfill")
    return read_stored(spark, table_in(store, "dq_rowcount_drift"), dl.DRIFT_SCHEMA)


def rowcount_drift_catch_up(spark: SparkSession, base: str) -> DataFrame:
    """Resume the daily volume job stopped eleven days before the clock."""
    as_of = session_as_of(spark)
    stopped_after = day_of(as_of) - dt.timedelta(days=11)
    store = _drift_store(spark, base, stopped_after, "drift-catch-up")
    return dl.rowcount_drift_catch_up(spark, _t(spark, base, "table_counts"), store, as_of)


def _daily_counts(spark: SparkSession, base: str, as_of) -> DataFrame:
    return vo.observed_daily_counts(_t(spark, base, "table_counts"), as_of).select(
        "table_name", "checked_date", F.col("observed_at").alias("checked_at"), "row_count"
    )


def _backfill_rows(spark: SparkSession, base: str, as_of) -> DataFrame:
    return vo.drift_backfill(_daily_counts(spark, base, as_of))


def drift_settings_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What the volume monitor would have raised with other windows and
    thresholds."""
    return bt.drift_settings(_daily_counts(spark, base, session_as_of(spark)), (3, 7, 14, 28), (5, 10, 20, 30, 50))


def report_drift(spark: SparkSession, base: str) -> DataFrame:
    """Every drifted table-day of the volume history, newest first."""
    return vo.report_drift(_backfill_rows(spark, base, session_as_of(spark)))


def drift_alert_history(spark: SparkSession, base: str) -> DataFrame:
    """The drift alerts of every drifted table-day of the history."""
    return al.alert_drift(_backfill_rows(spark, base, session_as_of(spark)))


def stale_alert_history(spark: SparkSession, base: str) -> DataFrame:
    """The stale-table alerts trips would have raised at each day's check
    of the freshness timeline."""
    return al.alert_stale(freshness_timeline(spark, base))


def zone_volume_drift(spark: SparkSession, base: str) -> DataFrame:
    """Daily trips per pickup zone against the zone's seven-day average."""
    as_of = session_as_of(spark)
    end = day_of(as_of)
    start = end - dt.timedelta(days=HISTORY_DAYS)
    counts = vo.keyed_daily_counts(
        _t(spark, base, "trips").where(F.col("pickup_zone").isNotNull()),
        ["pickup_zone"], "pickup_ts", "trip_count", "trip_date", start, end,
    )
    return vo.trailing_drift(
        counts, ["pickup_zone"], "trip_date", "trip_count", "avg_7day_count"
    ).select("pickup_zone", "trip_date", "trip_count", "avg_7day_count", "drift_status")


def trips_rowcount_drift(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table row count of trips at each day's end, with drift."""
    as_of = session_as_of(spark)
    start = day_of(as_of) - dt.timedelta(days=HISTORY_DAYS)
    counts = vo.cumulative_load_counts(_t(spark, base, "trips"), "loaded_at", start, as_of)
    out = vo.trailing_drift(counts, [], "checked_date", "row_count", "avg_7day_row_count")
    return out.select(
        F.lit("trips").alias("table_name"),
        "checked_date", "row_count", "avg_7day_row_count", "drift_status",
    )


def daily_arrivals_drift(spark: SparkSession, base: str) -> DataFrame:
    """Rows landed in trips per load day against the previous week's."""
    counts = vo.keyed_daily_counts(
        _t(spark, base, "trips"), [], "loaded_at", "arrivals", "load_date"
    )
    return vo.trailing_drift(counts, [], "load_date", "arrivals", "avg_7day_arrivals").select(
        "load_date", "arrivals", "avg_7day_arrivals", "drift_status"
    )


# ------------------------------------------------------------ schema


def _today_snapshot(spark: SparkSession, base: str, as_of) -> DataFrame:
    d = day_of(as_of)
    return sc.catalog_snapshots(
        _t(spark, base, "column_catalog"), since=d, until=d, as_of=as_of
    ).withColumn("snapshot_at", ts_lit(as_of))


def schema_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Today's column-level schema of every catalogued table."""
    as_of = session_as_of(spark)
    return _today_snapshot(spark, base, as_of).select(*sc.SNAPSHOT_COLUMNS)


def schema_first_run(spark: SparkSession, base: str) -> DataFrame:
    """Schema job with no stored history: every column a baseline."""
    as_of = session_as_of(spark)
    store = new_store(spark, "schema-first")
    return dl.schema_snapshot_day(spark, _t(spark, base, "column_catalog"), store, as_of)


def schema_snapshot_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Today's schema rows after the earlier days' history is in place."""
    as_of = session_as_of(spark)
    store = new_store(spark, "schema")
    catalog = _t(spark, base, "column_catalog")
    dl.schema_backfill_store(spark, catalog, store, _yesterday(as_of))
    return dl.schema_snapshot_day(spark, catalog, store, as_of)


def schema_removed_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns in yesterday's snapshot that are gone today."""
    as_of = session_as_of(spark)
    y = _yesterday(as_of)
    catalog = _t(spark, base, "column_catalog")
    prev = sc.catalog_snapshots(catalog, since=y, until=y, as_of=as_of)
    return sc.schema_removed(_today_snapshot(spark, base, as_of), prev, day_of(as_of), as_of)


def _schema_history(spark: SparkSession, base: str, as_of) -> DataFrame:
    catalog = _t(spark, base, "column_catalog")
    snaps = sc.catalog_snapshots(catalog, until=day_of(as_of))
    return sc.schema_backfill(snaps, day_of(as_of), sc.first_snapshot_date(catalog)).select(*sc.HISTORY_COLUMNS)


def schema_snapshot_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The whole schema history, rebuilt and stored."""
    as_of = session_as_of(spark)
    store = new_store(spark, "schema-backfill")
    dl.schema_backfill_store(spark, _t(spark, base, "column_catalog"), store, day_of(as_of))
    return read_stored(spark, table_in(store, "schema_snapshots"), sc.HISTORY_SCHEMA)


def schema_alert_history(spark: SparkSession, base: str) -> DataFrame:
    """The schema-change alerts of every day of the schema history."""
    return al.alert_schema(_schema_history(spark, base, session_as_of(spark)))


def schema_diff_vs_latest(spark: SparkSession, base: str) -> DataFrame:
    """Schema history against each column's latest earlier state."""
    as_of = session_as_of(spark)
    catalog = _t(spark, base, "column_catalog")
    snaps = sc.catalog_snapshots(catalog, until=day_of(as_of))
    return sc.schema_diff_vs_latest(snaps, sc.first_snapshot_date(catalog)).select(*sc.HISTORY_COLUMNS)


def report_schema_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every schema change of the history, newest first."""
    return sc.report_schema_changes(_schema_history(spark, base, session_as_of(spark)))


# ------------------------------------------------------------ test results


def _artifacts(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "run_artifacts")


def run_results_scan(spark: SparkSession, base: str) -> DataFrame:
    """One raw row per result of every valid run document."""
    return ar.run_results_scan(_artifacts(spark, base))


def run_artifacts_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Run documents that cannot be loaded, with the reason."""
    return ar.run_artifacts_quarantine(_artifacts(spark, base))


def test_id_parse(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct test id split by the fixed rule."""
    return rs.test_id_parse(ar.run_results_scan(_artifacts(spark, base)))


def test_id_parse_known_models(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct test id split with the longest known model name."""
    ids = ar.run_results_scan(_artifacts(spark, base))
    return rs.test_id_parse_known_models(ids, rs.known_models(ids))


def _log(spark: SparkSession, base: str) -> DataFrame:
    return rs.run_results_load(_artifacts(spark, base))


def run_results_load(spark: SparkSession, base: str) -> DataFrame:
    """Load every run document into the stored test-result log."""
    store = new_store(spark, "results")
    dl.load_run_results(spark, _artifacts(spark, base), store)
    return dl.stored_log(spark, store)


def run_results_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Load run documents one received day at a time."""
    store = new_store(spark, "results-incremental")
    return dl.incremental_results_load(spark, _artifacts(spark, base), store)


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Loaded, passed and failed totals per run date."""
    return rs.run_summary(_log(spark, base))


def test_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Results per status on today's run date."""
    return rs.test_status_counts(_log(spark, base), session_as_of(spark))


def test_failure_history(spark: SparkSession, base: str) -> DataFrame:
    """Runs and failures per test across the log."""
    return rs.test_failure_history(_log(spark, base))


def slowest_tests(spark: SparkSession, base: str) -> DataFrame:
    """The ten slowest results of each run date."""
    return rs.slowest_tests(_log(spark, base), 10)


def report_failed_tests(spark: SparkSession, base: str) -> DataFrame:
    """Failed test results, newest run first."""
    return rs.report_failed_tests(_log(spark, base))


# ------------------------------------------------------------ checks and tests


def check_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every declared metric check, stored in ``check_results``."""
    as_of = session_as_of(spark)
    store = new_store(spark, "checks")
    rows = ck.check_suite(_t(spark, base, "check_specs"), _checked(spark, base), as_of)
    write_replace(rows, table_in(store, "check_results"))
    return spark.read.parquet(table_in(store, "check_results"))


def check_scan_by_day(spark: SparkSession, base: str) -> DataFrame:
    """The trips checks per pickup day."""
    checks = [
        c for c in ck.checks_of(_t(spark, base, "check_specs"), ck.UNGROUPED[1:], "trips")
    ]
    return ck.checks_by_group(
        _t(spark, base, "trips"), checks, utc_date("pickup_ts"), "pickup_date"
    )


def native_test_suite(spark: SparkSession, base: str) -> DataFrame:
    """The declared data tests, run natively."""
    return at.native_test_suite(
        _t(spark, base, "check_specs"), _checked(spark, base), session_as_of(spark)
    )


def test_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Not-null test of every column of trips."""
    return at.test_not_null(_t(spark, base, "trips"), "trips")


def test_unique(spark: SparkSession, base: str) -> DataFrame:
    """Uniqueness of trips.trip_id."""
    return at.test_unique(_t(spark, base, "trips"), "trips", "trip_id")


def test_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """payment_type values of trips outside the known list."""
    return at.values_outside(_t(spark, base, "trips"), "payment_type", PAYMENT_TYPES)


def test_relationships(spark: SparkSession, base: str) -> DataFrame:
    """trips rows whose pickup or dropoff zone is unknown."""
    return at.test_relationships(
        _t(spark, base, "trips"), "trips", ["pickup_zone", "dropoff_zone"],
        _t(spark, base, "zones"), "zones", "zone_id",
    )


def test_custom(spark: SparkSession, base: str) -> DataFrame:
    """Daily rollup days without positive revenue, as a custom test."""
    failing = _t(spark, base, "daily_trips").where(F.col("total_revenue") <= 0)
    return at.test_custom(failing, "revenue_positive", "daily_trips", session_as_of(spark))


def null_probe(spark: SparkSession, base: str) -> DataFrame:
    """The NULL group of trips.passenger_count, or nothing."""
    return pr.null_probe(_t(spark, base, "trips"), "passenger_count")


def orphan_zone_probe(spark: SparkSession, base: str) -> DataFrame:
    """Unknown zone ids used by trips, with pickup and dropoff counts."""
    out = pr.orphan_key_probe(
        _t(spark, base, "trips"), ["pickup_zone", "dropoff_zone"],
        _t(spark, base, "zones"), "zone_id", "zone_id",
    )
    return out.select(
        "zone_id",
        F.col("pickup_zone_rows").alias("pickup_rows"),
        F.col("dropoff_zone_rows").alias("dropoff_rows"),
    )


def duplicate_date_probe(spark: SparkSession, base: str) -> DataFrame:
    """Repeated dates of the daily rollup with their copies."""
    return pr.duplicate_key_probe(
        _t(spark, base, "daily_trips"), "trip_date", "trip_count", "refreshed_at"
    )


def duplicate_trip_rows(spark: SparkSession, base: str) -> DataFrame:
    """trip_ids stored more than once, copies and batches."""
    return pr.duplicate_rows(_t(spark, base, "trips"), "trip_id", "batch_id", "loaded_at")


def negative_fare_summary(spark: SparkSession, base: str) -> DataFrame:
    """Negative fares per pickup day."""
    return pf.negative_values_by_day(_t(spark, base, "trips"), "fare_amount", "pickup_ts")


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """How late trips land, per load day."""
    return pf.late_arrival_profile(_t(spark, base, "trips"), "loaded_at", "dropoff_ts")


def approx_distinct_trip_ids(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct trips per pickup day."""
    return pf.approx_distinct_by_day(_t(spark, base, "trips"), "trip_id", "pickup_ts")


def approx_fare_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate fare median, p90 and p99 per pickup day."""
    return pf.approx_quantiles_by_day(_t(spark, base, "trips"), "fare_amount", "pickup_ts")


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, distinct values, range and mean of every monitored column."""
    return pf.column_profile(_checked(spark, base))


def daily_rollup_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """The daily rollup beside the trips that it summarises."""
    return rc.rollup_reconciliation(_t(spark, base, "daily_trips"), _t(spark, base, "trips"))


def failing_trips(spark: SparkSession, base: str) -> DataFrame:
    """Every trips row that breaks a declared rule, with its load batch."""
    return fa.failing_rows(_t(spark, base, "check_specs"), _checked(spark, base), "trips", ["trip_id", "batch_id", "loaded_at"])


def load_batch_audit(spark: SparkSession, base: str) -> DataFrame:
    """What each load batch of trips brought, and which one it repeats."""
    return la.load_audit(_t(spark, base, "trips"))


def value_distribution_drift(spark: SparkSession, base: str) -> DataFrame:
    """Each load day's trip values against those of the seven days before."""
    counts = ds.value_counts(_t(spark, base, "trips"), utc_date("loaded_at"), TRIP_CODES, TRIP_AMOUNTS)
    path = table_in(new_store(spark, "values"), "trip_value_counts")
    write_replace(counts, path)
    return ds.distribution_drift(spark.read.schema(counts.schema).parquet(path))


def trips_repair(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Trips with one row each and no broken rule.

    The clean table ``trips`` and ``trips_quarantine``, which holds the other
    trips with the rules that they break, become visible in ``store`` together.
    """
    tables, store = _checked(spark, base), store or new_store(spark, "repair")
    trips = tables["trips"]
    path = table_in(new_store(spark, "versions"), "latest_trips")
    write_replace(rp.latest_rows(trips, "trip_id", ["loaded_at", "batch_id"]), path)
    latest = spark.read.schema(trips.schema).parquet(path)
    clean, bad = rp.sorted_out(latest, _t(spark, base, "check_specs"), tables, "trips")
    number = rl.open_release(spark, store).number + 1
    rl.publish(spark, store, f"repair {number}", {"trips": rl.Update(clean), "trips_quarantine": rl.Update(bad)})
    return rl.open_release(spark, store).read("trips", trips.schema)


def test_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Data tests to declare for the monitored tables, by what holds today."""
    counts = sg.column_value_counts(_checked(spark, base))
    path = table_in(new_store(spark, "values"), "column_value_counts")
    write_replace(counts, path)
    return sg.suggested_tests(spark.read.schema(counts.schema).parquet(path), _t(spark, base, "check_specs"))


def check_result_history(spark: SparkSession, base: str) -> DataFrame:
    """Value, outcome and margin of each metric check at each day's end,
    stored by date."""
    last = day_of(session_as_of(spark))
    days = [last - dt.timedelta(days=i) for i in range(HISTORY_DAYS, -1, -1)]
    landed = {n: ls.ARRIVAL[n] for n in ("trips", "daily_trips")}
    rows = ch.check_history(_t(spark, base, "check_specs"), _checked(spark, base), landed, days)
    path = table_in(new_store(spark, "checks"), "check_history")
    write_replace_date(rows, path, "check_date")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def incident_log(spark: SparkSession, base: str) -> DataFrame:
    """For how long tables stayed drifted or stale and tests kept failing."""
    def verdicts(df: DataFrame, kind: str, subject: str, date: Column, bad: Column) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(subject).alias("subject"), date.alias("date"), bad.alias("bad"))

    drift = verdicts(_backfill_rows(spark, base, session_as_of(spark)), "drift", "table_name", F.col("checked_date"),
                     F.col("drift_status") == "DRIFT_DETECTED")
    stale = verdicts(freshness_timeline(spark, base), "stale", "table_name", utc_date("checked_at"), F.col("freshness_status") == "STALE")
    tests = verdicts(_log(spark, base).where(F.col("status").isin("pass", "fail")), "test", "test_name", F.col("run_date"),
                     F.col("status") == "fail")
    return ic.incident_log(drift.unionByName(stale).unionByName(tests))


def run_results_load_report(spark: SparkSession, base: str) -> DataFrame:
    """What became of each delivered run document."""
    return rs.load_report(_artifacts(spark, base))


def live_schema_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The columns of the monitored tables as they stand; a table that does
    not exist has none."""
    tables = existing(spark, {n: table_path(base, n) for n in CHECKED_TABLES})
    return sc.schema_snapshot(spark, tables, session_as_of(spark), "staging")


# ------------------------------------------------------------ alerts and the daily run


def _monitor_store(spark: SparkSession, base: str, as_of, label: str) -> str:
    """A store holding today's freshness, volume and schema results on top
    of the rebuilt earlier history."""
    store = new_store(spark, label)
    counts = _t(spark, base, "table_counts")
    catalog = _t(spark, base, "column_catalog")
    dl.rowcount_drift_backfill_store(spark, counts, store, as_of, _yesterday(as_of))
    dl.schema_backfill_store(spark, catalog, store, _yesterday(as_of))
    write_replace(freshness_rows(spark, base, as_of), table_in(store, "dq_table_freshness"))
    dl.rowcount_drift_day(spark, counts, store, as_of, as_of)
    dl.schema_snapshot_day(spark, catalog, store, as_of)
    return store


def _feed(spark: SparkSession, store: str, as_of) -> DataFrame:
    return al.alert_feed(
        dl.stored(spark, store, "dq_rowcount_drift", dl.DRIFT_SCHEMA),
        dl.stored(spark, store, "dq_table_freshness", dl.FRESHNESS_SCHEMA),
        dl.stored(spark, store, "schema_snapshots", sc.HISTORY_SCHEMA),
        day_of(as_of),
    )


def alert_feed(spark: SparkSession, base: str) -> DataFrame:
    """Today's alert rows, stored in ``alerts``."""
    as_of = session_as_of(spark)
    store = _monitor_store(spark, base, as_of, "alerts")
    write_replace(_feed(spark, store, as_of), table_in(store, "alerts"))
    return dl.stored(spark, store, "alerts", dl.ALERT_SCHEMA)


def alert_digest(spark: SparkSession, base: str) -> DataFrame:
    """Today's alerts folded into one notification."""
    as_of = session_as_of(spark)
    store = _monitor_store(spark, base, as_of, "digest")
    return al.alert_digest(_feed(spark, store, as_of), as_of)


def health_summary(spark: SparkSession, base: str) -> DataFrame:
    """Status board of freshness, today's drift and today's tests."""
    as_of = session_as_of(spark)
    store = new_store(spark, "health")
    counts = _t(spark, base, "table_counts")
    dl.rowcount_drift_backfill_store(spark, counts, store, as_of, _yesterday(as_of))
    drift = dl.rowcount_drift_day(spark, counts, store, as_of, as_of)
    return al.health_summary(freshness_rows(spark, base, as_of), drift, _log(spark, base), as_of)


def daily_run(spark: SparkSession, base: str) -> DataFrame:
    """The whole daily run on top of the rebuilt earlier history."""
    as_of = session_as_of(spark)
    store = new_store(spark, "daily")
    names = CHECKED_TABLES + ("check_specs", "table_counts", "column_catalog", "run_artifacts")
    tables = {n: _t(spark, base, n) for n in names}
    dl.rowcount_drift_backfill_store(spark, tables["table_counts"], store, as_of, _yesterday(as_of))
    dl.schema_backfill_store(spark, tables["column_catalog"], store, _yesterday(as_of))
    return dl.daily_run(spark, tables, MONITORED_FRESHNESS, store, as_of)


def daily_run_on_store(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The status boards of the last two days, each run on top of what the
    store already held: yesterday as of midnight, today as of the clock.

    A new store is first filled with the history before them. Calling this
    again with the same ``store`` only reads the two boards.
    """
    as_of = session_as_of(spark)
    store = store or new_store(spark, "lasting")
    names = CHECKED_TABLES + ("check_specs", "table_counts", "column_catalog", "run_artifacts")
    tables = {n: _t(spark, base, n) for n in names}
    ls.start_store(spark, tables, store, _yesterday(as_of))
    boards = [ls.run_day(spark, tables, MONITORED_FRESHNESS, store, clock) for clock in (day_of(as_of), as_of)]
    return boards[0].unionByName(boards[1])
