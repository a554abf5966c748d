"""Edge cases on small rows built here: malformed documents, absent and
null fields, the fixed test-id rule, freshness limits, exact drift
thresholds and stream restarts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tablewatch.functions.drift import drift_status
from tablewatch.operators import results as rs
from tablewatch.sources import artifacts as ar
from tablewatch.sources.store import new_store
from tablewatch.streaming import monitors as mon

UTC = dt.timezone.utc
ARTIFACT_SCHEMA = "artifact_id long, file_name string, received_at timestamp, body string"


def _doc(generated_at, results):
    return json.dumps({"metadata": {"generated_at": generated_at}, "results": results})


def _artifacts(spark, bodies):
    received = dt.datetime(2024, 1, 5, 3, 0)
    return spark.createDataFrame(
        [(i, f"run_{i}.json", received, b) for i, b in enumerate(bodies, start=1)],
        ARTIFACT_SCHEMA,
    )


# Made-up test-run documents, some deliberately broken.
GOOD = _doc("2024-01-05T01:00:00+01:00", [
    {"unique_id": "test.p.not_null_orders_id.a1", "status": "pass", "failures": 0,
     "execution_time": 1.23456},
    {"unique_id": "test.p.unique_orders_id.b2", "status": "fail", "failures": None},
    {"unique_id": "test.p.revenue_positive", "status": "error"},
])
BROKEN = [
    '{"metadata": {"generated_at": "2024-01-05T01:00:00Z"}, "results": [',
    json.dumps({"metadata": {"generated_at": "2024-01-05T01:00:00Z"}, "results": {}}),
    json.dumps({"metadata": {}, "results": []}),
    _doc("yesterday", []),
    "[1, 2, 3]",
]


def test_quarantine_and_scan_partition_the_artifacts(spark):
    arts = _artifacts(spark, [GOOD, *BROKEN, _doc("2024-01-06T00:00:00Z", [])])
    bad = {r.artifact_id for r in ar.run_artifacts_quarantine(arts).collect()}
    assert bad == {2, 3, 4, 5, 6}
    scanned = ar.run_results_scan(arts).orderBy("result_index").collect()
    assert {r.artifact_id for r in scanned} == {1}
    assert [(r.failures, r.failures_present) for r in scanned] == [(0, True), (None, True),
                                                                  (None, False)]
    assert scanned[0].execution_time == pytest.approx(1.23456)
    assert scanned[2].execution_time is None


def test_log_defaults_and_run_date_in_own_offset(spark):
    log = rs.run_results_load(_artifacts(spark, [GOOD])).collect()
    by_name = {r.test_name: r for r in log}
    assert by_name["not_null_orders_id"].failures == 0
    assert by_name["not_null_orders_id"].execution_time == pytest.approx(1.2346)
    assert by_name["unique_orders_id"].failures is None
    assert by_name["revenue_positive"].failures == 0
    assert by_name["revenue_positive"].execution_time == 0.0
    assert {r.run_date for r in log} == {dt.date(2024, 1, 5)}
    # 01:00 at +01:00 is midnight UTC
    assert {r.run_at for r in log} == {dt.datetime(2024, 1, 5, 0, 0)}


def test_latest_document_per_run_date_and_copies_once(spark):
    early = _doc("2024-01-05T01:00:00Z", [{"unique_id": "test.p.a", "status": "pass"}])
    late = _doc("2024-01-05T09:00:00Z", [{"unique_id": "test.p.b", "status": "fail"}])
    log = rs.run_results_load(_artifacts(spark, [early, late, late])).collect()
    assert [(r.test_name, r.status) for r in log] == [("b", "fail")]


@pytest.mark.parametrize("uid,expected", [
    ("test.p.not_null_orders_id.a1", ("not_null_orders_id", "not_null", "orders", "id")),
    ("test.p.uniqueness_check", ("uniqueness_check", "unique", "ess", "check")),
    ("test.p.unique", ("unique", "unique", "", None)),
    ("short", ("short", "custom", "short", None)),
    ("test.p.Not_null_x_y", ("Not_null_x_y", "custom", "Not_null_x_y", None)),
    ("test.p.not_null_stg_taxi_trips_pickup_ts.a1",
     ("not_null_stg_taxi_trips_pickup_ts", "not_null", "stg", "taxi_trips_pickup_ts")),
    ("test.p.accepted_values_orders_status__F__O.a1",
     ("accepted_values_orders_status__F__O", "accepted_values", "orders", "status__F__O")),
    ("test.p.relationships_orders_cust_id.a1",
     ("relationships_orders_cust_id", "relationships", "orders", "cust_id")),
    ("test.p.revenue_positive", ("revenue_positive", "custom", "revenue_positive", None)),
    ("model.p.orders", ("orders", "custom", "orders", None)),
    ("not_null_a_b", ("not_null_a_b", "not_null", "a", "b")),
])
def test_fixed_test_id_rule(spark, uid, expected):
    row = rs.test_id_parse(spark.createDataFrame([(uid,)], "unique_id string")).first()
    assert (row.test_name, row.test_type, row.model_name, row.column_name) == expected


def test_longest_known_model_wins(spark):
    ids = spark.createDataFrame([
        ("model.p.stg_trip_events_3",), ("model.p.stg_trip",),
        ("test.p.not_null_stg_trip_events_3_id.x",), ("test.p.unique_stg_trip_events_3.x",),
        ("test.p.not_null_other_model_col.x",),
    ], "unique_id string")
    rows = {r.unique_id: (r.model_name, r.column_name)
            for r in rs.test_id_parse_known_models(ids, rs.known_models(ids)).collect()}
    assert rows["test.p.not_null_stg_trip_events_3_id.x"] == ("stg_trip_events_3", "id")
    assert rows["test.p.unique_stg_trip_events_3.x"] == ("stg_trip_events_3", None)
    assert rows["test.p.not_null_other_model_col.x"] == ("other", "model_col")


def test_drift_threshold_is_exact(spark):
    # k = 5 days summing to 500: 120 is exactly 20% above the mean
    rows = spark.createDataFrame(
        [(120, 5, 500), (121, 5, 500), (80, 5, 500), (79, 5, 500), (7, 0, None), (3, 2, 0)],
        "n long, k long, s long")
    got = [r.status for r in rows.select(
        drift_status(F.col("n"), F.col("k"), F.col("s")).alias("status")).collect()]
    assert got == ["NORMAL", "DRIFT_DETECTED", "NORMAL", "DRIFT_DETECTED", "BASELINE", "NORMAL"]


def test_late_document_with_earlier_run_does_not_replace(spark):
    store = new_store(spark, "edge-stream")
    newer = _doc("2024-01-05T09:00:00Z", [{"unique_id": "test.p.b", "status": "fail"}])
    older = _doc("2024-01-05T01:00:00Z", [{"unique_id": "test.p.a", "status": "pass"}])
    mon.load_documents_batch(_artifacts(spark, [newer]), 0, store)
    mon.load_documents_batch(_artifacts(spark, [older, BROKEN[0]]), 1, store)
    mon.load_documents_batch(_artifacts(spark, [older, BROKEN[0]]), 1, store)
    log = mon.read_results_log(spark, store).collect()
    assert [(r.test_name, r.status) for r in log] == [("b", "fail")]
    assert mon.read_quarantine(spark, store).count() == 1


def test_arrivals_stream_resumes_without_repeating(spark):
    run = new_store(spark, "edge-arrivals")
    landing, store, ckpt = f"{run}/landing", f"{run}/store", f"{run}/checkpoint"
    schema = "pickup_ts timestamp, loaded_at timestamp"
    day = dt.datetime(2024, 1, 3, 10, 0, tzinfo=UTC)
    first = [(day, day + dt.timedelta(hours=1)), (day, day + dt.timedelta(hours=1))]
    late = [(day, day + dt.timedelta(days=3)), (None, day)]
    for rows in (first, late):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        stream = mon.landing_stream(spark, landing, spark.createDataFrame([], schema).schema)
        mon.start_daily_arrivals(stream, store, ckpt).awaitTermination()
        mon.start_daily_arrivals(
            mon.landing_stream(spark, landing, spark.createDataFrame([], schema).schema),
            store, ckpt).awaitTermination()
    rows = mon.read_daily_arrivals(spark, store).collect()
    assert [(r.pickup_date, r.trips, r.late_rows) for r in rows] == [(dt.date(2024, 1, 3), 3, 1)]


def test_incremental_load_resumes_like_one_pass(spark, sf001):
    from tablewatch.plans import daily as dl

    arts = spark.read.parquet(f"{sf001}/run_artifacts.parquet")
    days = sorted(r[0] for r in arts.select(F.to_date("received_at")).distinct().collect())
    cut = days[len(days) // 2]
    resumed = new_store(spark, "edge-resume")
    dl.incremental_results_load(spark, arts.where(F.to_date("received_at") <= F.lit(cut)),
                                resumed)
    dl.incremental_results_load(spark, arts, resumed)
    dl.incremental_results_load(spark, arts, resumed)
    whole = new_store(spark, "edge-whole")
    one = sorted(map(tuple, dl.incremental_results_load(spark, arts, whole).collect()))
    two = sorted(map(tuple, dl.stored_log(spark, resumed).collect()))
    assert one == two


def test_daily_run_twice_leaves_the_same_store(spark, sf001):
    import os

    from tablewatch.plans import daily as dl
    from tablewatch.plans import jobs

    as_of = "2024-01-31 02:00:00"
    names = ("trips", "daily_trips", "zones", "check_specs", "table_counts",
             "column_catalog", "run_artifacts")
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in names}
    store = new_store(spark, "edge-daily")
    dl.rowcount_drift_backfill_store(spark, tables["table_counts"], store, as_of,
                                     dt.date(2024, 1, 30))
    dl.schema_backfill_store(spark, tables["column_catalog"], store, dt.date(2024, 1, 30))

    def snapshot():
        out = {}
        for name in sorted(os.listdir(store)):
            if name.startswith((".", "_")):
                continue
            rows = spark.read.parquet(f"{store}/{name}").collect()
            out[name] = sorted(map(repr, rows))
        return out

    first = sorted(map(tuple, dl.daily_run(spark, tables, jobs.MONITORED_FRESHNESS, store,
                                           as_of).collect()))
    stored = snapshot()
    second = sorted(map(tuple, dl.daily_run(spark, tables, jobs.MONITORED_FRESHNESS, store,
                                            as_of).collect()))
    assert first == second
    assert snapshot() == stored
    assert {"dq_table_freshness", "dq_rowcount_drift", "schema_snapshots", "dq_run_results",
            "check_results", "alerts"} <= stored.keys()


def test_repeated_rows_keep_null_keys_and_exact_copies(spark):
    from tablewatch.operators.probes import duplicate_rows

    t0 = dt.datetime(2024, 1, 2, tzinfo=UTC)
    t1 = dt.datetime(2024, 1, 3, tzinfo=UTC)
    rows = [(1, 1, t0, None), (1, 1, t0, None), (1, 2, t1, 5.0),
            (None, 3, t0, 1.0), (None, 3, t1, 1.0), (2, 1, t0, 1.0)]
    df = spark.createDataFrame(rows, "id long, batch long, loaded timestamp, v double")
    got = {r.id: (r.rows, r.distinct_rows, r.batches)
           for r in duplicate_rows(df, "id", "batch", "loaded").collect()}
    assert got == {1: (3, 2, 2), None: (2, 2, 1)}


FORMAT_VALUES = [0.0, 0.25, 0.35, 2.5, 3.5, -0.04, -0.05, -2.5, 20.05, 20.15, 1234.5, 1235.5,
                 -1234.5, 999999.95, 1e9 + 0.5, 123456789.45, 26.0, 1.0 / 3]


def test_message_numbers_match_exact_half_even(spark):
    from tablewatch.functions import text

    df = spark.createDataFrame([(v,) for v in FORMAT_VALUES], "x double")
    rows = df.select(
        "x",
        text.one_decimal(F.col("x")).alias("one"),
        text.signed_one_decimal(F.col("x")).alias("signed"),
        text.thousands(F.col("x")).alias("whole"),
    ).collect()
    for r in rows:
        assert r.one == f"{r.x:.1f}", r.x
        assert r.signed == f"{r.x:+.1f}", r.x
        assert r.whole == f"{r.x:,.0f}", r.x


def test_count_separators(spark):
    from tablewatch.functions import text

    values = [0, 7, 999, 1000, 1234567, -1234567, 9007199254740993]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = [r.t for r in df.select(text.whole_thousands(F.col("n")).alias("t")).collect()]
    assert got == [f"{v:,}" for v in values]


# (history as {days ago: count}, today's count, expected status)
DRIFT_CASES = {
    "none": ({}, 100, "BASELINE"),
    "day_8_outside": ({8: 100}, 500, "BASELINE"),
    "day_7_inside": ({7: 100}, 121, "DRIFT_DETECTED"),
    "plus_20": ({1: 100}, 120, "NORMAL"),
    "minus_20": ({1: 100}, 80, "NORMAL"),
    "drop": ({1: 100}, 79, "DRIFT_DETECTED"),
    "gaps_not_zeros": ({1: 100, 5: 200}, 150, "NORMAL"),
    "zero_baseline": ({1: 0}, 500, "NORMAL"),
    "exact_tie": ({1: 11, 2: 12, 3: 12}, 14, "NORMAL"),
}


def test_drift_boundaries(spark):
    from tablewatch.operators.volume import drift_backfill

    today = dt.date(2024, 1, 31)
    at = dt.datetime(2024, 1, 31, 1, 0, tzinfo=UTC)
    rows = []
    for name, (history, count, _) in DRIFT_CASES.items():
        rows.append((name, today, at, count))
        for ago, n in history.items():
            rows.append((name, today - dt.timedelta(days=ago), at, n))
    counts = spark.createDataFrame(
        rows, "table_name string, checked_date date, checked_at timestamp, row_count long")
    got = {r.table_name: r.drift_status
           for r in drift_backfill(counts).where(F.col("checked_date") == F.lit(today)).collect()}
    assert got == {name: case[2] for name, case in DRIFT_CASES.items()}


def test_sink_modes(spark):
    from pyspark.sql.types import DateType, StringType, StructField, StructType

    from tablewatch.sources.store import read_stored, write_replace, write_replace_date, write_upsert

    schema = StructType([StructField("d", DateType()), StructField("k", StringType()),
                         StructField("v", StringType())])
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    stored = [(d1, "a", "1"), (d2, "a", "1"), (d2, "b", "1")]
    batch = spark.createDataFrame([(d2, "a", "2")], schema)
    run = new_store(spark, "edge-sinks")

    def table(rows):
        return spark.createDataFrame(rows, schema)

    def read(name):
        return sorted(tuple(r) for r in read_stored(spark, f"{run}/{name}", schema).collect())

    write_replace(table(stored), f"{run}/full")
    write_replace(batch, f"{run}/full")
    assert read("full") == [(d2, "a", "2")]

    write_replace_date(table(stored), f"{run}/upsert", "d")
    write_upsert(spark, batch, f"{run}/upsert", ["d", "k"], "d", schema)
    write_upsert(spark, batch, f"{run}/upsert", ["d", "k"], "d", schema)
    assert read("upsert") == [(d1, "a", "1"), (d2, "a", "2"), (d2, "b", "1")]

    write_replace_date(table(stored), f"{run}/by_date", "d")
    write_replace_date(batch, f"{run}/by_date", "d")
    write_replace_date(batch, f"{run}/by_date", "d")
    assert read("by_date") == [(d1, "a", "1"), (d2, "a", "2")]
