"""Loading test-run documents: what counts as valid, deliveries spread over
several runs, documents without results; and checks on odd columns. All
documents are made up for these tests."""

import datetime as dt
import json

import pytest

from tablewatch.operators import checks as ck
from tablewatch.operators import results as rs
from tablewatch.plans import daily as dl
from tablewatch.sources import artifacts as ar
from tablewatch.sources.store import new_store
from tablewatch.streaming import monitors as mon

SCHEMA = "artifact_id long, file_name string, received_at timestamp, body string"


def _doc(generated_at, *names):
    return json.dumps({"metadata": {"generated_at": generated_at},
                       "results": [{"unique_id": f"test.p.{n}", "status": "pass"} for n in names]})


def _delivered(spark, *rows):
    return spark.createDataFrame(
        [(i, f"{i}.json", dt.datetime(2024, 1, day, hour), body) for i, day, hour, body in rows], SCHEMA)


GOOD = _doc("2024-01-05T01:00:00Z", "a")


@pytest.mark.parametrize("body", [
    GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), GOOD[:-1], "", "null", "[]",
    _doc("2024-01-05"), _doc("2024-01-05T01:00:00"), _doc("2024-13-05T01:00Z"),
])
def test_malformed_documents_are_quarantined(spark, body):
    arts = _delivered(spark, (1, 5, 3, body))
    assert ar.run_artifacts_quarantine(arts).count() == 1
    assert ar.valid_documents(arts).count() == 0


@pytest.mark.parametrize("text, hour, minute", [
    ("2024-01-05T01:00Z", 1, 0), ("2024-01-05T06:00+05", 1, 0), ("2024-01-05T06:30:00+0530", 1, 0),
    ("2024-01-05 01:00:00.25-01:15", 2, 15),
])
def test_all_forms_of_an_instant_load(spark, text, hour, minute):
    row = ar.valid_documents(_delivered(spark, (1, 5, 3, _doc(text, "a")))).first()
    assert row.run_at.replace(microsecond=0) == dt.datetime(2024, 1, 5, hour, minute)


def _names(log):
    return sorted(r.test_name for r in log.collect())


def test_later_delivery_on_a_loaded_day_is_not_lost(spark):
    first = _delivered(spark, (1, 5, 3, GOOD))
    both = _delivered(spark, (1, 5, 3, GOOD), (2, 5, 9, _doc("2024-01-04T01:00Z", "b")), (3, 5, 9, "{"))
    resumed, whole = new_store(spark, "resumed"), new_store(spark, "whole")
    dl.incremental_results_load(spark, first, resumed)
    assert _names(dl.incremental_results_load(spark, both, resumed)) == ["a", "b"]
    assert _names(dl.incremental_results_load(spark, both, whole)) == ["a", "b"]
    assert spark.read.parquet(f"{resumed}/quarantine_by_day").count() == 1


def test_later_document_without_results_empties_its_date(spark):
    day1, day2 = (1, 5, 3, GOOD), (2, 6, 3, _doc("2024-01-05T02:00Z"))
    store = new_store(spark, "batch")
    totals = dl.load_run_results(spark, _delivered(spark, day1), store)
    assert [tuple(r) for r in totals.collect()] == [(dt.date(2024, 1, 5), 1, 1, 0)]
    dl.load_run_results(spark, _delivered(spark, day1, day2), store)
    assert _names(dl.stored_log(spark, store)) == []
    assert _names(dl.incremental_results_load(spark, _delivered(spark, day1, day2), new_store(spark, "days"))) == []
    store = new_store(spark, "stream")
    mon.load_documents_batch(_delivered(spark, day1), 0, store)
    mon.load_documents_batch(_delivered(spark, day2), 1, store)
    assert _names(mon.read_results_log(spark, store)) == []


def test_different_documents_at_one_time_give_the_first(spark):
    arts = _delivered(spark, (2, 5, 3, _doc("2024-01-05T01:00Z", "b")), (1, 5, 3, GOOD))
    assert _names(rs.run_results_load(arts)) == ["a"]


def test_first_schema_run_is_all_baseline(spark):
    now = dt.datetime(2024, 1, 31, 1)
    catalog = spark.createDataFrame(
        [(now, "s", "t", "c", "integer", "YES", 1)],
        "snapshot_at timestamp, table_schema string, table_name string, column_name string, data_type string, "
        "is_nullable string, ordinal_position int")
    store = new_store(spark, "schema")
    dl.schema_backfill_store(spark, catalog, store, dt.date(2024, 1, 30))
    rows = dl.schema_snapshot_day(spark, catalog, store, dt.datetime(2024, 1, 31, 2)).collect()
    assert [r.schema_change for r in rows] == ["BASELINE"]


def test_numeric_checks_on_other_columns_are_not_evaluated(spark):
    table = spark.createDataFrame([("x", dt.date(2024, 1, 1), 3)], "word string, day date, n int")
    specs = spark.createDataFrame(
        [(1, "t", "a", "min", "word", ">=", 0.0, None), (2, "t", "b", "max", "day", "<=", 9.0, None),
         (3, "t", "c", "max", "n", "<=", 9.0, None)],
        "check_id long, table_name string, check_name string, metric string, column_name string, op string, "
        "bound_lo double, bound_hi double")
    rows = ck.check_suite(specs, {"t": table}, dt.datetime(2024, 1, 31, 2)).collect()
    assert {r.check_id: r.outcome for r in rows} == {1: "not_evaluated", 2: "not_evaluated", 3: "pass"}
