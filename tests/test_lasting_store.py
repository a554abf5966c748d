"""Releases of a store, and daily runs that add to its history."""

import datetime as dt
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewatch.operators import results as rs
from tablewatch.operators import schema as sc
from tablewatch.plans import jobs, lasting
from tablewatch.plans.daily import DRIFT_SCHEMA
from tablewatch.sources.releases import Update, open_release, publish
from tablewatch.sources.store import new_store

SCHEMA = StructType().add("n", "integer").add("day", "date")
MON, TUE, WED = (dt.date(2024, 1, d) for d in (1, 2, 3))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _days(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_releases_replace_days_and_tables(spark):
    store = new_store(spark)
    assert open_release(spark, store).read("history", SCHEMA) is None
    assert publish(spark, store, "a", {"history": Update(_days(spark, (1, MON), (2, TUE)), "day"), "state": Update(_days(spark, (1, MON)))})
    before = open_release(spark, store)
    # a replaced day, a new one and one that loses its rows
    assert publish(spark, store, "b", {"history": Update(_days(spark, (3, WED), (9, MON)), "day", [TUE, WED]), "state": Update(_days(spark))})
    now = open_release(spark, store)
    assert _rows(now.read("history", SCHEMA)) == [(1, MON), (3, WED)]
    assert _rows(now.read("history", SCHEMA, since=TUE)) == [(3, WED)]
    assert _rows(now.read("state", SCHEMA)) == []
    assert _rows(before.read("history", SCHEMA)) == [(1, MON), (2, TUE)]  # earlier readers keep what they opened
    assert not publish(spark, store, "b", {"history": Update(_days(spark, (7, MON)), "day")})
    assert publish(spark, store, "c", {"history": Update(_days(spark, (5, TUE)), "day")})
    assert _rows(open_release(spark, store).read("history", SCHEMA)) == [(5, TUE)]


def test_a_stopped_publication_shows_nothing(spark):
    store = new_store(spark)
    publish(spark, store, "a", {n: Update(_days(spark, (1, MON)), "day") for n in ("x", "y")})
    fails = _days(spark, (2, TUE)).withColumn("n", F.raise_error(F.lit("stopped")).cast("int"))
    new = {"x": Update(_days(spark, (2, TUE)), "day"), "y": Update(fails, "day")}
    with pytest.raises(PySparkException):
        publish(spark, store, "b", new)
    now = open_release(spark, store)
    assert [_rows(now.read(n, SCHEMA)) for n in ("x", "y")] == [[(1, MON)]] * 2
    assert publish(spark, store, "b", new | {"y": new["x"]})
    now = open_release(spark, store)
    assert [_rows(now.read(n, SCHEMA)) for n in ("x", "y")] == [[(2, TUE)]] * 2


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_two_days_add_to_history(spark, request, which):
    base, store = request.getfixturevalue(which), new_store(spark)
    boards = _rows(jobs.daily_run_on_store(spark, base, store))
    assert _rows(jobs.daily_run_on_store(spark, base, store)) == boards
    now = open_release(spark, store)
    assert now.number == 3

    def same(name, schema, want, clock):
        assert _rows(now.read(name, schema).drop(clock)) == _rows(want.select(*schema.fieldNames()).drop(clock))

    same("dq_rowcount_drift", DRIFT_SCHEMA, jobs.rowcount_drift_backfill(spark, base), "checked_at")
    same("schema_snapshots", sc.HISTORY_SCHEMA, jobs.schema_snapshot_backfill(spark, base), "snapshot_at")
    same("dq_run_results", rs.LOG_SCHEMA, jobs.run_results_load(spark, base), "project")
    today = [r[1:] for r in boards if r[0] == dt.date(2024, 1, 31)]
    assert today == _rows(jobs.health_summary(spark, base))


def test_late_delivery_of_an_earlier_run(spark):
    """Made-up deliveries: only a later run of the same date replaces results."""
    def document(number, received, run_at, status):
        body = f'{{"metadata": {{"generated_at": "{run_at}"}}, "results": [{{"unique_id": "test.p.not_null_a_b", "status": "{status}"}}]}}'
        return number, "f", dt.datetime(2024, 1, 1, received), body if status else re.sub(r"\[.*\]", "[]", body)

    rows = [document(1, 1, "2024-01-01T05:00:00Z", "pass"), document(2, 2, "2024-01-01T04:00:00Z", "fail"),
            document(3, 3, "2024-01-01T05:00:00Z", "pass"), document(4, 4, "2024-01-01T06:00:00Z", None),
            document(5, 5, "2024-01-01T05:30:00Z", "fail")]
    store, seen = new_store(spark), []
    for row in rows:
        batch = spark.createDataFrame([row], "artifact_id long, file_name string, received_at timestamp, body string")
        updates = lasting.results_update(open_release(spark, store), batch, "p")
        publish(spark, store, str(row[0]), updates)
        seen.append([r.status for r in open_release(spark, store).read("dq_run_results", rs.LOG_SCHEMA).collect()])
    assert seen == [["pass"], ["pass"], ["pass"], [], []]
