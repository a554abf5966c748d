"""No job sends column snapshots through the driver, in any table it stores on
the way or returns.

The tables are made up and tiny, so by their size Spark would broadcast each.
"""

import datetime as dt
import re

import pytest

from tablewatch.plans import jobs

EVE, TODAY = dt.datetime(2024, 1, 30, 1), dt.datetime(2024, 1, 31, 1)
TABLES = {
    "trips": (
        "trip_id long, vendor_code string, pickup_ts timestamp, dropoff_ts timestamp, pickup_zone int, dropoff_zone int, "
        "passenger_count int, trip_distance double, fare_amount double, tip_amount double, total_amount double, "
        "payment_type string, store_flag string, loaded_at timestamp, batch_id long",
        [(1, "v", EVE, EVE, 1, 1, 1, 1.0, 1.0, 0.0, 1.0, "card", "N", EVE, 1)]),
    "daily_trips": (
        "trip_date date, trip_count long, total_revenue double, avg_fare double, avg_distance double, refreshed_at timestamp",
        [(EVE.date(), 1, 1.0, 1.0, 1.0, EVE)]),
    "zones": ("zone_id int, borough string, zone_name string, service_zone string", [(1, "b", "z", "s")]),
    "check_specs": (
        "check_id long, table_name string, check_name string, metric string, column_name string, op string, "
        "bound_lo double, bound_hi double, accepted array<string>, ref_table string, ref_column string",
        [(1, "trips", "has rows", "row_count", None, ">", 0.0, None, None, None, None)]),
    "table_counts": (
        "obs_id long, observed_at timestamp, table_schema string, table_name string, row_count long",
        [(1, EVE, "s", "t", 10), (2, TODAY, "s", "t", 10)]),
    "column_catalog": (
        "snapshot_at timestamp, table_schema string, table_name string, column_name string, data_type string, "
        "is_nullable string, ordinal_position int",
        [(EVE, "s", "t", "a", "int", "YES", 1), (EVE, "s", "t", "b", "int", "YES", 2), (TODAY, "s", "t", "a", "long", "YES", 1)]),
    "run_artifacts": (
        "artifact_id long, file_name string, received_at timestamp, body string",
        [(1, "f", EVE, '{"metadata": {"generated_at": "2024-01-30T01:00:00Z"}, '
                       '"results": [{"unique_id": "test.p.not_null_a_b", "status": "pass"}]}')]),
}
#: A broadcast table looked up by two names or more: those of a column or its table.
BY_NAMES = re.compile(r"BroadcastExchange HashedRelationBroadcastMode\(List\(input\[\d+, string, \w+\], input\[\d+, string")


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("warehouse")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return str(base)


@pytest.fixture
def plans(spark, monkeypatch):
    """The plans of all tables that are written or checkpointed."""
    seen, frame = [], type(spark.range(0))
    write, checkpoint = frame.write.fget, frame.checkpoint

    def noted(df):
        seen.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(frame, "write", property(lambda df: write(noted(df))))
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args, **kwargs: checkpoint(noted(df), *args, **kwargs))
    return seen


@pytest.mark.parametrize("job", [
    jobs.daily_run,
    jobs.daily_run_on_store,
    jobs.report_schema_changes,
    jobs.schema_alert_history,
    jobs.schema_diff_vs_latest,
    jobs.schema_snapshot_monitor,
    jobs.alert_digest,
    jobs.schema_snapshot_backfill,
], ids=lambda job: job.__name__)
def test_snapshots_are_shuffled(spark, warehouse, plans, job):
    result = job(spark, warehouse)
    result.write.format("noop").mode("overwrite").save()
    assert any("column_name" in plan for plan in plans)
    assert not [plan for plan in plans if BY_NAMES.search(plan)]
