"""Tables whose rows are many times larger than their files.

Spark plans a join by the size of the files. These tests look at the plans on
small stored tables, which Spark takes for small enough to send through the
driver however many rows they stand for.
"""

import datetime as dt

import pytest

from tablewatch.operators import schema as sc

CATALOG = ("snapshot_at timestamp, table_schema string, table_name string, column_name string, "
           "data_type string, is_nullable string, ordinal_position int")
LAST = dt.date(2024, 1, 4)


def _stored(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(path))
    return spark.read.schema(schema).parquet(str(path))


@pytest.fixture
def snapshots(spark, tmp_path):
    """Column ``a`` on days 1, 2 and 4, ``b`` on day 1, and ``c`` from day 4."""
    listed = [(1, "a", "int"), (1, "b", "int"), (2, "a", "long"), (4, "a", "long"), (4, "c", "int")]
    rows = [(dt.datetime(2024, 1, d, 1), "s", "t", c, kind, "YES", 1) for d, c, kind in listed]
    return sc.catalog_snapshots(_stored(spark, tmp_path / "catalog", rows, CATALOG))


def _joined_through_driver(df) -> bool:
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def _changes(df):
    return sorted((r.snapshot_date.day, r.column_name, r.schema_change) for r in df.collect())


def test_schema_backfill_shuffles_snapshots(snapshots):
    history = sc.schema_backfill(snapshots, LAST, dt.date(2024, 1, 1))
    assert not _joined_through_driver(history)
    assert _changes(history) == [
        (1, "a", "BASELINE"), (1, "b", "BASELINE"), (2, "a", "TYPE_CHANGED"), (2, "b", "COLUMN_REMOVED"),
        (3, "a", "COLUMN_REMOVED"), (4, "a", "COLUMN_ADDED"), (4, "c", "COLUMN_ADDED")]


def test_history_against_latest_state_shuffles_snapshots(snapshots):
    history = sc.schema_diff_vs_latest(snapshots, dt.date(2024, 1, 1))
    assert not _joined_through_driver(history)
    assert _changes(history) == [
        (1, "a", "BASELINE"), (1, "b", "BASELINE"), (2, "a", "TYPE_CHANGED"), (2, "b", "COLUMN_REMOVED"),
        (4, "a", "UNCHANGED"), (4, "c", "COLUMN_ADDED")]


def test_daily_schema_job_shuffles_snapshots(spark, snapshots, tmp_path):
    sc.schema_first_run(snapshots.where("snapshot_date = '2024-01-01'")).write.parquet(str(tmp_path / "history"))
    history = spark.read.schema(sc.HISTORY_SCHEMA).parquet(str(tmp_path / "history"))
    day = sc.schema_daily(snapshots.where("snapshot_date = '2024-01-02'"), history, dt.datetime(2024, 1, 2, 2))
    assert not _joined_through_driver(day)
    assert _changes(day) == [(2, "a", "TYPE_CHANGED"), (2, "b", "COLUMN_REMOVED")]
