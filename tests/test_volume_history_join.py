"""The stored volume history is joined by a shuffle.

Its files are far smaller than its rows; by their size, Spark would send them
through the driver.
"""

import datetime as dt

from tablewatch.operators import volume as vo
from tablewatch.plans.daily import DRIFT_SCHEMA


def test_daily_volume_job_shuffles_its_history(spark, tmp_path):
    past = [("s.t", dt.date(2024, 1, d), None, 10, None, "BASELINE") for d in (1, 2, 3)]
    spark.createDataFrame(past, DRIFT_SCHEMA).write.parquet(str(tmp_path / "history"))
    history = spark.read.schema(DRIFT_SCHEMA).parquet(str(tmp_path / "history"))
    counts = history.where("checked_date = '2024-01-03'").select("table_name", "checked_date", "checked_at", "row_count")
    rows = vo.drift_baseline(counts, history)
    assert "BroadcastExchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [(r.avg_7day_row_count, r.drift_status) for r in rows.collect()] == [(10.0, "NORMAL")]
