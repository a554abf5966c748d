"""Volume monitoring replayed under other settings.

The window and threshold of the drift monitor decide how many alerts a team
gets. This counts, for each pair of them, what the stored counts would have
raised.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.drift import BASELINE, DRIFT_DETECTED, NORMAL, drift_status


def drift_settings(counts: DataFrame, windows: Sequence[int], percents: Sequence[int]) -> DataFrame:
    """One row for each of ``windows`` (days) and ``percents`` (thresholds).

    ``counts`` has ``table_name``, ``checked_date`` and ``row_count``, one row
    per table and date. All windows share one sort of each table's series.
    """
    series = Window.partitionBy("table_name").orderBy(F.unix_date("checked_date"))
    before = {f"_{f.__name__}{d}": f("row_count").over(series.rangeBetween(-d, -1)) for d in windows for f in (F.count, F.sum)}
    verdicts = F.explode(F.array(*[
        F.struct(F.lit(d).alias("days"), F.lit(p).alias("threshold_pct"),
                 drift_status(F.col("row_count"), F.col(f"_count{d}"), F.col(f"_sum{d}"), Fraction(p, 100)).alias("status"))
        for d in windows for p in percents]))
    judged = counts.withColumns(before).select("table_name", "checked_date", verdicts.alias("v")).select("table_name", "checked_date", "v.*")
    keys, drifted = ["days", "threshold_pct"], F.col("status") == DRIFT_DETECTED
    totals = judged.groupBy(*keys).agg(
        F.count_if(F.col("status") == BASELINE).alias("baseline"), F.count_if(F.col("status") == NORMAL).alias("normal"),
        F.count_if(drifted).alias("drifted"), F.count_distinct(F.when(drifted, F.col("table_name"))).alias("drifted_tables"))
    busiest = judged.groupBy(*keys, "checked_date").agg(F.count_if(drifted).alias("_n")).groupBy(*keys).agg(F.max("_n").alias("busiest_day"))
    settings = counts.sparkSession.createDataFrame([(d, p) for d in windows for p in percents], "days int, threshold_pct int")
    return settings.join(totals, keys, "left").join(busiest, keys, "left").na.fill(0)
