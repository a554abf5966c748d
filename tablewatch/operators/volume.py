"""Volume: row counts and their drift from a trailing average.

A count ``n`` on a date is compared with the counts of the same entity on
the ``days`` dates before it (missing dates skipped, at least one needed).
With ``k`` earlier counts summing to ``s`` the status is ``BASELINE`` when
``k`` is 0, ``DRIFT_DETECTED`` when ``s > 0`` and ``|n*k - s| > t*s``
(judged exactly, see :mod:`tablewatch.functions.drift`), else ``NORMAL``.

Two ways of computing the baseline are offered and give the same rows:

* :func:`drift_baseline` joins one day's counts with a stored history, as
  the daily job does; the history is pruned to ``days`` dates first.
* :func:`trailing_drift` labels every date of a full series at once with a
  range window over the day number. The window runs on aggregated counts
  (one row per entity and date), never on raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewatch.config import DEFAULTS, date_lit, day_of, ts_lit
from tablewatch.functions.drift import BASELINE, drift_status
from tablewatch.functions.timecols import utc_date

DRIFT_COLUMNS = [
    "table_name",
    "checked_date",
    "checked_at",
    "row_count",
    "avg_7day_row_count",
    "drift_status",
]


def qualified_name(schema_col: str = "table_schema", name_col: str = "table_name") -> Column:
    """``schema.table`` as one name."""
    return F.concat_ws(".", F.col(schema_col), F.col(name_col))


def observed_daily_counts(
    observations: DataFrame,
    as_of,
    since=None,
    until=None,
) -> DataFrame:
    """One count per table and UTC date from row-count readings.

    ``observations`` has ``observed_at, table_schema, table_name,
    row_count``. Readings at or after ``as_of`` and NULL readings are
    ignored. The count of a date is its latest reading; equal times keep
    the larger count, so repeated readings change nothing. Returns
    ``table_name`` (schema-qualified), ``checked_date``, ``observed_at``,
    ``row_count``. ``since``/``until`` bound the dates, both inclusive.
    """
    obs = observations.where(
        F.col("row_count").isNotNull() & (F.col("observed_at") < ts_lit(as_of))
    ).select(
        qualified_name().alias("table_name"),
        utc_date("observed_at").alias("checked_date"),
        F.struct("observed_at", "row_count").alias("reading"),
    )
    if since is not None:
        obs = obs.where(F.col("reading.observed_at") >= ts_lit(day_of(since)))
    if until is not None:
        obs = obs.where(F.col("checked_date") <= date_lit(until))
    latest = obs.groupBy("table_name", "checked_date").agg(
        F.max("reading").alias("reading")
    )
    return latest.select(
        "table_name",
        "checked_date",
        F.col("reading.observed_at").alias("observed_at"),
        F.col("reading.row_count").alias("row_count"),
    )


def row_counts(tables: Mapping[str, DataFrame], as_of) -> DataFrame:
    """Dated whole-table row count of each named table, stacked.

    Each count is an ungrouped ``count(*)``, which reads no column data
    from Parquet.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            date_lit(as_of).alias("checked_date"),
            ts_lit(as_of).alias("checked_at"),
            F.col("row_count").cast("long"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _avg(s: Column, k: Column) -> Column:
    return F.when(k > 0, s.cast("double") / k.cast("double"))


def drift_first_run(counts: DataFrame) -> DataFrame:
    """Counts with no history: NULL average and ``BASELINE``."""
    return counts.withColumns(
        {
            "avg_7day_row_count": F.lit(None).cast("double"),
            "drift_status": F.lit(BASELINE),
        }
    ).select(*DRIFT_COLUMNS)


def drift_baseline(
    counts: DataFrame,
    history: DataFrame | None,
    days: int = DEFAULTS.days,
    threshold: float = DEFAULTS.drift,
    zero_baseline_drifts: bool = False,
) -> DataFrame:
    """Label one run's counts against the stored history.

    ``counts`` has ``table_name, checked_date, checked_at, row_count``;
    ``history`` is the stored drift table (or ``None`` on the first run).
    Only history dates within ``days`` before a count's date are used;
    the count's own date is excluded, so a rerun does not feed on itself.
    Both sides are shuffled: files of a history are far smaller than its rows,
    which Spark would otherwise send through the driver.
    """
    if history is None:
        return drift_first_run(counts)
    hist = history.select(
        F.col("table_name").alias("h_table"),
        F.col("checked_date").alias("h_date"),
        F.col("row_count").alias("h_count"),
    )
    c = counts.alias("c")
    cond = (
        (F.col("c.table_name") == F.col("h_table"))
        & (F.col("h_date") >= F.date_sub(F.col("c.checked_date"), days))
        & (F.col("h_date") < F.col("c.checked_date"))
    )
    joined = c.join(hist.hint("merge"), cond, "left").groupBy(
        "c.table_name", "c.checked_date", "c.checked_at", "c.row_count"
    ).agg(
        F.count("h_count").alias("k"),
        F.sum("h_count").alias("s"),
    )
    return joined.select(
        "table_name",
        "checked_date",
        "checked_at",
        "row_count",
        _avg(F.col("s"), F.col("k")).alias("avg_7day_row_count"),
        drift_status(
            F.col("row_count"), F.col("k"), F.col("s"), threshold, zero_baseline_drifts
        ).alias("drift_status"),
    )


def trailing_drift(
    series: DataFrame,
    keys: list[str],
    date_col: str,
    value_col: str,
    avg_col: str,
    days: int = DEFAULTS.days,
    threshold: float = DEFAULTS.drift,
    zero_baseline_drifts: bool = False,
) -> DataFrame:
    """Add ``avg_col`` and ``drift_status`` to every row of a series.

    ``series`` holds one row per ``keys`` and ``date_col``. The baseline of
    a date is the rows of the same key from ``days`` days before it up to
    the day before, by calendar distance, so missing dates are skipped
    rather than shifting the window.
    """
    day = F.unix_date(F.col(date_col))
    # with no keys the series is one row per date, so one window partition
    base = Window.partitionBy(*keys) if keys else Window
    w = base.orderBy(day).rangeBetween(-days, -1)
    k = F.count(F.col(value_col)).over(w)
    s = F.sum(F.col(value_col)).over(w)
    with_base = series.withColumns({"_k": k, "_s": s})
    return with_base.withColumns(
        {
            avg_col: _avg(F.col("_s"), F.col("_k")),
            "drift_status": drift_status(
                F.col(value_col), F.col("_k"), F.col("_s"), threshold, zero_baseline_drifts
            ),
        }
    ).drop("_k", "_s")


def drift_backfill(
    daily_counts: DataFrame,
    days: int = DEFAULTS.days,
    threshold: float = DEFAULTS.drift,
    zero_baseline_drifts: bool = False,
) -> DataFrame:
    """Drift rows for every table and date of a daily count series.

    ``daily_counts`` has ``table_name, checked_date, checked_at,
    row_count`` and is unique on table and date. The result equals running
    :func:`drift_baseline` day by day in date order.
    """
    out = trailing_drift(
        daily_counts,
        ["table_name"],
        "checked_date",
        "row_count",
        "avg_7day_row_count",
        days,
        threshold,
        zero_baseline_drifts,
    )
    return out.select(*DRIFT_COLUMNS)


def report_drift(drift: DataFrame) -> DataFrame:
    """Drifted table-days, newest first, with the signed percent change."""
    avg = F.col("avg_7day_row_count")
    pct = F.round(
        F.try_divide(F.col("row_count").cast("double") - avg, avg) * F.lit(100.0), 1
    )
    return (
        drift.where(F.col("drift_status") == F.lit("DRIFT_DETECTED"))
        .select(
            "table_name",
            "checked_date",
            "row_count",
            "avg_7day_row_count",
            F.when(avg != 0, pct).alias("pct_change"),
        )
        .orderBy(F.desc("checked_date"), "table_name")
    )


def keyed_daily_counts(
    df: DataFrame,
    keys: Iterable[str],
    ts_col: str,
    count_name: str,
    date_name: str,
    since=None,
    until_exclusive=None,
) -> DataFrame:
    """Rows per key and UTC date of ``ts_col`` (NULL timestamps dropped).

    The bounds are instants: ``since`` inclusive, ``until_exclusive``
    exclusive, applied to ``ts_col`` so they reach the Parquet scan.
    """
    rows = df.where(F.col(ts_col).isNotNull())
    if since is not None:
        rows = rows.where(F.col(ts_col) >= ts_lit(since))
    if until_exclusive is not None:
        rows = rows.where(F.col(ts_col) < ts_lit(until_exclusive))
    keys = list(keys)
    return rows.groupBy(*keys, utc_date(ts_col).alias(date_name)).agg(
        F.count(F.lit(1)).alias(count_name)
    )


def cumulative_load_counts(
    df: DataFrame, load_col: str, first_day, as_of
) -> DataFrame:
    """Whole-table row count at the end of each day, by load time.

    For each date ``D`` from ``first_day`` to the date of ``as_of`` the
    count is the rows loaded before the next midnight UTC, and for the
    last date the rows loaded before ``as_of``. Rows are bucketed by load
    date in one grouped pass (earlier rows fall into the first bucket) and
    a running sum over the few dates gives the counts. Dates with no rows
    loaded yet are left out.
    """
    spark = df.sparkSession
    start = day_of(first_day)
    end = day_of(as_of)
    n_days = (end - start).days + 1
    bucket = F.greatest(utc_date(load_col), F.lit(start))
    loaded = (
        df.where(F.col(load_col) < ts_lit(as_of))
        .groupBy(bucket.alias("checked_date"))
        .agg(F.count(F.lit(1)).alias("arrived"))
    )
    dates = spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("checked_date")
    )
    # a window over the calendar dates only: one row per date
    running = Window.orderBy("checked_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        dates.join(loaded, "checked_date", "left")
        .select(
            "checked_date",
            F.sum(F.coalesce(F.col("arrived"), F.lit(0))).over(running).alias("row_count"),
        )
        .where(F.col("row_count") > 0)
    )
