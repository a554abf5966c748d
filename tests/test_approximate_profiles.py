"""Approximate per-day profiles against exact values within their bounds."""

import duckdb
import pytest

from tablewatch.plans import jobs


def _trips(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW trips AS SELECT * FROM read_parquet('{base}/trips.parquet')")
    return con


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_ids_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {d: (rows, ids) for d, rows, ids in _trips(base).sql(
        "SELECT CAST(pickup_ts AS DATE), count(*), count(DISTINCT trip_id) FROM trips GROUP BY 1"
    ).fetchall()}
    got = {r.pickup_date: (r.rows, r.approx_distinct_ids)
           for r in jobs.approx_distinct_trip_ids(spark, base).collect()}
    assert got.keys() == exact.keys()
    for day, (rows, ids) in exact.items():
        assert got[day][0] == rows
        assert abs(got[day][1] - ids) <= 0.05 * ids, day


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fare_quantiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    fares = {}
    for d, f in _trips(base).sql(
            "SELECT CAST(pickup_ts AS DATE), fare_amount FROM trips "
            "WHERE fare_amount IS NOT NULL").fetchall():
        fares.setdefault(d, []).append(f)
    got = {r.pickup_date: r for r in jobs.approx_fare_quantiles(spark, base).collect()}
    assert got.keys() == fares.keys()
    for day, values in fares.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            # v covers the ranks from the count of fares below it to the
            # count of fares at or below it
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert hi > lo, (day, q, v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (day, q, v)
