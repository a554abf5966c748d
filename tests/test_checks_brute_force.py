"""Spec-driven jobs against one DuckDB query per declared spec."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewatch.operators.failing_rows import failing_rows
from tablewatch.plans import jobs
from tablewatch.sources.releases import open_release

from oracle import TABLES

SIMPLE = ("row_count", "missing_count", "min", "max", "avg", "duplicate_count")


def _con(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _columns(con, table):
    return [r[0] for r in con.sql(f"DESCRIBE {table}").fetchall()]


def _metric(metric, col):
    return {
        "row_count": "count(*)",
        "missing_count": f'count(*) FILTER (WHERE "{col}" IS NULL)',
        "min": f'min("{col}")',
        "max": f'max("{col}")',
        "avg": f'avg("{col}")',
    }[metric]


def _value(con, table, metric, col):
    if metric != "row_count" and col not in _columns(con, table):
        return None
    if metric == "duplicate_count":
        sql = (f'SELECT count(*) FROM (SELECT "{col}" FROM {table} WHERE "{col}" IS NOT NULL '
               f'GROUP BY 1 HAVING count(*) > 1)')
    else:
        sql = f"SELECT {_metric(metric, col)} FROM {table}"
    v = con.sql(sql).fetchall()[0][0]
    return None if v is None else float(v)


def _outcome(v, op, lo, hi):
    if v is None:
        return "not_evaluated"
    holds = {
        "=": lambda: v == lo, ">": lambda: v > lo, ">=": lambda: v >= lo,
        "<": lambda: v < lo, "<=": lambda: v <= lo, "between": lambda: lo <= v <= hi,
    }[op]()
    return "pass" if holds else "fail"


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_check_scan(spark, request, which):
    base = request.getfixturevalue(which)
    con = _con(base)
    specs = con.sql("SELECT check_id, table_name, metric, column_name, op, bound_lo, bound_hi "
                    "FROM check_specs").fetchall()
    want = {}
    for cid, table, metric, col, op, lo, hi in specs:
        if metric in SIMPLE:
            v = _value(con, table, metric, col)
            want[cid] = (v, _outcome(v, op, lo, hi))
    got = {r.check_id: (r.value, r.outcome) for r in jobs.check_scan(spark, base).collect()}
    assert got.keys() == want.keys()
    for cid, (v, o) in want.items():
        assert _close(got[cid][0], v), cid
        assert got[cid][1] == o, cid


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_check_scan_by_day(spark, request, which):
    base = request.getfixturevalue(which)
    con = _con(base)
    specs = con.sql("SELECT check_id, metric, column_name, op, bound_lo, bound_hi FROM check_specs "
                    "WHERE table_name = 'trips' AND metric IN ('missing_count','min','max','avg')"
                    ).fetchall()
    days = [r[0] for r in con.sql("SELECT DISTINCT CAST(pickup_ts AS DATE) FROM trips").fetchall()]
    cols = _columns(con, "trips")
    want = {}
    for cid, metric, col, op, lo, hi in specs:
        if col in cols:
            rows = con.sql(f"SELECT CAST(pickup_ts AS DATE), {_metric(metric, col)} FROM trips "
                           "GROUP BY 1").fetchall()
            values = {d: (None if v is None else float(v)) for d, v in rows}
        else:
            values = {d: None for d in days}
        for d, v in values.items():
            want[(cid, d)] = (v, _outcome(v, op, lo, hi))
    got = {(r.check_id, r.pickup_date): (r.value, r.outcome)
           for r in jobs.check_scan_by_day(spark, base).collect()}
    assert got.keys() == want.keys()
    for k, (v, o) in want.items():
        assert _close(got[k][0], v), k
        assert got[k][1] == o, k


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_native_test_suite(spark, request, which):
    base = request.getfixturevalue(which)
    con = _con(base)
    specs = con.sql("SELECT check_name, table_name, metric, column_name, accepted, ref_table, "
                    "ref_column FROM check_specs WHERE metric IN "
                    "('not_null','unique','accepted_values','relationships')").fetchall()
    want = []
    for name, table, metric, col, accepted, ref_table, ref_col in specs:
        cols = _columns(con, table)
        if col not in cols or (metric == "relationships" and (
                ref_table not in TABLES or ref_col not in _columns(con, ref_table))):
            want.append((name, metric, table, col, "error", None))
            continue
        q = f'"{col}"'
        if metric == "not_null":
            sql = f"SELECT count(*) FROM {table} WHERE {q} IS NULL"
        elif metric == "unique":
            sql = (f"SELECT count(*) FROM (SELECT {q} FROM {table} WHERE {q} IS NOT NULL "
                   "GROUP BY 1 HAVING count(*) > 1)")
        elif metric == "accepted_values":
            allowed = ", ".join("'" + a.replace("'", "''") + "'" for a in accepted)
            sql = (f"SELECT count(DISTINCT {q}) FROM {table} WHERE {q} IS NOT NULL "
                   f"AND {q} NOT IN ({allowed})")
        else:
            sql = (f"SELECT count(*) FROM {table} c WHERE c.{q} IS NOT NULL AND NOT EXISTS "
                   f'(SELECT 1 FROM {ref_table} p WHERE p."{ref_col}" = c.{q})')
        n = con.sql(sql).fetchall()[0][0]
        want.append((name, metric, table, col, "pass" if n == 0 else "fail", n))
    got = [(r.test_name, r.test_type, r.model_name, r.column_name, r.status, r.failures)
           for r in jobs.native_test_suite(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_not_null_every_trips_column(spark, request, which):
    base = request.getfixturevalue(which)
    con = _con(base)
    want = {}
    for col in _columns(con, "trips"):
        n = con.sql(f'SELECT count(*) FROM trips WHERE "{col}" IS NULL').fetchall()[0][0]
        want[col] = (n, "pass" if n == 0 else "fail")
    rows = jobs.test_not_null(spark, base).collect()
    assert {r.column_name: (r.failures, r.status) for r in rows} == want
    assert {(r.test_type, r.model_name) for r in rows} == {("not_null", "trips")}


def _rule(s, columns):
    """The SQL condition of trips rows that break a declared rule, or None."""
    c, metric, op, lo = s["column_name"], s["metric"], s["op"], s["bound_lo"]
    if c not in columns:
        return None
    if metric in ("missing_count", "not_null"):
        return f"{c} IS NULL"
    if metric in ("unique", "duplicate_count"):
        return f"{c} IN (SELECT {c} FROM trips GROUP BY 1 HAVING count(*) > 1)"
    if metric == "accepted_values" and s["accepted"] is not None:
        return f"{c} NOT IN ({', '.join(repr(a) for a in s['accepted'])})"
    if metric == "relationships" and s["ref_table"]:
        return f"{c} NOT IN (SELECT {s['ref_column']} FROM {s['ref_table']} WHERE {s['ref_column']} IS NOT NULL)"
    if (metric, op) in (("min", ">"), ("min", ">="), ("max", "<=")) and lo is not None:
        return f"NOT {c} {op} {lo}"
    return None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_failing_trips(spark, request, which):
    base = request.getfixturevalue(which)
    con, want = _con(base), []
    columns = _columns(con, "trips")
    for s in con.sql("SELECT * FROM check_specs WHERE table_name = 'trips'").to_arrow_table().to_pylist():
        rule = _rule(s, columns)
        if rule:
            found = con.sql(f"SELECT trip_id, batch_id, epoch_us(loaded_at) FROM trips WHERE {rule}").fetchall()
            want += [(s["check_id"], s["check_name"], *r) for r in found]
    df = jobs.failing_trips(spark, base)
    got = df.selectExpr(*df.columns[:-1], "unix_micros(loaded_at)").collect()
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trips_repair(spark, request, which, tmp_path):
    base = request.getfixturevalue(which)
    con = _con(base)
    columns = _columns(con, "trips")
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at", "batch_id", *columns])
    con.execute(f"CREATE TABLE kept AS SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {order}) = 1")
    con.execute("CREATE OR REPLACE VIEW trips AS SELECT * FROM kept")
    specs = con.sql("SELECT * FROM check_specs WHERE table_name = 'trips'").to_arrow_table().to_pylist()
    rules = {s["check_id"]: r for s in specs if (r := _rule(s, columns))}
    broken = {i: {r[0] for r in con.sql(f"SELECT trip_id FROM trips WHERE {rule}").fetchall()} for i, rule in rules.items()}
    bad = set().union(*broken.values())
    want = {r[0]: repr(r) for r in con.sql("SELECT * REPLACE (epoch_us(pickup_ts) AS pickup_ts, epoch_us(dropoff_ts) AS dropoff_ts, "
                                           "epoch_us(loaded_at) AS loaded_at) FROM trips").fetchall()}
    df = jobs.trips_repair(spark, base, str(tmp_path / "store"))
    assert df.columns == columns
    got = df.withColumns({c: F.unix_micros(c) for c in ("pickup_ts", "dropoff_ts", "loaded_at")}).collect()
    assert {r[0]: repr(tuple(r)) for r in got} == {i: r for i, r in want.items() if i not in bad} and len(got) + len(bad) == len(want)
    names = "trip_id bigint, broken_rules array<struct<check_id: bigint, check_name: string>>"
    aside = open_release(spark, str(tmp_path / "store")).read("trips_quarantine", StructType.fromDDL(names)).collect()
    assert {r.trip_id: {b.check_id for b in r.broken_rules} for r in aside} == {
        t: {i for i, ids in broken.items() if t in ids} for t in bad}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_suggested_tests(spark, request, which):
    con = _con(request.getfixturevalue(which))
    one = lambda q: con.sql(q).fetchall()[0][0]
    types = {(t, c): k for t in ("trips", "daily_trips", "zones") for c, k in [r[:2] for r in con.sql(f"DESCRIBE {t}").fetchall()]}
    specs = {(s["table_name"], s["column_name"], s["metric"], *((s["ref_table"], s["ref_column"]) if s["metric"] == "relationships" else (None, None)))
             for s in con.sql("SELECT * FROM check_specs").to_arrow_table().to_pylist()}
    rows = {t: one(f"SELECT count(*) FROM {t}") for t in ("trips", "daily_trips", "zones")}
    broken = {(t, c): (one(f"SELECT count(*) - count({c}) FROM {t}"),
                       one(f"SELECT coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) WHERE n > 1"))
              for t, c in types}
    want = []
    for (t, c), (nulls, repeated) in broken.items():
        if nulls == rows[t]:
            continue
        tried = [("not_null", None, None, None, nulls), ("unique", None, None, None, repeated)]
        if types[t, c] == "VARCHAR":
            common = [r[0] for r in con.sql(f"SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) * 1000 >= {rows[t]}").fetchall()]
            if 1 <= len(common) <= 20:
                listed = ", ".join("'" + v.replace("'", "''") + "'" for v in common)
                tried.append(("accepted_values", sorted(common), None, None, one(f"SELECT count(*) FROM {t} WHERE {c} NOT IN ({listed})")))
        for (p, k), kind in types.items():
            if p != t and kind == types[t, c] and broken[p, k] == (0, 0):
                tried.append(("relationships", None, p, k, one(f"SELECT count(*) FROM {t} WHERE {c} NOT IN (SELECT {k} FROM {p})")))
        want += [(t, c, m, a, p, k, n, (t, c, m, p, k) in specs) for m, a, p, k, n in tried if n * 10 <= rows[t]]
    got = [tuple(r) for r in jobs.test_suggestions(spark, request.getfixturevalue(which)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and {g[2] for g in got} >= {"not_null", "unique", "relationships"}


def test_rules_on_single_values(spark):
    nan = float("nan")
    rows = [(1, 5.0, "a"), (2, nan, "A"), (3, None, None), (4, 5.0, "b"), (5, -1.0, "a ")]
    table = spark.createDataFrame(rows, "id int, `odd name` double, word string")
    specs = [(1, "min", ">", 5.0, None), (2, "max", "<=", 5.0, None), (3, "max", "<", 5.0, None), (4, "min", ">=", None, None),
             (5, "duplicate_count", "=", 0.0, None), (6, "not_null", None, None, None), (7, "relationships", None, None, None)]
    specs = [(i, "t", str(i), m, "odd name", op, lo, acc, "gone", "x") for i, m, op, lo, acc in specs]
    specs += [(8, "t", "8", "accepted_values", "word", None, None, ["a", None], None, None),
              (9, "t", "9", "accepted_values", "word", None, None, None, None, None),
              (10, "t", "10", "relationships", "word", None, None, None, "t", "word"),
              (11, "t", "11", "not_null", "gone", None, None, None, None, None)]
    specs = spark.createDataFrame(specs, "check_id long, table_name string, check_name string, metric string, column_name string, "
                                  "op string, bound_lo double, accepted array<string>, ref_table string, ref_column string")
    got = sorted((r.check_id, r.id) for r in failing_rows(specs, {"t": table}, "t", ["id"]).collect())
    assert got == [(1, 1), (1, 4), (1, 5), (2, 2), (5, 1), (5, 4), (6, 3), (8, 2), (8, 4), (8, 5)]
    assert failing_rows(specs.limit(0), {"t": table}, "t", ["id"]).collect() == []


def test_check_history(spark, odd):
    con = _con(odd)
    got = {(r.check_date, r.check_id): r for r in jobs.check_result_history(spark, odd).collect()}
    specs = con.sql("SELECT * FROM check_specs").to_arrow_table().to_pylist()
    specs = [s for s in specs if s["metric"] in SIMPLE]
    assert len(got) == 31 * len(specs)
    for i in range(31):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        until = f"TIMESTAMPTZ '{day + dt.timedelta(days=1)} 00:00:00+00'"
        for table, landed in (("trips", "loaded_at"), ("daily_trips", "refreshed_at")):
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{odd}/{table}.parquet') WHERE {landed} < {until}")
        for s in specs:
            v, lo, hi = _value(con, s["table_name"], s["metric"], s["column_name"]), s["bound_lo"], s["bound_hi"]
            row = got[day, s["check_id"]]
            assert _close(v, row.value) and row.outcome == _outcome(v, s["op"], lo, hi)
            if v is None:
                assert row.margin is None
            else:
                want = {"=": lambda: -abs(v - lo), "<=": lambda: lo - v, "between": lambda: min(v - lo, hi - v)}.get(s["op"], lambda: v - lo)()
                assert _close(want, row.margin)
                assert row.outcome != "pass" or row.margin >= 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_column_profile(spark, request, which):
    base = request.getfixturevalue(which)
    con, got = _con(base), jobs.column_profile(spark, base).collect()
    assert len(got) == sum(len(_columns(con, t)) for t in ("trips", "daily_trips", "zones"))
    for r in got:
        c, kind = r.column_name, con.sql(f"SELECT typeof({r.column_name}) FROM {r.table_name} LIMIT 1").fetchall()[0][0]
        rows, nulls, distinct = con.sql(f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM {r.table_name}").fetchall()[0]
        assert (r.rows, r.nulls) == (rows, nulls) and abs(r.approx_distinct - distinct) <= 0.05 * distinct
        number, time = kind in ("BIGINT", "INTEGER", "DOUBLE"), kind.startswith(("DATE", "TIMESTAMP"))
        if number:
            want = con.sql(f"SELECT min({c}), max({c}), avg({c}) FROM {r.table_name}").fetchall()[0]
            assert all(map(_close, want, (r.min_value, r.max_value, r.mean_value)))
        else:
            assert r.min_value is r.max_value is r.mean_value is None
        if not time:
            assert r.earliest is r.latest is None


def test_live_schema(spark, odd, tmp_path):
    rows = [tuple(r) for r in jobs.live_schema_snapshot(spark, odd).collect()]
    assert ("staging", "trips", "passenger_count", "int", "YES", 7) in [r[:6] for r in rows]
    spark.createDataFrame([], "`Zone id` int, tags array<string>").write.parquet(str(tmp_path / "zones.parquet"))
    alone = jobs.live_schema_snapshot(spark, str(tmp_path)).collect()  # the other tables do not exist
    assert [tuple(r)[1:6] for r in alone] == [("zones", "Zone id", "int", "YES", 1), ("zones", "tags", "array<string>", "YES", 2)]
