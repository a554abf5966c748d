"""Rows are sorted out by the rules that they break without being shuffled."""

from tablewatch.operators.repair import sorted_out
from tablewatch.sources.store import settled

SPECS = ("check_id long, table_name string, check_name string, metric string, column_name string, op string, "
         "bound_lo double, bound_hi double, accepted array<string>, ref_table string, ref_column string")


def test_rows_are_judged_where_they_are(spark):
    def rule(number, metric, column):
        return number, "t", f"rule {number}", metric, column, None, None, None, None, None, None

    specs = spark.createDataFrame([rule(2, "not_null", "note"), rule(1, "unique", "code"), rule(3, "unique", "id")], SPECS)
    rows = settled(spark.createDataFrame([(1, "a", "x"), (2, "b", None), (3, "c", "y"), (4, "c", None)], "id long, code string, note string"))
    clean, bad = sorted_out(rows, specs, {"t": rows}, "t")
    for part in (clean, bad):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert [tuple(r) for r in clean.collect()] == [(1, "a", "x")]
    assert sorted((r.id, [b.check_id for b in r.broken_rules]) for r in bad.collect()) == [(2, [2]), (3, [1]), (4, [1, 2])]
