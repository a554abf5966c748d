"""Values are counted column by column, so that no task holds those of all, and
compared only where one column can be the parent of another."""

import re

from tablewatch.operators.suggestions import column_value_counts, suggested_tests
from tablewatch.sources.store import settled


def test_columns_are_counted_apart(spark):
    rows = spark.createDataFrame([(1, "a", 0.0), (2, "a", -0.0), (3, None, None)], "id long, code string, amount double")
    counts = column_value_counts({"t": rows})
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and plan.count("Aggregate") == 3
    assert sorted((r.column_name, r.type, r.value or "", r.n) for r in counts.collect()) == [
        ("amount", "double", "", 1), ("amount", "double", "0.0", 2),
        ("code", "string", "", 1), ("code", "string", "a", 2),
        ("id", "bigint", "1", 1), ("id", "bigint", "2", 1), ("id", "bigint", "3", 1)]


SPECS = "table_name string, column_name string, metric string, ref_table string, ref_column string"


def test_only_values_of_parents_and_children_are_compared(spark):
    trips = spark.createDataFrame(
        [(1, 10, "a", 0.5), (1, 10, "a", 0.5), (2, 11, None, 1.5), (3, None, "", 2.5), (4, 12, "b", 3.5)] * 4,
        "id long, zone int, code string, fare double")
    zones = spark.createDataFrame([(10, None), (11, None), (12, None)], "zone_id int, gone string")
    counts = settled(column_value_counts({"trips": trips, "zones": zones}))
    specs = spark.createDataFrame([("trips", "zone", "relationships", "zones", "zone_id")], SPECS)
    found = suggested_tests(counts, specs, tolerance=5)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # one scan for the accepted values, one for the children
    assert len(re.findall(r"Relation \[table_name#\d+,column_name#\d+,type#\d+,value#", plan)) == 2
    assert re.search(r"table_name#\d+ = trips\) AND \(column_name#\d+ = zone\)", plan)
    assert "hashpartitioning(type" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((tuple(r) for r in found.collect()), key=repr) == [
        ("trips", "code", "accepted_values", ["", "a", "b"], None, None, 0, False),
        ("trips", "code", "not_null", None, None, None, 4, False),
        ("trips", "fare", "not_null", None, None, None, 0, False),
        ("trips", "id", "not_null", None, None, None, 0, False),
        ("trips", "zone", "not_null", None, None, None, 4, False),
        ("trips", "zone", "relationships", None, "zones", "zone_id", 0, True),
        ("zones", "zone_id", "not_null", None, None, None, 0, False),
        ("zones", "zone_id", "unique", None, None, None, 0, False)]


def test_tables_without_parents_or_rows_get_no_relationships(spark):
    rows = spark.createDataFrame([(1,), (1,)], "id long")
    counts = settled(column_value_counts({"a": rows, "b": rows, "c": rows.limit(0)}))
    found = suggested_tests(counts, spark.createDataFrame([], SPECS))
    assert sorted((r.table_name, r.metric) for r in found.collect()) == [("a", "not_null"), ("b", "not_null")]
