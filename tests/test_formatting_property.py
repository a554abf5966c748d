"""Message numbers against Python's exact half-even formatting on many
random doubles, with exact ties (k / 20) mixed in."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewatch.functions import text

doubles = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False)
ties = st.integers(min_value=-10**9, max_value=10**9).map(lambda k: k / 20)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(doubles, ties), min_size=100, max_size=300))
def test_formatting_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(
        "x",
        text.one_decimal(F.col("x")).alias("one"),
        text.signed_one_decimal(F.col("x")).alias("signed"),
        text.thousands(F.col("x")).alias("whole"),
    ).collect()
    for r in rows:
        assert r.one == f"{r.x:.1f}", r.x
        assert r.signed == f"{r.x:+.1f}", r.x
        assert r.whole == f"{r.x:,.0f}", r.x
