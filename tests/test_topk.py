"""Exact top-k per group against a brute-force ranking in Python, on
made-up rows: a hot group holding most rows, ties across the edge, NULL
values (ranked last) and a NULL group key."""

import random

import pytest

from tablewatch.operators.topk import top_k_per_group


def brute_force(rows, k):
    out = []
    groups = {r[0] for r in rows}
    for g in groups:
        members = [r for r in rows if r[0] == g]
        for r in members:
            if r[2] is None:
                above = sum(1 for m in members if m[2] is not None)
            else:
                above = sum(1 for m in members if m[2] is not None and m[2] > r[2])
            if above + 1 <= k:
                out.append((r[0], r[1], r[2], above + 1))
    return sorted(out, key=repr)


def made_up_rows(seed):
    rnd = random.Random(seed)
    rows = []
    n = 0
    for g, size in [("hot", 600), ("small", 7), (None, 5), ("one", 1)]:
        for _ in range(size):
            n += 1
            v = rnd.choice([None, 1.0, 2.0, 2.0, 3.0, 5.0, 5.0, 5.0, float(rnd.randint(0, 9))])
            rows.append((g, n, v))
    # many rows tied at the top of the hot group
    rows += [("hot", 10_000 + i, 9.0) for i in range(40)]
    return rows


@pytest.mark.parametrize("k,buckets", [(1, 4), (3, 2), (5, 64), (50, 3)])
def test_top_k_matches_brute_force(spark, k, buckets):
    rows = made_up_rows(k * 31 + buckets)
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = top_k_per_group(df, ["g"], "v", k, buckets=buckets)
    assert got.columns == ["g", "id", "v", "rank"]
    result = sorted((tuple(r) for r in got.collect()), key=repr)
    assert result == brute_force(rows, k)


def test_top_k_without_groups(spark):
    rows = [(None, i, v) for i, v in enumerate([3.0, 3.0, 1.0, None, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "g string, id long, v double").drop("g")
    got = sorted(tuple(r) for r in top_k_per_group(df, [], "v", 2, buckets=2).collect())
    assert got == [(0, 3.0, 1), (1, 3.0, 1), (5, 3.0, 1)]
