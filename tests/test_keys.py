"""Dense surrogate keys and positions, independent of partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from wellspark.operators.keys import assign_surrogate_keys, first_per_key, number_within_groups


def test_keys_follow_the_order_whatever_the_partitioning(spark):
    df = spark.range(0, 500).selectExpr("id", "(id * 7919) % 500 AS k")
    for parts in (1, 3, 17):
        keyed = assign_surrogate_keys(df.repartition(parts), ["k"], "key", start=10).collect()
        assert sorted((r.k, r.key) for r in keyed) == [(k, k + 11) for k in range(500)]


def test_positions_within_groups(spark):
    rows = [(g, i) for g in ("a", "b") for i in range(5)] + [("hot", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(5)
    out = number_within_groups(df, ["g"], ["i"]).collect()
    assert all(r.position == r.i + 1 for r in out)


def test_first_per_key_returns_the_order_too(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y")], "k string, o int, v string")
    first = first_per_key(df, "k", ["o"], ["v", "o"])
    assert first.columns == ["k", "v", "o"] and first.collect() == [("a", "y", 1)]


def test_first_per_key_picks_smallest_order(spark):
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, "early"), ("b", 2, "only")], "k string, o int, v string")
    got = {r.k: r.v for r in first_per_key(df, "k", ["o"], ["v"]).collect()}
    assert got == {"a": "early", "b": "only"}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=60, unique=True))
def test_keys_are_a_dense_rank(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(4)
    got = sorted((r.v, r.key) for r in assign_surrogate_keys(df, ["v"], "key").collect())
    assert got == [(v, i + 1) for i, v in enumerate(sorted(values))]
