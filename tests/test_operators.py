"""Operators checked against brute-force Python on small made-up rows, odd rows included."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from strata.operators.latest import pick_per_key
from strata.operators.ranking import global_position
from strata.operators.sketches import misra_gries
from strata.operators.stats import exact_median


def test_exact_median_matches_statistics(spark):
    rows = [("a", v) for v in [5.0, 1.0, 3.0, 3.0]] + [("b", v) for v in [2.0, 9.0, 4.0]] + [("c", None), ("c", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["m"] for r in exact_median(df, ["k"], "v", "m").collect()}
    assert got == {"a": statistics.median([5, 1, 3, 3]), "b": 4.0, "c": 7.0}


def test_pick_per_key_latest_with_nulls_lowest_and_nan_highest(spark):
    rows = [(1, 1, None, "x"), (1, 1, 2.0, "y"), (2, 5, float("nan"), "n"), (2, 5, 9.0, "m"), (3, None, 1.0, "z")]
    df = spark.createDataFrame(rows, "id int, t int, v double, s string")
    got = {r["id"]: r["s"] for r in pick_per_key(df, "id", ["t", "v"]).collect()}
    assert got == {1: "y", 2: "n", 3: "z"}


def test_pick_per_key_carries_a_row_once_when_all_its_columns_are_compared(spark, capsys):
    rows = [(1, 1, None, "x"), (1, 1, 2.0, "y"), (2, 5, float("nan"), "n"), (2, 5, 9.0, "m"), (3, None, 1.0, "z"), (3, None, 1.0, None)]
    df = spark.createDataFrame(rows, "id int, t int, v double, s string")
    for latest, expected in ((True, {1: "y", 2: "n", 3: "z"}), (False, {1: "x", 2: "m", 3: None})):
        picked = pick_per_key(df, "id", ["t", "v", "s"], latest)
        assert picked.columns == df.columns
        assert {row["id"]: row["s"] for row in picked.collect()} == expected
        picked.explain()
    plans = capsys.readouterr().out
    assert "Aggregate" in plans and "_by(" not in plans


def test_global_position_is_a_dense_total_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("x"))
    ranked = global_position(df, [F.col("x").desc()], "p").collect()
    assert sorted((r["p"], r["x"]) for r in ranked) == [(i + 1, 4999 - i) for i in range(5000)]


def test_misra_gries_error_bound(spark):
    # One hot key holding a third of the rows, a few warm keys, a long tail.
    keys = [1] * 3000 + [2] * 400 + [3] * 300 + list(range(1000, 6300))
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    summary, n = misra_gries(df, "k", k=50)
    est = {r["k"]: r["count"] for r in summary.collect()}
    assert n == len(keys)
    truth = {1: 3000, 2: 400, 3: 300}
    for key, c in truth.items():
        assert c - n / 51 <= est.get(key, 0) <= c
    assert len(est) <= 50


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from strata.operators.joins import salted_join

    # Key 1 holds a third of the large side; key 9 has no partner.
    large = spark.createDataFrame([(i, 1 if i % 3 == 0 else i % 50 + 2, i % 7) for i in range(3000)] + [(5000, 9, 1)],
                                  "id int, k int, t int")
    small = spark.createDataFrame([(k, v, v * 2) for k in range(1, 52) for v in range(3)], "sk int, lo int, hi int")
    cond = (F.col("t") >= F.col("lo")) & (F.col("t") < F.col("hi"))
    plain = large.join(small, (F.col("k") == F.col("sk")) & cond, "left")
    salted = salted_join(large, small, "k", "sk", cond, "left", buckets=8)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, salted.select(*plain.columns).collect()), key=repr)
