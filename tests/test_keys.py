"""Surrogate keys and ranks equal their single-window definitions at any partition count."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillhouse.operators.keys import assign_surrogate_keys, rank_desc

IDS = ["123", "0123", "999", "1000", "a", "B", "é", "10", "1", "42", "0042", " 7"]


def test_keys_follow_code_point_order(spark):
    df = spark.createDataFrame([(i,) for i in IDS], "id string")
    for parts in (1, 3, 7):
        got = {r["id"]: r["k"] for r in assign_surrogate_keys(df, ["id"], "k", start_after=100, num_partitions=parts).collect()}
        want = {i: 101 + n for n, i in enumerate(sorted(IDS, key=lambda s: [ord(c) for c in s]))}
        assert got == want


def test_keys_continue_after_highest(spark):
    df = spark.createDataFrame([(i,) for i in ["x", "y"]], "id string")
    got = sorted(r["k"] for r in assign_surrogate_keys(df, ["id"], "k", start_after=41).collect())
    assert got == [42, 43]
    assert assign_surrogate_keys(df.limit(0), ["id"], "k").isEmpty()


def test_rank_matches_window_rank(spark):
    rows = [("p1", "A", 5.0), ("p2", "A", None), ("p3", "A", 5.0), ("p4", "B", 7.0), ("p5", "B", None),
            ("p6", "A", 1.0), ("p7", "B", 7.0), ("p8", "C", None), ("p9", "A", 9.0)]
    df = spark.createDataFrame(rows, "id string, cat string, v double")
    want_all = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())))
    want_cat = df.withColumn("r", F.rank().over(Window.partitionBy("cat").orderBy(F.col("v").desc_nulls_first())))
    for parts in (1, 2, 5):
        got = {r["id"]: r["r"] for r in rank_desc(df, "v", "r", num_partitions=parts).collect()}
        assert got == {r["id"]: r["r"] for r in want_all.collect()}
        got = {r["id"]: r["r"] for r in rank_desc(df, "v", "r", group=["cat"], num_partitions=parts).collect()}
        assert got == {r["id"]: r["r"] for r in want_cat.collect()}


def test_rank_leaves_nulls_spread_and_can_put_them_last(spark):
    df = spark.range(0, 400, 1, 4).select("id", F.when(F.col("id") % 100 == 0, F.col("id")).alias("v"))
    ranked = rank_desc(df, "v", "r")
    nulls = ranked.filter("v IS NULL")
    assert [tuple(x) for x in nulls.select("r").distinct().collect()] == [(1,)]
    assert nulls.select(F.spark_partition_id()).distinct().count() == 4
    assert sorted(r.r for r in ranked.filter("v IS NOT NULL").collect()) == [397, 398, 399, 400]
    last = rank_desc(df, "v", "r", nulls_first=False)
    assert sorted({r.r for r in last.collect()}) == [1, 2, 3, 4, 5]


def test_ranks_of_equal_values_and_null_groups(spark):
    """Most rows share one value; a group may be NULL."""
    df = spark.range(6000).selectExpr("id", "if(id % 7 = 0, null, id % 3) as g", "cast(if(id % 5 < 4, 8, id % 50) as decimal(10,2)) as v")
    df = df.withColumn("v", F.when(F.col("id") % 11 != 0, F.col("v")))
    for group in ([], ["g"]):
        for first in (True, False):
            order = F.col("v").desc_nulls_first() if first else F.col("v").desc_nulls_last()
            want = df.select("id", F.rank().over(Window.partitionBy(*group).orderBy(order)).alias("r"))
            got = rank_desc(df, "v", "r", group=group, nulls_first=first, num_partitions=5).select("id", "r")
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
