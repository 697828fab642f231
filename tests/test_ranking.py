"""Skew-safe per-group selection against plain window functions, with one hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from replyscope.operators.ranking import best_row, rank_within, top_k


def hot_table(spark):
    # one group holds about half the rows; values repeat to create ties
    return spark.range(0, 4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 37).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 101).alias("v"),
        F.col("id").alias("k"),
    )


def test_rank_within_matches_row_number(spark):
    df = hot_table(spark)
    got = rank_within(df, ["g"], [("v", "desc"), ("k", "asc")], num_slices=7)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), "k")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_rank(spark):
    df = hot_table(spark)
    got = rank_within(df, [], [("v", "asc"), ("k", "desc")], num_slices=5)
    ranks = sorted(r["rank"] for r in got.collect())
    assert ranks == list(range(1, 4001))
    first = got.filter(F.col("rank") == 1).first()
    assert first.v == 0 and first.k == max(r.k for r in df.filter("v = 0").collect())


def test_best_row_and_top_k(spark):
    df = hot_table(spark)
    best = {r.g: (r.v, r.k) for r in best_row(df, ["g"], [("v", "desc"), ("k", "asc")], ["v", "k"]).collect()}
    w = Window.partitionBy("g").orderBy(F.desc("v"), "k")
    want = {r.g: (r.v, r.k) for r in df.withColumn("n", F.row_number().over(w)).filter("n = 1").collect()}
    assert best == want
    top = top_k(df, ["g"], [("v", "desc"), ("k", "asc")], 3, position="pos")
    want3 = df.withColumn("pos", F.row_number().over(w)).filter("pos <= 3")
    assert sorted(top.collect()) == sorted(want3.collect())


def test_top_k_above_the_map_side_limit_is_salted_and_exact(spark):
    df = hot_table(spark)
    w = Window.partitionBy("g").orderBy(F.desc("v"), "k")
    want = df.withColumn("pos", F.row_number().over(w)).filter("pos <= 1500")
    got = top_k(df, ["g"], [("v", "desc"), ("k", "asc")], 1500, position="pos", salts=8)
    assert sorted(got.collect()) == sorted(want.collect())


def test_head_foot_of_whole_log_and_reordering(spark):
    from replyscope.operators.analytics import head_foot_all
    from replyscope.operators.timeline import reorder_columns
    from tests.helpers import ago, log_df, log_row

    rows = [log_row(status_id=str(100 + i), created_at=ago(hours=500 - i)) for i in range(12)]
    out = sorted((r.position, r.status_id) for r in head_foot_all(log_df(spark, rows + rows[:2]), 5).collect())
    assert out == [(i + 1, str(100 + i)) for i in range(5)] + [(i + 1, str(100 + i)) for i in range(7, 12)]
    df = log_df(spark, rows[:1]).select("ratio", "text", "user", "status_id")
    assert reorder_columns(df).columns == ["user", "status_id", "text", "ratio"]


def test_head_foot_by_column_keeps_both_ends(spark):
    from replyscope.operators.analytics import head_foot_by_column

    df = spark.range(1, 21).withColumnRenamed("id", "c")
    kept = sorted(r.c for r in head_foot_by_column(df, "c", 3).collect())
    assert kept == [1, 2, 3, 18, 19, 20]
