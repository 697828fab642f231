"""Mention search on made-up posts, and the joins behind it on uneven keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replyscope.operators.joins import drop_partnerless, heavy_keys, split_join
from replyscope.schemas import RAW_TIMELINE_SCHEMA
from replyscope.sources.fetch import mention_search
from tests.helpers import NOW, accounts_df, ago, log_df, log_row


@pytest.fixture
def shuffled_joins(spark):
    """No automatic broadcasts, and partitions as they are, so that small tables join like large ones."""
    changes = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changes}
    for k, v in changes.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def post(status_id, text="", user="zoe", reply_to=None, retweet=False):
    return ("1", user, ago(5), status_id, 1, 0, text, retweet, reply_to, NOW)


def found(spark, posts, log=(), cap=100, users=("Ann", "bob_1", "")):
    raw = spark.createDataFrame(posts, RAW_TIMELINE_SCHEMA)
    out = mention_search(raw, accounts_df(spark, users), log_df(spark, list(log)), cap)
    return sorted((r["user"], r["status_id"]) for r in out.collect())


def test_whole_words_replies_and_cursors(spark):
    posts = [post("1", "hi @ANN!"), post("2", "annabel"), post("3", "Ann, ann and bob_1"), post("4", "bob-1 bob_12"),
             post("5", "mine", user="bob_1"), post("6", "nothing", reply_to="5"), post("7", "ann", retweet=True),
             post("8", None, reply_to="404"), post("9", ""), post("3", "Ann, ann and bob_1")]
    assert found(spark, posts) == [("Ann", "1"), ("Ann", "3"), ("bob_1", "3"), ("bob_1", "6")]
    assert found(spark, posts, [log_row(user="Ann", status_id="1")]) == [("Ann", "3"), ("bob_1", "3"), ("bob_1", "6")]
    assert found(spark, posts, cap=1) == [("Ann", "3"), ("bob_1", "6")]
    assert found(spark, []) == []


def test_one_post_with_a_third_of_all_replies(spark, shuffled_joins):
    posts = [post("1", user="Ann"), *(post(str(100 + k), reply_to="1") for k in range(500)), *(post(str(1000 + k), "ann") for k in range(500))]
    assert len(found(spark, posts, cap=2000)) == 1000


@pytest.mark.parametrize("chosen", [True, False])
def test_a_heavy_key_is_spread_over_tasks(spark, shuffled_joins, chosen):
    left = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("k"))
    right = spark.range(-1, 3000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    heavy = heavy_keys(left, "k")
    assert [r["k"] for r in heavy.collect()] == [-1]
    for how in ("inner", "left"):
        joined = split_join(left, right, "k", how, heavy if chosen else None)
        assert sorted(map(str, joined.select("k", "id", "twice").collect())) == sorted(map(str, left.join(right, "k", how).collect()))
        at = joined.where("k = -1").groupBy(F.spark_partition_id()).count().collect()
        assert len(at) > 3 and max(r["count"] for r in at) < 1200


def test_words_without_a_partner_are_dropped_before_the_shuffle(spark, shuffled_joins):
    words = spark.range(20000).select(F.concat(F.lit("w"), "id").alias("word"))
    names = words.where("word in ('w5', 'w77')").unionByName(spark.createDataFrame([(None,)], "word string"))
    few = drop_partnerless(words, names, "word")
    assert {"w5", "w77"} <= {r["word"] for r in few.collect()} and few.count() < 10
    plan = split_join(few, names, "word")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning(word") < plan.index("BroadcastHashJoin") < plan.index("Range (0, 20000")
