"""The timeline cache: replaced accounts, untouched buckets and the number of files. All rows are made up."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from replyscope.schemas import TIMELINE_SCHEMA
from replyscope.sources.cache import read_timeline_cache, write_timeline_cache
from tests.helpers import ago


def timelines(spark, users, posts=2, text="old"):
    rows = [("1", u, ago(k), f"{i}{k}", k, 0, text) for i, u in enumerate(users) for k in range(posts)]
    return spark.createDataFrame(rows, TIMELINE_SCHEMA)


def files(path):
    return {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet") if p.is_file()}


def texts(df):
    return {(r["user"], r["text"]): r["n"] for r in df.groupBy("user", "text").agg(F.count("*").alias("n")).collect()}


def test_one_account_is_replaced_and_the_others_stay(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    users = ["", "007", "7", "a/b=c", "Ann", "ann", *(f"user{k}" for k in range(600))]
    write_timeline_cache(timelines(spark, users), path, buckets=16)
    first = files(path)
    assert len(first) < 50
    earlier = read_timeline_cache(spark, path)
    assert texts(earlier) == {(u, "old"): 2 for u in users}

    write_timeline_cache(timelines(spark, ["Ann"], 3, "new"), path, buckets=99)
    assert texts(read_timeline_cache(spark, path)) == {(u, "old"): 2 for u in users if u != "Ann"} | {("Ann", "new"): 3}
    assert {p: t for p, t in files(path).items() if p in first} == first
    added = [p for p in set(files(path)) - set(first) if p.parent.name != "index"]
    assert len({p.parent.name for p in added}) == 1
    assert earlier.count() == 2 * len(users)


def test_accounts_are_read_from_their_buckets(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_timeline_cache(timelines(spark, [f"user{k}" for k in range(100)]), path, buckets=32)
    few = read_timeline_cache(spark, path, ["user5", "user6", "nobody"])
    assert texts(few) == {("user5", "old"): 2, ("user6", "old"): 2}
    assert len({Path(f).parent.name for f in few.inputFiles()}) <= 3
    assert read_timeline_cache(spark, path, []).count() == 0


def test_empty_timelines(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert read_timeline_cache(spark, path).count() == 0
    write_timeline_cache(timelines(spark, []), path)
    write_timeline_cache(timelines(spark, ["a"]), path)
    write_timeline_cache(timelines(spark, []), path)
    assert texts(read_timeline_cache(spark, path)) == {("a", "old"): 2}
