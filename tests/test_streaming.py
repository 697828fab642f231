"""Streaming ingest and decisions: batches, staging, and restart from the checkpoint."""

from __future__ import annotations

import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from replyscope.config import DEFAULT
from replyscope.schemas import LOG_COLS, RAW_TIMELINE_SCHEMA, REPLY_PAGES_SCHEMA
from replyscope.streaming.decision_stream import DecisionStream, run_decision_stream
from replyscope.streaming.ingest_stream import IngestStream, run_ingest_stream
from tests.helpers import NOW, accounts_df, info_df, log_df, pending_rows, receipts_df

DAY = timedelta(days=1)


def page(sid, n):
    return f'<div><span id="profile-tweet-action-reply-count-aria-{sid}">{n} replies</span></div>'


def land(spark, folder, batches):
    """Write each batch of raw timeline rows as its own landed file, in order."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_TIMELINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def raw(sid, created, fetched, fav=10, user="alice", is_rt=False, reply_to=None):
    return ("1", user, created, sid, fav, 0, "text " + sid, is_rt, reply_to, fetched)


def test_stream_ingest_stages_immature_and_unreadable_posts(spark):
    base = NOW - 10 * DAY
    batches = [
        [raw("101", base, base + timedelta(hours=1)),                 # young at its first batch
         raw("102", base - DAY, base + timedelta(hours=1)),           # mature, page readable
         raw("103", base - DAY, base + timedelta(hours=1), is_rt=True)],
        [raw("101", base, base + timedelta(hours=20), fav=30),        # re-fetched, now mature
         raw("104", base - DAY, base + timedelta(hours=20)),          # never readable
         raw("105", base - DAY, base + timedelta(hours=20), user="zed")],
        [raw("102", base - DAY, base + timedelta(hours=30), fav=99)],  # already scored: ignored
    ]
    pages = spark.createDataFrame(
        [("101", page("101", 5), base), ("102", page("102", "1,200"), base), ("104", "<html></html>", base),
         ("105", page("105", 3), base)], REPLY_PAGES_SCHEMA)
    empty_log = log_df(spark, [])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, f"{folder}/landing", batches)
    stream = IngestStream(f"{folder}/out", pages, empty_log, accounts_df(spark, ["alice"]), DEFAULT)
    out = run_ingest_stream(spark, f"{folder}/landing", stream, f"{folder}/ckpt")
    rows = {r.status_id: r for r in out.collect()}
    assert sorted(rows) == ["101", "102"]
    assert rows["102"].reply_count == 1200 and rows["102"].favorite_count == 10
    assert rows["101"].favorite_count == 30 and rows["101"].ratio == 5 / 30
    assert all(r.considered == 0 and r.posted == 0 and r.text_post == "" for r in rows.values())
    batch_of = {r.status_id: r.batch_id for r in spark.read.parquet(f"{folder}/out/scored").collect()}
    assert batch_of == {"102": 0, "101": 1}


def test_stream_ingest_restart_matches_single_run(spark):
    base = NOW - 10 * DAY
    first = [[raw(str(200 + i), base - DAY, base + timedelta(hours=i)) for i in range(3)]]
    second = [[raw(str(300 + i), base - DAY, base + timedelta(hours=10 + i)) for i in range(3)],
              [raw("200", base - DAY, base + timedelta(hours=20), fav=50)]]
    pages = spark.createDataFrame([(str(s), page(s, 4), base) for s in list(range(200, 203)) + list(range(300, 303))],
                                  REPLY_PAGES_SCHEMA)
    acc, log = accounts_df(spark, ["alice"]), log_df(spark, [])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, f"{folder}/landing", first)
    stream = IngestStream(f"{folder}/out", pages, log, acc, DEFAULT)
    run_ingest_stream(spark, f"{folder}/landing", stream, f"{folder}/ckpt")
    for i, rows in enumerate(second):
        spark.createDataFrame(rows, RAW_TIMELINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/late{i}")
    restarted = IngestStream(f"{folder}/out", pages, log, acc, DEFAULT)
    resumed = run_ingest_stream(spark, f"{folder}/landing", restarted, f"{folder}/ckpt")

    once = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, f"{once}/landing", first + second)
    single = run_ingest_stream(spark, f"{once}/landing", IngestStream(f"{once}/out", pages, log, acc, DEFAULT),
                               f"{once}/ckpt")
    key = lambda df: sorted((r.status_id, r.favorite_count, r.reply_count) for r in df.collect())
    assert key(resumed) == key(single)
    assert len(key(resumed)) == 6


def test_stream_decisions_one_winner_per_account_per_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows_a = pending_rows("alice", 12)
    rows_b = pending_rows("alice", 3, start_id=5000) + pending_rows("bob", 10, start_id=6000)
    log_df(spark, rows_a).coalesce(1).write.parquet(f"{folder}/landing/a")
    log_df(spark, rows_b).coalesce(1).write.parquet(f"{folder}/landing/b")
    users = ["alice", "bob"]
    stream = DecisionStream(f"{folder}/out", accounts_df(spark, users), info_df(spark, {u: 1000 for u in users}),
                            receipts_df(spark), DEFAULT)
    final = run_decision_stream(spark, f"{folder}/landing", stream, f"{folder}/ckpt")
    assert final.count() == 25
    posted = final.filter(F.col("posted") == 1).groupBy("user").count().collect()
    assert {r.user: r["count"] for r in posted} == {"alice": 1, "bob": 1}
    outbox = stream.outbox(spark)
    per_batch = outbox.filter(F.col("action") == "reply").groupBy("batch_id", "user").count().collect()
    assert all(r["count"] == 1 for r in per_batch)
    assert set(final.columns) == set(LOG_COLS)
