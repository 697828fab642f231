"""Lasting runs, tables stored as folders, and small cases with written-out answers. All rows are made up."""

from __future__ import annotations

import tempfile
from datetime import timedelta

import pytest

from replyscope.config import DEFAULT
from replyscope.jobs import decisions, ingest, streams
from replyscope.operators.analytics import account_leaderboard
from replyscope.operators.decisions import history_extremes, pick_winner
from replyscope.plans.ingest import backfill_candidates, candidate_counts
from replyscope.schemas import LOG_COLS, RAW_TIMELINE_SCHEMA, REPLY_PAGES_SCHEMA
from replyscope.sources.log_csv import read_dimension_csv, write_dimension_csv
from replyscope.sources.tables import Tables
from replyscope.streaming.decision_stream import DecisionStream, run_decision_stream
from tests.conftest import data_root
from tests.helpers import NOW, accounts_df, info_df, log_df, pending_rows, receipts_df
from tests.test_streaming import page, raw

DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def folders(spark):
    """The small data folder again, with every table stored as a folder of part files."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, str(data_root() / "sf0.001"))
    for name in ("timeline", "reply_pages", "score_log", "accounts", "account_info", "receipts"):
        getattr(t, name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_streams_read_files_and_folders_alike(spark, folders):
    single = str(data_root() / "sf0.001")
    for job in (streams.stream_ingest, streams.stream_decisions):
        ids = [sorted(r["status_id"] for r in job(spark, where).select("status_id").collect()) for where in (single, folders)]
        assert ids[0] and ids[0] == ids[1]


def test_reruns_add_nothing_and_later_runs_go_on(spark, folders):
    later = DEFAULT.with_(now=DEFAULT.now + DAY)
    for job in (ingest.ingest_cycle, ingest.backfill_cycle):
        first = sorted(r["status_id"] for r in job(spark, folders).collect())
        assert sorted(r["status_id"] for r in job(spark, folders).collect()) == first
        assert not set(first) & {r["status_id"] for r in job(spark, folders, later).collect()}
    days = [decisions.daily_cycle(spark, folders, p) for p in (DEFAULT, DEFAULT, later)]
    assert days[0].count() == days[1].count() and days[0].exceptAll(days[1]).isEmpty()
    announced = [{(r["user"], r["status_id"]) for r in day.where("posted = 1").collect()} for day in days]
    assert announced[0] <= announced[2]


def test_reruns_take_in_what_has_landed_since(spark):
    folder, old = tempfile.mkdtemp(prefix="run-", dir="/tmp"), NOW - 30 * DAY
    accounts_df(spark, ["alice"]).write.parquet(f"{folder}/accounts.parquet")
    info_df(spark, {"alice": 1000}).write.parquet(f"{folder}/account_info.parquet")
    receipts_df(spark).write.parquet(f"{folder}/receipts.parquet")
    log_df(spark, pending_rows("alice", 1, start_id=100)).write.parquet(f"{folder}/score_log.parquet")

    def land(post: str) -> None:
        spark.createDataFrame([raw(post, old, old + DAY)], RAW_TIMELINE_SCHEMA).write.mode("append").parquet(f"{folder}/timeline.parquet")
        spark.createDataFrame([(post, page(post, 7), NOW)], REPLY_PAGES_SCHEMA).write.mode("append").parquet(f"{folder}/reply_pages.parquet")

    seen = []
    for post in ("50", "51"):
        land(post)
        seen.append([sorted(r["status_id"] for r in job(spark, folder).collect()) for job in (ingest.ingest_cycle, ingest.backfill_cycle, decisions.daily_cycle)])
    assert seen == [[["50"], ["50"], ["100", "50"]], [["50", "51"], ["50", "51"], ["100", "50", "51"]]]
    later = DEFAULT.with_(now=DEFAULT.now + DAY)
    assert ingest.ingest_cycle(spark, folder, later).count() == 0
    assert decisions.daily_cycle(spark, folder, later).count() == 3


def test_an_account_announces_again_after_the_cooldown(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = LOG_COLS.index("timestamp_scrape")
    for k in range(3):
        rows = [(*r[:at], NOW + k * DAY, *r[at + 1 :]) for r in map(tuple, log_df(spark, pending_rows("alice", 12, start_id=1000 * (k + 1))).collect())]
        spark.createDataFrame(rows, log_df(spark, []).schema).coalesce(1).write.parquet(f"{folder}/landing/part{k}")
    stream = DecisionStream(f"{folder}/out", accounts_df(spark, ["alice"]), info_df(spark, {"alice": 1000}), receipts_df(spark), DEFAULT)
    assert run_decision_stream(spark, f"{folder}/landing", stream, f"{folder}/ckpt").where("posted = 1").count() == 3


def test_backfill_keeps_the_account_of_a_fetch_without_a_handle(spark):
    old = NOW - 30 * DAY
    rows = [raw("50", old, old + DAY), ("1", None, old, "50", 9, 0, "text", False, None, old + 2 * DAY)]
    log = log_df(spark, pending_rows("alice", 1, start_id=100))
    found = backfill_candidates(spark.createDataFrame(rows, RAW_TIMELINE_SCHEMA), log, accounts_df(spark, ["alice"]), DEFAULT)
    assert [(r["user"], r["status_id"], r["favorite_count"]) for r in found.collect()] == [("alice", "50", 9)]


def test_page_markup_is_not_shuffled(spark):
    pages = spark.createDataFrame([("1", page("1", 7), NOW), ("2", page("2", 8), NOW)], REPLY_PAGES_SCHEMA)
    counts = candidate_counts(spark.createDataFrame([("2",)], "status_id string"), pages)
    assert [(r["status_id"], r["reply_count"]) for r in counts.collect()] == [("2", 8)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("html")


def test_lowest_record_keeps_its_time_and_lowest_winner(spark):
    rows = [r.asDict() for r in log_df(spark, pending_rows("alice", 3, start_id=10)).collect()]
    for r, ratio, time in zip(rows, (0.5, 0.5, 2.0), (None, NOW - DAY, NOW)):
        r |= {"ratio": ratio, "created_at": NOW - 9 * DAY, "status_id": "10", "posted": 1, "considered": 1, "timestamp_post": time, "text_post": "x"}
    log = spark.createDataFrame([tuple(r[c] for c in LOG_COLS) for r in rows], log_df(spark, []).schema)
    (row,) = history_extremes(log).collect()
    assert (row["lo_ratio"], row["hi_ratio"]) == (0.5, 2.0) and row["lo_time"] is not None
    assert [r["ratio"] for r in pick_winner(log, lowest=True).collect()] == [0.5]


def test_leaderboard_rounds_halves_to_even(spark):
    columns = ["hour_between", "favorite_count", "retweet_count", "reply_count", "followers_count", "statuses_count", "ratio"]
    rows = [("a", 0.45, 0.5, 1.5, 2.5, 3.0, 4.0, float("inf")), ("b", 0.15, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5)]
    got = account_leaderboard(spark.createDataFrame(rows, "user string, " + ", ".join(f"{c} double" for c in columns))).orderBy("rank").collect()
    assert [got[0][c] for c in columns] == [0.4, 0.0, 2.0, 2.0, 3.0, 4.0, float("inf")]
    assert got[1]["hour_between"] == 0.2


def test_other_dimensions_read_back_from_csv(spark, tmp_path):
    info = spark.createDataFrame([("a", 5, None, "Ä, b", None, "")], "user string, followers_count long, statuses_count long, name string, description string, list string")
    tones = spark.createDataFrame([("fun", "positive"), ("informative", None)], "tone string, mood string")
    for kind, df in (("user_info", info), ("tone", tones)):
        write_dimension_csv(df, f"{tmp_path}/{kind}")
        back = read_dimension_csv(spark, f"{tmp_path}/{kind}", kind)
        assert back.dtypes == df.dtypes
        assert sorted(map(tuple, back.collect())) == sorted(tuple(v or None for v in row) for row in df.collect())
