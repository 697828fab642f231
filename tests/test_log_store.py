"""The log as merged parts: what a run writes and reads, and what stays the same. All rows are made up."""

from __future__ import annotations

import random
import tempfile
from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F

from replyscope.config import DEFAULT
from replyscope.jobs import decisions, ingest
from replyscope.plans.decide import run_decision
from replyscope.schemas import LOG_COLS, RAW_TIMELINE_SCHEMA, REPLY_PAGES_SCHEMA
from replyscope.sources.log_store import LogVersion, write_part
from tests.helpers import NOW, accounts_df, info_df, log_df, log_row, pending_rows, receipts_df
from tests.test_streaming import page, raw

DAY = timedelta(days=1)


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def size(path: str) -> int:
    return sum(p.stat().st_size for p in Path(path).rglob("*.parquet") if p.is_file())


def plan_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def same(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_a_cycle_writes_rows_of_deciding_accounts_only(spark):
    out, r = folder(), random.Random(1)
    rows = pending_rows("alice", 12) + [row for k in range(400) for row in pending_rows(f"user{k}", 9, start_id=10_000 + 100 * k, text=r.randbytes(300).hex())]
    log_df(spark, rows + rows[:3]).coalesce(1).write.parquet(f"{out}/score_log")
    users = ["alice", *(f"user{k}" for k in range(400))]
    accounts, info = accounts_df(spark, users), info_df(spark, {u: 1000 for u in users})
    before = LogVersion.landed(spark, f"{out}/score_log")
    result = run_decision(before, accounts, info, receipts_df(spark), DEFAULT, f"{out}/run")
    changed = spark.read.parquet(result.changes_path)
    assert changed.count() == 12 and {r["user"] for r in changed.select("user").distinct().collect()} == {"alice"}
    assert size(f"{out}/run") < size(f"{out}/score_log") / 2
    after = result.log.read()
    assert after.count() == len(rows) and after.where("posted = 1").count() == 1
    again = run_decision(result.log, accounts, info, receipts_df(spark), DEFAULT, f"{out}/again")
    assert again.log == result.log


def test_plans_stay_small_and_old_parts_unread(spark):
    out = folder()
    log = LogVersion(spark)
    for k in range(12):
        log = log.with_part(write_part(log_df(spark, pending_rows("alice", 3, start_id=1000 * (k + 1))), f"{out}/{k}"))
    few = LogVersion(spark, log.parts[:2])
    assert len(plan_text(log.read()).splitlines()) == len(plan_text(few.read()).splitlines())
    low, high = log.parts[10].lowest_id, log.parts[10].highest_id
    assert {Path(f).parent.name for f in log.added(low, high).inputFiles()} == {"10"}
    assert log.added(high + 500, high + 600).count() == 0
    log.save(f"{out}/version")
    assert LogVersion.load(spark, f"{out}/version") == log


def test_merging_all_parts_changes_nothing(spark):
    out = folder()
    rows = pending_rows("alice", 12) + pending_rows("bob", 2, start_id=5000)
    odd = [log_row(user="bob", status_id="9", text=None, text_post=None), log_row(user="bob", status_id="9", text="", text_post=None)]
    log = LogVersion(spark).with_part(write_part(log_df(spark, rows + odd + odd), f"{out}/rows"))
    accounts, info = accounts_df(spark, ["alice"]), info_df(spark, {"alice": 1000})
    log = run_decision(log, accounts, info, None, DEFAULT, f"{out}/run").log
    merged = log.compacted(f"{out}/merged")
    assert len(log.parts) == 2 and len(merged.parts) == 1
    assert merged.read().count() == 16 and same(merged.read(), log.read())
    assert merged.compacted(f"{out}/never") == merged


def test_broken_rules_are_seen_during_the_write(spark, caplog):
    row = log_row(considered=0, posted=1, text_post="")
    write_part(log_df(spark, [row]), f"{folder()}/rows")
    assert "break rule 4" in caplog.text and "break rule 6" in caplog.text and "break rule 1" not in caplog.text


def test_many_days_in_a_row(spark, monkeypatch):
    monkeypatch.setattr("replyscope.sources.log_store.MOST_PARTS", 4)
    where, old = folder(), NOW - 30 * DAY
    accounts_df(spark, ["alice"]).write.parquet(f"{where}/accounts.parquet")
    info_df(spark, {"alice": 1000}).write.parquet(f"{where}/account_info.parquet")
    receipts_df(spark).write.parquet(f"{where}/receipts.parquet")
    log_df(spark, pending_rows("alice", 12, start_id=100)).write.parquet(f"{where}/score_log.parquet")
    posts = 12
    for day in range(4):
        ids = [str(1000 * (day + 1) + k) for k in range(11)]
        spark.createDataFrame([raw(i, old, old + DAY) for i in ids], RAW_TIMELINE_SCHEMA).write.mode("append").parquet(f"{where}/timeline.parquet")
        spark.createDataFrame([(i, page(i, 7), NOW) for i in ids], REPLY_PAGES_SCHEMA).write.mode("append").parquet(f"{where}/reply_pages.parquet")
        params, posts = DEFAULT.with_(now=DEFAULT.now + day * DAY), posts + 11
        log = decisions.daily_cycle(spark, where, params)
        assert sorted(log.columns) == sorted(LOG_COLS)
        assert (log.count(), log.where("posted = 1").count()) == (posts, day + 1)
        assert log.select("status_id").distinct().count() == posts
        assert ingest.ingest_cycle(spark, where, params).count() == 11
    assert log.agg(F.countDistinct("timestamp_post")).first()[0] == 4
