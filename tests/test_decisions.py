"""Eligibility gates, winners, message kinds and text, outbox actions and merges."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from replyscope.config import DEFAULT, Params
from replyscope.operators import decisions as ops
from replyscope.operators.quality import CheckFailed, enforce_unique_key, log_invariants
from replyscope.operators.timeline import mature_posts
from replyscope.plans.decide import decide
from replyscope.schemas import RAW_TIMELINE_SCHEMA
from tests.helpers import NOW, accounts_df, ago, info_df, log_df, log_row, pending_rows, receipts_df


def eligible_users(spark, rows, params=DEFAULT, followers=None):
    users = sorted({r["user"] for r in rows})
    info = info_df(spark, followers or {u: 1000 for u in users})
    out = ops.eligible_candidates(log_df(spark, rows), accounts_df(spark, users), info, params)
    return {r.user for r in out.select("user").distinct().collect()}


def test_maturity_boundary(spark):
    rows = [("1", "a", ago(hours=12), "10", 1, 0, "t", False, None, NOW),
            ("1", "a", ago(hours=12, seconds=-1), "11", 1, 0, "t", False, None, NOW)]
    df = spark.createDataFrame(rows, RAW_TIMELINE_SCHEMA)
    assert [r.status_id for r in mature_posts(df, DEFAULT).collect()] == ["10"]


@pytest.mark.parametrize("n,params,ok", [
    (9, DEFAULT, False), (10, DEFAULT, True),
    (22, Params(min_pending=23, cooldown_hours=0), False), (23, Params(min_pending=23, cooldown_hours=0), True),
])
def test_volume_gate(spark, n, params, ok):
    assert (eligible_users(spark, pending_rows("alice", n), params) == {"alice"}) is ok


def test_volume_counts_distinct_rows_only(spark):
    rows = pending_rows("alice", 9)
    assert eligible_users(spark, rows + [rows[0]]) == set()


@pytest.mark.parametrize("hours,ok", [(None, True), (23, True), (23 - 1 / 3600, False)])
def test_cooldown_gate(spark, hours, ok):
    rows = pending_rows("alice", 10)
    if hours is not None:
        rows.append(log_row(status_id="9", considered=1, posted=1, text_post="x", timestamp_post=ago(hours=hours)))
    assert (eligible_users(spark, rows) == {"alice"}) is ok


def test_reach_gate_boundaries(spark):
    # engagement 1 on 10,000 followers is exactly the 0.0001 threshold
    rows = pending_rows("alice", 10, fav=1)
    assert eligible_users(spark, rows, followers={"alice": 10000}) == {"alice"}
    assert eligible_users(spark, rows, followers={"alice": 10001}) == set()
    zero = pending_rows("bob", 10, fav=0, rt=0)
    assert eligible_users(spark, zero, followers={"bob": 0}) == set()
    some = pending_rows("bob", 10, fav=2)
    assert eligible_users(spark, some, followers={"bob": 0}) == {"bob"}
    assert eligible_users(spark, pending_rows("carol", 10), followers={"other": 10}) == set()


def test_winner_prefers_newest_among_infinite_ties(spark):
    rows = [log_row(status_id="5", created_at=ago(hours=50), fav=0, reply=3),
            log_row(status_id="6", created_at=ago(hours=40), fav=0, reply=1),
            log_row(status_id="99", created_at=ago(hours=40), fav=10, reply=1)]
    w = ops.pick_winner(log_df(spark, rows)).collect()
    assert [r.status_id for r in w] == ["6"]


def test_winner_ties_order_ids_numerically(spark):
    rows = [log_row(status_id="99", created_at=ago(hours=40)), log_row(status_id="100", created_at=ago(hours=40))]
    assert ops.pick_winner(log_df(spark, rows)).first().status_id == "100"


def history(ratios_and_times):
    return [log_row(status_id=str(10 + i), created_at=ago(hours=500 - i), ratio=r, considered=1, posted=1,
                    text_post="Congratulations", timestamp_post=ago(hours=400 - i * 10))
            for i, r in enumerate(ratios_and_times)]


@pytest.mark.parametrize("r,hist,kind", [
    (0.5, [], "first"),
    (0.1, [0.4, 0.9], "encourage"),
    (0.25, [0.3, 0.9], "low"),
    (0.3, [0.3, 0.9], "lower"),
    (0.95, [0.3, 0.9], "high"),
    (0.9, [0.3, 0.9], "higher"),
    (0.5, [0.3, 0.9, 0.6], "lower"),
    (0.6, [0.3, 0.9, 0.6], "higher"),
])
def test_message_kinds(spark, r, hist, kind):
    rows = history(hist) + [log_row(status_id="500", created_at=ago(hours=30), ratio=r)]
    log = log_df(spark, rows)
    kinds = ops.message_kind(log, ops.pick_winner(ops.pending_posts(log)), DEFAULT)
    assert kinds.first().kind == kind


def test_as_written_reads_record_low_from_highest(spark):
    rows = history([0.3, 0.9]) + [log_row(status_id="500", created_at=ago(hours=30), ratio=0.5)]
    log = log_df(spark, rows)
    winners = ops.pick_winner(ops.pending_posts(log))
    true_kind = ops.message_kind(log, winners, DEFAULT).first()
    as_written = ops.message_kind(log, winners, DEFAULT, as_written=True).first()
    assert true_kind.kind == "lower"
    assert as_written.kind == "low" and as_written.record_ratio == 0.9
    assert as_written.record_time == history([0.3, 0.9])[0]["timestamp_post"].replace(tzinfo=None)


def test_message_text_and_length_limit(spark):
    def first_message(user):
        rows = [log_row(user=user, status_id="500", created_at=ago(hours=30), ratio=0.0625)]
        log = log_df(spark, rows)
        kinds = ops.message_kind(log, ops.pick_winner(log), DEFAULT)
        return ops.compose_message(kinds, DEFAULT).first()

    base = first_message("u")
    assert base.text_post == ("Congratulations @u on your ratio of 0.062! This is the first time I've scored you. "
                              "Be aware of your ratio with future tweets! ")
    pad = 280 - len(base.text_post)
    assert first_message("u" * (1 + pad)).too_long is False
    assert first_message("u" * (2 + pad)).too_long is True


def test_message_record_and_previous_text(spark):
    rows = history([0.3, 0.9]) + [log_row(status_id="500", created_at=ago(hours=30), ratio=float("inf"))]
    log = log_df(spark, rows)
    m = ops.compose_message(ops.message_kind(log, ops.pick_winner(ops.pending_posts(log)), DEFAULT), DEFAULT).first()
    t = history([0.3, 0.9])[1]["timestamp_post"].strftime("%I:%M %p, %m/%d/%Y")
    assert m.text_post == (f"Congratulations @alice on your ratio of Inf! This ratio breaks your previous "
                           f"all-time HIGH (0.90 at {t})! ")


@pytest.mark.parametrize("flags", list(itertools.product([False, True], repeat=4)))
def test_outbox_actions(spark, flags):
    reply, quote, retweet, favorite = flags
    params = Params(reply=reply, quote=quote, retweet=retweet, favorite=favorite)
    msgs = spark.createDataFrame([("alice", "7", "hello ", False), ("bob", "8", "x" * 300, True)],
                                 "user string, status_id string, text_post string, too_long boolean")
    out = sorted(ops.action_outbox(msgs, params).collect(), key=lambda r: r.seq)
    want = [a for a, on in (("favorite", favorite), ("retweet", retweet), ("quote", quote),
                            ("reply", reply and not quote)) if on]
    assert [r.action for r in out] == want
    assert [r.seq for r in out] == list(range(1, len(want) + 1))
    for r in out:
        assert r.user == "alice"
        if r.action == "reply":
            assert r.text_post == "hello "
        elif r.action == "quote":
            assert r.text_post == "hello  https://twitter.com/alice/status/7"
        else:
            assert r.text_post is None


def test_merge_null_keeps_empty_overwrites(spark):
    log = log_df(spark, [log_row(status_id="1", text_post="old"), log_row(status_id="2", text_post="keep")])
    updates = spark.createDataFrame([("1", 1, ""), ("2", None, None)], "status_id string, considered int, text_post string")
    out = {r.status_id: r for r in ops.merge_decisions(log, updates).collect()}
    assert out["1"].considered == 1 and out["1"].text_post == ""
    assert out["2"].considered == 0 and out["2"].text_post == "keep"
    assert ops.merge_decisions(log, updates, how="inner").count() == 2
    with pytest.raises(CheckFailed):
        enforce_unique_key(updates.unionByName(updates), ["status_id"])


def test_invariants_one_violation_each(spark):
    rows = [
        log_row(status_id="1", considered=None),
        log_row(status_id="2", posted=2),
        log_row(status_id="3", status_id_post="77"),
        log_row(status_id="4", considered=0, posted=1, text_post="x"),
        log_row(status_id="5", considered=1, posted=0, timestamp_post=None),
        log_row(status_id="6", considered=1, posted=1, text_post="", timestamp_post=NOW),
        log_row(status_id="7", considered=0, posted=0, text_post="x"),
        log_row(status_id="8", considered=1, posted=1, text_post=None, timestamp_post=NOW),
    ]
    got = {r.rule: r.n for r in log_invariants(log_df(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1}


def test_decision_conserves_rows_and_announces_once(spark):
    rows = pending_rows("alice", 12) + pending_rows("bob", 11, start_id=2000)
    rows.append(rows[0])
    log = log_df(spark, rows)
    users = ["alice", "bob"]
    d = decide(log, accounts_df(spark, users), info_df(spark, {u: 1000 for u in users}), receipts_df(spark), DEFAULT)
    out = d.log.collect()
    assert len(out) == 23
    announced = [r for r in out if r.posted == 1]
    assert sorted(r.user for r in announced) == users
    assert all(r.considered == 1 and r.timestamp_post == NOW.replace(tzinfo=None) for r in out)
    assert all(r.text_post.startswith("Congratulations @") for r in announced)
    assert all(v.n == 0 for v in log_invariants(d.log).collect() if v.rule != 3)


def test_failed_delivery_and_dry_run_leave_rows_unchanged(spark):
    rows = pending_rows("alice", 12)
    log = log_df(spark, rows)
    acc, info = accounts_df(spark, ["alice"]), info_df(spark, {"alice": 1000})
    winner = ops.pick_winner(log).first().status_id
    failed = decide(log, acc, info, receipts_df(spark, [(winner, "-42")]), DEFAULT).log
    assert failed.filter(F.col("considered") == 1).count() == 0
    dry = decide(log, acc, info, None, Params(post=False)).log
    assert dry.filter(F.col("considered") == 1).count() == 0
    again = decide(decide(log, acc, info, None, DEFAULT).log, acc, info, None, DEFAULT).log
    assert again.filter(F.col("posted") == 1).count() == 1


def test_a_winner_without_an_id_is_left_out_like_any_other(spark):
    rows = [log_row(status_id=None, reply=9), log_row(status_id="5", reply=2), log_row(user=None, status_id="6", reply=2)]
    assert {r.status_id for r in ops.non_winners(log_df(spark, rows)).collect()} >= {"5"}
    assert all(r.status_id is not None for r in ops.non_winners(log_df(spark, rows)).collect())
