"""Small hand-built tables for operator tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from replyscope.schemas import ACCOUNT_INFO_SCHEMA, ACCOUNTS_SCHEMA, LOG_COLS, LOG_SCHEMA, RECEIPTS_SCHEMA

UTC = timezone.utc
NOW = datetime(2024, 6, 1, tzinfo=UTC)


def ago(hours: float = 0, seconds: float = 0) -> datetime:
    return NOW - timedelta(hours=hours, seconds=seconds)


def log_row(user="alice", status_id="1000", created_at=None, fav=10, rt=0, reply=1, ratio=None,
            considered=0, posted=0, text_post="", timestamp_post=None, status_id_post="",
            timestamp_scrape=None, text="a post", user_id="1"):
    created_at = created_at or ago(hours=48)
    if ratio is None:
        den = fav + rt
        ratio = reply / den if den else (float("inf") if reply > 0 else 0.0)
    return {
        "user_id": user_id, "user": user, "created_at": created_at, "status_id": status_id,
        "favorite_count": fav, "retweet_count": rt, "text": text, "reply_count": reply, "ratio": ratio,
        "timestamp_scrape": timestamp_scrape or created_at + timedelta(hours=20),
        "considered": considered, "posted": posted, "status_id_post": status_id_post,
        "text_post": text_post, "timestamp_post": timestamp_post,
    }


def log_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in LOG_COLS) for r in rows], LOG_SCHEMA)


def accounts_df(spark, users, topost=1, toscrape=1):
    return spark.createDataFrame(
        [(u, None, "sports", None, "fun", "debate", toscrape, topost) for u in users], ACCOUNTS_SCHEMA)


def info_df(spark, followers: dict):
    return spark.createDataFrame(
        [(u, f, 100, u.upper(), "", "") for u, f in followers.items()], ACCOUNT_INFO_SCHEMA)


def receipts_df(spark, rows=()):
    return spark.createDataFrame([(s, p, NOW) for s, p in rows], RECEIPTS_SCHEMA)


def pending_rows(user, n, start_id=1000, **kw):
    return [log_row(user=user, status_id=str(start_id + i), created_at=ago(hours=100 + i), reply=1 + i, **kw)
            for i in range(n)]
