"""Fetch windows over the landed timeline.

Each account's newest posts, its posts after its cursor, its older posts
before its backfill cursor, its mentions, and the announcing account's own
activity are read from the landed timeline: each fetch is a join of the
landed posts with per-account cursors, for all accounts at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.functions import status_num, id_num
from replyscope.operators.joins import drop_partnerless, heavy_keys, split_join
from replyscope.operators.ranking import best_row, top_k
from replyscope.operators.timeline import consolidate_posts
from replyscope.schemas import TIMELINE_COLS

NEWEST_ID = [(status_num, "desc")]


def account_posts(raw: DataFrame) -> DataFrame:
    """Distinct (account, post) pairs of the landed timeline, retweets and replies included."""
    return raw.filter(F.col("screen_name").isNotNull()).select(
        F.col("screen_name").alias("user"), "status_id"
    ).distinct()


def _fetched(selected: DataFrame, raw: DataFrame, zero_counts: bool = False) -> DataFrame:
    """Consolidated original posts for the selected (user, status_id) pairs."""
    posts = consolidate_posts(raw, zero_counts=zero_counts).drop("user")
    joined = selected.join(posts, "status_id", "inner")
    original = joined.filter((F.col("is_retweet") == F.lit(False)) & F.col("reply_to_status_id").isNull())
    return original.select(*TIMELINE_COLS)


def forward_cursor(log: DataFrame) -> DataFrame:
    """Per account, the status id of its newest scored post (ties: largest id)."""
    scored = log.filter(F.col("ratio").isNotNull())
    best = best_row(scored, ["user"], [("created_at", "desc"), (id_num("status_id"), "desc")], ["status_id"])
    return best.select("user", id_num("status_id").alias("cursor"))


def backfill_cursor(log: DataFrame) -> DataFrame:
    """Per account, the status id of its oldest scored post (ties: smallest id)."""
    scored = log.filter(F.col("ratio").isNotNull())
    best = best_row(scored, ["user"], [("created_at", "asc"), (id_num("status_id"), "asc")], ["status_id"])
    return best.select("user", id_num("status_id").alias("cursor"))


def timeline_initial(raw: DataFrame, n: int = 100) -> DataFrame:
    """First fetch: each account's ``n`` newest posts, then only the originals."""
    newest = top_k(account_posts(raw), ["user"], NEWEST_ID, n)
    return _fetched(newest, raw)


def timeline_since(raw: DataFrame, log: DataFrame, n: int = 100) -> DataFrame:
    """Forward fetch: posts above each account's forward cursor, uncapped;
    accounts without a cursor get the first fetch."""
    pairs = account_posts(raw).join(forward_cursor(log), "user", "left")
    after = pairs.filter(F.col("cursor").isNotNull() & (id_num("status_id") > F.col("cursor")))
    first = top_k(pairs.filter(F.col("cursor").isNull()), ["user"], NEWEST_ID, n)
    selected = after.select("user", "status_id").unionByName(first.select("user", "status_id"))
    return _fetched(selected, raw)


def timeline_until(raw: DataFrame, log: DataFrame, n: int = 100) -> DataFrame:
    """Backfill fetch: each account's ``n`` newest posts at or below its backfill cursor."""
    pairs = account_posts(raw).join(backfill_cursor(log), "user", "inner")
    upto = pairs.filter(id_num("status_id") <= F.col("cursor"))
    newest = top_k(upto, ["user"], NEWEST_ID, n).select("user", "status_id")
    return _fetched(newest, raw)


WORD_SPLIT = r"[^\p{L}\p{N}_]+"


def mention_search(raw: DataFrame, accounts: DataFrame, log: DataFrame, cap: int = 18000) -> DataFrame:
    """Per tracked account, non-retweet posts after its cursor that name it as a
    whole word (with or without '@', any case) or reply to one of its posts;
    the ``cap`` newest per account.

    Words are exploded and equi-joined to the handles, so matching scales
    with the data instead of testing every handle against every text. Words
    that are no handle are dropped before the shuffle. Accounts that very many
    posts name, and posts that very many reply to, are split over tasks.
    """
    handles = accounts.filter(F.col("toscrape") == 1).select("user").distinct()
    rows = raw.filter(F.col("is_retweet") == F.lit(False))
    posts = consolidate_posts(rows).select(
        "status_id", F.col("user").alias("author"), "created_at", "text", "reply_to_status_id"
    )
    names = handles.select("user", F.lower(F.col("user")).alias("word")).filter(F.col("word") != "")
    words = posts.select(
        "status_id", F.explode(F.array_distinct(F.split(F.lower(F.col("text")), WORD_SPLIT))).alias("word")
    )
    by_name = split_join(drop_partnerless(words, names, "word"), names, "word").select("user", "status_id")
    own = account_posts(raw).join(handles, "user", "left_semi").select("user", F.col("status_id").alias("reply_to_status_id"))
    replies = posts.filter(F.col("reply_to_status_id").isNotNull()).select("status_id", "reply_to_status_id")
    by_reply = split_join(replies, own, "reply_to_status_id", heavy=heavy_keys(rows, "reply_to_status_id")).select("user", "status_id")
    matches = by_name.unionByName(by_reply).distinct()
    bounded = split_join(matches, forward_cursor(log), "user", "left").filter(
        F.col("cursor").isNull() | (id_num("status_id") > F.col("cursor"))
    )
    kept = top_k(bounded, ["user"], NEWEST_ID, cap)
    return kept.join(posts, "status_id", "inner").select("user", "status_id", "author", "created_at", "text")


def own_activity(own_posts: DataFrame, n_status: int = 3200, n_favorite: int = 3000) -> DataFrame:
    """The announcing account's newest posts plus its newest favorites, unfiltered.

    Only two groups exist, so each is a global top-k (per-partition top-k
    merged in one small task) rather than a window over one hot group.
    """
    rows = own_posts.distinct()
    parts = []
    for activity, n in (("status", n_status), ("favorite", n_favorite)):
        one = rows.filter(F.col("activity") == activity)
        parts.append(one.orderBy(id_num("status_id").desc(), *[F.col(c).desc() for c in one.columns]).limit(n))
    return parts[0].unionByName(parts[1])
