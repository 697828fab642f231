"""Log repair, deduplication, set differences and dimension rebuilds."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.config import MOOD_BY_TONE
from replyscope.functions import id_num, utc_wall_clock
from replyscope.operators.decisions import merge_decisions
from replyscope.operators.ranking import best_row
from replyscope.schemas import LOG_COLS


def announcements(own_posts: DataFrame, prefixes: Sequence[str] = ("Congratulations",)) -> DataFrame:
    """The announcing account's published announcements, one per quoted post
    (latest first, then largest id)."""
    starts = F.lit(False)
    for p in prefixes:
        starts = starts | F.col("text").startswith(p)
    ann = own_posts.filter((F.col("activity") == "status") & starts & F.col("quoted_status_id").isNotNull())
    best = best_row(ann, ["quoted_status_id"], [("created_at", "desc"), (id_num("status_id"), "desc")],
                    ["status_id", "text", "created_at"])
    return best.select(
        F.col("quoted_status_id").alias("status_id"),
        F.lit(1).alias("considered"), F.lit(1).alias("posted"),
        F.col("status_id").alias("status_id_post"), F.col("text").alias("text_post"),
        F.col("created_at").alias("timestamp_post"),
    )


def reconcile_log(log: DataFrame, own_posts: DataFrame,
                  prefixes: Sequence[str] = ("Congratulations",)) -> tuple[DataFrame, DataFrame]:
    """Restore decision state from published announcements.

    Every log row of an announced post becomes announced with the
    announcement's id, text and time; all other rows are unchanged.  Returns
    the repaired log and the announcements that match no log row.
    """
    updates = announcements(own_posts, prefixes)
    repaired = merge_decisions(log, updates, how="left")
    unmatched = updates.join(log.select("status_id"), "status_id", "left_anti")
    return repaired, unmatched


def dedupe_max_replies(log: DataFrame) -> DataFrame:
    """Per post, the observations with the most replies, ties and repeats kept."""
    most = log.groupBy("status_id").agg(F.max("reply_count").alias("reply_count"))
    return log.join(most, ["status_id", "reply_count"], "inner").select(*log.columns)


TIME_UNITS = ("year", "month", "day", "hour", "minute", "second")


def dedupe_by_time_bucket(log: DataFrame, unit: str = "hour", column: str = "timestamp_scrape",
                          exclude: str | None = None) -> DataFrame:
    """Collapse rows that agree on every other column and on ``column``
    truncated to ``unit`` (UTC), keeping the earliest; each kept row once.

    Columns matching the regex ``exclude`` are left out of the comparison
    and taken from the kept row.
    """
    if unit not in TIME_UNITS:
        raise ValueError(f"unit must be one of {TIME_UNITS}")
    rx = re.compile(exclude) if exclude else None
    others = [c for c in log.columns if c != column and not (rx and rx.search(c))]
    carried = [c for c in log.columns if c != column and c not in others]
    keyed = log.withColumn("_bucket", F.date_trunc(unit, utc_wall_clock(F.col(column))))
    kept = best_row(keyed, [*others, "_bucket"], [(column, "asc")], [column, *carried])
    return kept.select(*log.columns)


def append_log(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing on one side is null there."""
    return log.unionByName(new_rows, allowMissingColumns=True).select(
        *[c for c in LOG_COLS if c in log.columns or c in new_rows.columns])


def account_set_diff(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Accounts in the log with no new rows, and accounts new in this batch."""
    old = log.select("user").distinct()
    new = batch.select("user").distinct()
    return old.join(new, "user", "left_anti").withColumn("label", F.lit("no_new_posts")).unionByName(
        new.join(old, "user", "left_anti").withColumn("label", F.lit("new_account")))


def refresh_user_info(accounts: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profile facts of listed accounts from their latest lookup, and how many accounts were lost."""
    listed = accounts.select(F.col("user").alias("screen_name")).distinct()
    lookups = profiles.join(listed, "screen_name", "left_semi")
    latest = best_row(lookups, ["screen_name"],
                      [("fetched_at", "desc"), ("followers_count", "desc"), ("statuses_count", "desc")],
                      ["followers_count", "statuses_count", "name", "description"])
    info = latest.select(F.col("screen_name").alias("user"), "followers_count", "statuses_count", "name",
                         "description", F.lit("").alias("list"))
    lost = accounts.select(F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        info.select(F.lit(0).alias("a"), F.lit(1).alias("b"))).agg(
        (F.count_if(F.col("a") == 1) - F.count_if(F.col("b") == 1)).alias("n_lost"))
    return info, lost


def _mood_of(tone: F.Column) -> F.Column:
    mapping = F.create_map(*[F.lit(x) for kv in MOOD_BY_TONE.items() for x in kv])
    return F.element_at(mapping, tone)


def rebuild_tone_table(accounts: DataFrame) -> DataFrame:
    """Distinct tone labels used by accounts, with their mood (null when unmapped)."""
    tones = accounts.select(F.explode(F.array("user_tone", "audience_tone")).alias("tone")).filter(
        F.col("tone").isNotNull()).distinct()
    return tones.select("tone", F.when(F.col("tone").isNotNull(), _mood_of(F.col("tone"))).alias("mood"))


def account_moods(accounts: DataFrame, tones: DataFrame) -> DataFrame:
    """Each account with the mood of its own tone and of its audience's tone.

    The tone table has a fixed handful of rows, so it is broadcast.
    """
    t = F.broadcast(tones.select("tone", "mood").dropDuplicates(["tone"]))
    own = t.select(F.col("tone").alias("user_tone"), F.col("mood").alias("user_mood"))
    aud = t.select(F.col("tone").alias("audience_tone"), F.col("mood").alias("audience_mood"))
    return accounts.join(own, "user_tone", "left").join(aud, "audience_tone", "left").select(
        *accounts.columns, "user_mood", "audience_mood")


def reply_counts_from_threads(timeline: DataFrame) -> DataFrame:
    """Per post in the timeline, how many distinct posts reply to it (0 when none)."""
    posts = timeline.select("status_id").distinct()
    replies = timeline.filter(F.col("reply_to_status_id").isNotNull()).select(
        F.col("reply_to_status_id").alias("target"), "status_id").distinct()
    counts = replies.groupBy("target").agg(F.count(F.lit(1)).alias("reply_count")).withColumnRenamed(
        "target", "status_id")
    return posts.join(counts, "status_id", "left").select(
        "status_id", F.coalesce(F.col("reply_count"), F.lit(0).cast("long")).alias("reply_count"))


def retraction_outbox(own_posts: DataFrame) -> DataFrame:
    """The announcing account's own retweets, as delete actions."""
    rts = own_posts.filter((F.col("activity") == "status") & (F.col("is_retweet") == F.lit(True)))
    return rts.groupBy("status_id").agg(F.max("screen_name").alias("user")).select(
        "user", "status_id", F.lit(1).alias("seq"), F.lit("delete").alias("action"),
        F.lit(None).cast("string").alias("text_post"))
