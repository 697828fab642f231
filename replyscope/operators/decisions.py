"""Choosing and describing each account's announcement.

All per-account work is an aggregate keyed by ``user`` (partial on the
mappers, so a very active account does not end up whole in one task) or a
join of the log with a one-row-per-account table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replyscope.config import MAX_MESSAGE_CHARS, NOT_POSTED, Params
from replyscope.functions import status_num, decimal_text, guarded_ratio, id_num, post_url, utc_text
from replyscope.operators.ranking import best_row
from replyscope.operators.snapshots import last_post
from replyscope.schemas import LOG_COLS

WINNER_ORDER = [
    ("ratio", "desc"),
    ("created_at", "desc"),
    (status_num, "desc"),
    ("timestamp_scrape", "desc"),
    ("reply_count", "desc"),
]


def is_pending() -> Column:
    return (F.col("considered") == 0) & (F.col("posted") == 0)


def pending_posts(log: DataFrame, users: Sequence[str] | None = None) -> DataFrame:
    """Rows still waiting for a decision (a null flag does not match)."""
    out = log.filter(F.coalesce(is_pending(), F.lit(False)))
    if users is not None:
        out = out.filter(F.col("user").isin(list(users)))
    return out


def accounts_to_scrape(accounts: DataFrame) -> DataFrame:
    """Handles switched on for ingest, exactly as stored."""
    return accounts.filter(F.col("toscrape") == 1).select("user").distinct()


def accounts_to_post(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Handles switched on for announcements that have at least one log row."""
    on = accounts.filter(F.col("topost") == 1).select("user").distinct()
    return on.join(log.select("user"), "user", "left_semi")


def reach_fraction(num: Column, followers: Column) -> Column:
    """Engagement per follower: Infinity for x/0 with x > 0, null for 0/0 or no followers."""
    return guarded_ratio(num, followers)


def passes_reach(den: Column, followers: Column, threshold: float) -> Column:
    """True when engagement per follower reaches the threshold; null fractions fail."""
    return F.coalesce(reach_fraction(den, followers) >= F.lit(threshold), F.lit(False))


def attach_reach(log: DataFrame, account_info: DataFrame, how: str = "left") -> DataFrame:
    """Engagement and replies, raw and per follower (left join for analysis, inner when deciding)."""
    info = account_info.select("user", "followers_count")
    joined = log.join(info, "user", how)
    den = F.col("favorite_count") + F.col("retweet_count")
    return joined.select(
        "status_id", "user", "followers_count",
        den.alias("ratio_den"),
        F.col("reply_count").alias("ratio_num"),
        reach_fraction(den, F.col("followers_count")).alias("ratio_den_frac"),
        reach_fraction(F.col("reply_count"), F.col("followers_count")).alias("ratio_num_frac"),
    )


def reach_flags(log: DataFrame, account_info: DataFrame, threshold: float = 0.0001) -> DataFrame:
    """Flag each observation whose engagement or replies per follower reach the threshold."""
    reach = attach_reach(log, account_info, "left")
    t = F.lit(threshold)
    return reach.select(
        "status_id", "user", "ratio_den_frac", "ratio_num_frac",
        (F.col("ratio_den_frac") >= t).cast("int").alias("ratio_den_exc"),
        (F.col("ratio_num_frac") >= t).cast("int").alias("ratio_num_exc"),
    )


def gated_accounts(log: DataFrame, accounts: DataFrame, account_info: DataFrame, params: Params) -> tuple[DataFrame, DataFrame]:
    """Pending rows and the announceable accounts that pass the gates.

    ``log`` must already be distinct.  An account passes with at least
    ``min_pending`` pending rows (counted before the reach gate, and before
    any join) and no announcement within the cooldown.  Returns
    ``(pending, gate)`` where ``gate`` has one row per passing account with
    its follower count (accounts without profile facts drop out here).
    """
    topost = accounts.filter(F.col("topost") == 1).select("user").distinct()
    pending = pending_posts(log)
    volume = pending.groupBy("user").agg(F.count(F.lit(1)).alias("n_pending")).filter(
        F.col("n_pending") >= params.min_pending
    ).join(topost, "user", "left_semi")
    recent = log.filter(
        (F.col("posted") == 1) & (F.col("timestamp_post") > F.lit(params.cooldown_cutoff))
    ).select("user").distinct()
    gate = volume.join(recent, "user", "left_anti").join(
        account_info.select("user", "followers_count"), "user", "inner"
    )
    return pending, gate.select("user", "followers_count")


def eligible_rows(pending: DataFrame, gate: DataFrame, params: Params) -> DataFrame:
    """Pending rows of passing accounts whose reach passes; keeps ``followers_count``."""
    den = F.col("favorite_count") + F.col("retweet_count")
    return pending.join(gate, "user", "inner").filter(
        passes_reach(den, F.col("followers_count"), params.reach_min_frac)
    )


def eligible_candidates(log: DataFrame, accounts: DataFrame, account_info: DataFrame, params: Params) -> DataFrame:
    """Pending rows of accounts passing the volume, cooldown and reach gates; one per distinct row."""
    pending, gate = gated_accounts(log.dropDuplicates(), accounts, account_info, params)
    return eligible_rows(pending, gate, params).select(*LOG_COLS)


def pick_winner(candidates: DataFrame, lowest: bool = False) -> DataFrame:
    """Each account's highest-ratio candidate, or its lowest; Infinity is highest and the newest wins ties."""
    scored = candidates.filter(F.col("ratio").isNotNull())
    order = [("ratio", "asc"), *WINNER_ORDER[1:]] if lowest else WINNER_ORDER
    return best_row(scored, ["user"], order, [c for c in LOG_COLS if c != "user"]).select(*LOG_COLS)


def _same_row(left_prefix: str, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{left_prefix}{c}"))
    return cond


def non_winners(log: DataFrame) -> DataFrame:
    """Pending rows other than each account's winner, matching on all columns
    (null equal to null); other observations of the winning post stay."""
    pending = pending_posts(log)
    winner = pick_winner(pending)
    w = winner.select("user", F.lit(True).alias("has_winner"), *[F.col(c).alias(f"w_{c}") for c in LOG_COLS if c != "user"])
    joined = pending.join(w, "user", "left")
    same = _same_row("w_", [c for c in LOG_COLS if c != "user"])
    return joined.filter(F.col("has_winner").isNull() | ~same).select(*LOG_COLS)


def past_announcements(log: DataFrame) -> DataFrame:
    """Each account's current best pending post paired with its earlier announced posts."""
    candidate = pick_winner(pending_posts(log)).select("user", F.col("status_id").alias("candidate_status_id"))
    announced = log.filter(F.col("posted") == 1).dropDuplicates()
    return announced.join(candidate, "user", "inner").filter(
        F.col("status_id") != F.col("candidate_status_id")
    ).select("candidate_status_id", "user", "status_id", "ratio", "created_at", "timestamp_post")


def _history_aggregates(history: DataFrame) -> DataFrame:
    """Per account: highest and lowest announced ratio with their times, and the latest announcement."""
    created = F.unix_micros(F.col("created_at"))
    posted_at = F.unix_micros(F.col("timestamp_post"))
    sid = id_num("status_id")
    return history.groupBy("user").agg(
        F.max(F.struct(F.col("ratio"), -created, -sid, -posted_at, F.col("timestamp_post").alias("t"))).alias("_hi"),
        F.max(F.struct((-F.col("ratio")).alias("r"), -created, -sid, -posted_at, F.col("timestamp_post").alias("t"))).alias("_lo"),
        F.max(F.struct(posted_at, sid, F.col("ratio").alias("r"), F.col("timestamp_post").alias("t"))).alias("_latest"),
        F.count(F.lit(1)).alias("n_history"),
    ).select(
        "user", "n_history",
        F.col("_hi.ratio").alias("hi_ratio"), F.col("_hi.t").alias("hi_time"),
        (-F.col("_lo.r")).alias("lo_ratio"), F.col("_lo.t").alias("lo_time"),
        F.col("_latest.r").alias("latest_ratio"), F.col("_latest.t").alias("latest_time"),
    )


def history_extremes(log: DataFrame) -> DataFrame:
    """Per account with announcements: highest, lowest and previous announced ratio with times."""
    history = log.filter((F.col("posted") == 1) & F.col("ratio").isNotNull())
    ext = _history_aggregates(history)
    prev = last_post(log).select("user", F.col("ratio").alias("prev_ratio"), F.col("timestamp_post").alias("prev_time"))
    return ext.join(prev, "user", "left").select(
        "user", "hi_ratio", "hi_time", "lo_ratio", "lo_time", "prev_ratio", "prev_time"
    )


def message_kind(log: DataFrame, winners: DataFrame, params: Params, as_written: bool = False) -> DataFrame:
    """Classify each winner against the account's announcement history.

    History is the account's announced rows with a ratio, other than the
    winner.  ``prev`` is the account's last-post row, or the latest
    announcement when that row is the winner.  Kinds, first match wins:
    first, encourage, low, high, lower, higher.  ``as_written`` reads the
    record low from the highest announced row, the variant kept for comparison.
    """
    w = winners.select("user", F.col("status_id").alias("w_sid"), "status_id", "ratio")
    # Joined by account and post, so that an account's history is spread over many tasks.
    history = log.filter((F.col("posted") == 1) & F.col("ratio").isNotNull() & F.col("status_id").isNotNull()).join(
        w.select("user", "status_id"), ["user", "status_id"], "left_anti")
    ext = _history_aggregates(history)
    lp = last_post(log).select("user", F.col("status_id").alias("lp_sid"), F.col("ratio").alias("lp_ratio"),
                               F.col("timestamp_post").alias("lp_time"))
    df = w.join(ext, "user", "left").join(lp, "user", "left")
    lp_is_winner = F.col("lp_sid") == F.col("w_sid")
    prev_ratio = F.when(F.col("lp_sid").isNull(), F.lit(None).cast("double")).when(
        lp_is_winner, F.col("latest_ratio")).otherwise(F.col("lp_ratio"))
    prev_time = F.when(F.col("lp_sid").isNull(), F.lit(None).cast("timestamp")).when(
        lp_is_winner, F.col("latest_time")).otherwise(F.col("lp_time"))
    lo = F.col("hi_ratio") if as_written else F.col("lo_ratio")
    r = F.col("ratio")
    kind = (
        F.when(F.col("w_sid").isNull() | F.col("n_history").isNull(), F.lit("first"))
        .when(r < params.ratio_good_ceiling, F.lit("encourage"))
        .when(r < lo, F.lit("low"))
        .when(r > F.col("hi_ratio"), F.lit("high"))
        .when(F.coalesce(r < prev_ratio, F.lit(False)), F.lit("lower"))
        .otherwise(F.lit("higher"))
    )
    df = df.withColumn("kind", kind).withColumn("prev_ratio", prev_ratio).withColumn("prev_time", prev_time)
    record_ratio = F.when(F.col("kind") == "low", lo).when(F.col("kind") == "high", F.col("hi_ratio"))
    record_time = F.when(F.col("kind") == "low", F.col("lo_time")).when(F.col("kind") == "high", F.col("hi_time"))
    return df.select(
        "user", "status_id", "ratio", "kind",
        record_ratio.alias("record_ratio"), record_time.alias("record_time"),
        "prev_ratio", "prev_time",
    )


MESSAGE_TIME = "hh:mm a, MM/dd/yyyy"


def compose_message(kinds: DataFrame, params: Params) -> DataFrame:
    """Render each winner's announcement and flag those over 280 characters.

    Numbers and times are formatted in one projection and the text is
    assembled from them in the next, so each formatting expression is
    generated once.
    """

    def when_text(c: str) -> Column:
        return F.coalesce(utc_text(F.col(c), MESSAGE_TIME, params.message_zone), F.lit("NA"))

    parts = kinds.select(
        "user", "status_id", "ratio", "kind",
        decimal_text("ratio", 3).alias("_r"),
        decimal_text("record_ratio", 2).alias("_rec"),
        decimal_text("prev_ratio", 3).alias("_prev"),
        when_text("record_time").alias("_rt"),
        when_text("prev_time").alias("_pt"),
    )
    head = F.concat(F.lit("Congratulations @"), F.col("user"), F.lit(" on your ratio of "), F.col("_r"), F.lit("!"))
    kind = F.col("kind")
    word = F.upper(kind)
    text = (
        F.when(kind == "first", F.concat(
            head, F.lit(" This is the first time I've scored you. Be aware of your ratio with future tweets! ")))
        .when(kind == "encourage", F.concat(
            F.lit("You've been doing a good job with keeping your ratio low since the last time I tweeted "
                  "about you (at "), F.col("_pt"), F.lit("). Keep it up! ")))
        .when(kind.isin("low", "high"), F.concat(
            head, F.lit(" This ratio breaks your previous all-time "), word, F.lit(" ("),
            F.col("_rec"), F.lit(" at "), F.col("_rt"), F.lit(")! ")))
        .otherwise(F.concat(
            head, F.lit(" This ratio is "), word, F.lit(" than the one ("), F.col("_prev"),
            F.lit(") I tweeted about last (at "), F.col("_pt"), F.lit(")! ")))
    )
    texts = parts.select("user", "status_id", "ratio", "kind", text.alias("text_post"))
    return texts.withColumn("too_long", F.char_length(F.col("text_post")) > MAX_MESSAGE_CHARS)


ACTION_ORDER = ("favorite", "retweet", "quote", "reply")


def enabled_actions(params: Params) -> list[str]:
    """Enabled delivery actions in delivery order; a quote replaces the reply."""
    on = {"favorite": params.favorite, "retweet": params.retweet, "quote": params.quote,
          "reply": params.reply and not params.quote}
    return [a for a in ACTION_ORDER if on[a]]


def action_outbox(messages: DataFrame, params: Params) -> DataFrame:
    """One row per winner and enabled action, numbered in delivery order."""
    actions = enabled_actions(params)
    if not actions:
        return messages.filter(F.lit(False)).select(
            "user", "status_id", F.lit(0).alias("seq"), F.lit("").alias("action"), F.lit("").alias("text_post"))
    ok = messages.filter(~F.col("too_long"))
    exploded = ok.select(
        "user", "status_id", "text_post",
        F.posexplode(F.array(*[F.lit(a) for a in actions])).alias("pos", "action"),
    )
    text = (
        F.when(F.col("action") == "reply", F.col("text_post"))
        .when(F.col("action") == "quote",
              F.concat(F.col("text_post"), F.lit(" "), post_url(F.col("user"), F.col("status_id"))))
    )
    return exploded.select(
        "user", "status_id", (F.col("pos") + 1).cast("int").alias("seq"), "action", text.alias("text_post"))


def merge_decisions(log: DataFrame, updates: DataFrame, how: str = "left", key: Sequence[str] = ("status_id",)) -> DataFrame:
    """Update the state columns from ``updates`` keyed by ``key``: a non-null
    update value wins (an empty string overwrites), null keeps the old value.

    ``how="left"`` keeps every log row; ``how="inner"`` only updated rows.
    ``updates`` must have one row per key.
    """
    state = [c for c in ("considered", "posted", "status_id_post", "text_post", "timestamp_post") if c in updates.columns]
    u = updates.select(*key, *[F.col(c).alias(f"_u_{c}") for c in state])
    joined = log.join(u, list(key), how)
    cols = [F.coalesce(F.col(f"_u_{c}"), F.col(c)).alias(c) if c in state else F.col(c) for c in log.columns]
    return joined.select(*cols)


def delivery_report(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per account: delivery attempts of its announcements, failed attempts,
    posts delivered at least once, and the latest attempt time.

    Receipts are matched to accounts through the logged post ids (one
    account per post id, the largest handle if a post id repeats under
    several handles); receipts of posts not in the log are left out.
    """
    owners = log.groupBy("status_id").agg(F.max("user").alias("user"))
    attempts = receipts.join(owners, "status_id", "inner")
    failed = F.col("status_id_post") == NOT_POSTED
    return attempts.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(failed).alias("n_failed"),
        F.count_distinct(F.when(~failed, F.col("status_id"))).alias("n_delivered_posts"),
        F.max("attempted_at").alias("last_attempt_at"),
    )


# Upper bounds in hours of the pending-age buckets, with their labels.
AGE_BUCKETS = ((24, "under_1d"), (24 * 7, "1d_to_7d"), (24 * 30, "7d_to_30d"))


def pending_backlog_age(log: DataFrame, params: Params) -> DataFrame:
    """Per account: distinct pending rows by age of the post at run time.

    Buckets are under one day, one to seven days, seven to thirty days and
    older; the oldest pending post's creation time is given too.
    """
    pending = pending_posts(log).dropDuplicates()
    age_h = (F.unix_micros(F.lit(params.now)) - F.unix_micros(F.col("created_at"))) / F.lit(3.6e9)
    counts = [F.count_if(age_h < F.lit(float(AGE_BUCKETS[0][0]))).alias(f"n_{AGE_BUCKETS[0][1]}")]
    for (lo, _), (hi, label) in zip(AGE_BUCKETS, AGE_BUCKETS[1:]):
        counts.append(F.count_if((age_h >= F.lit(float(lo))) & (age_h < F.lit(float(hi)))).alias(f"n_{label}"))
    counts.append(F.count_if(age_h >= F.lit(float(AGE_BUCKETS[-1][0]))).alias("n_over_30d"))
    return pending.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_pending"), *counts, F.min("created_at").alias("oldest_pending_at"))


def announcement_gaps(log: DataFrame) -> DataFrame:
    """Per announcing account: announced posts and the hours between successive announcements.

    Each announced post counts once, at its earliest announcement time.
    Gaps are taken within each day first, then between an account's days,
    so no task sorts all announcements of an account.
    """

    def hours(later: Column, earlier: Column) -> Column:
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)

    announced = log.filter((F.col("posted") == 1) & F.col("timestamp_post").isNotNull()).groupBy(
        "user", "status_id").agg(F.min("timestamp_post").alias("at")).withColumn("day", F.date_trunc("day", "at"))
    within = hours(F.col("at"), F.lag("at").over(Window.partitionBy("user", "day").orderBy("at")))
    days = announced.withColumn("gap", within).groupBy("user", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.min("gap").alias("least"), F.max("gap").alias("most"))
    between = hours(F.col("first"), F.lag("last").over(Window.partitionBy("user").orderBy("day")))
    accounts = days.withColumn("gap", between).groupBy("user").agg(
        F.sum("n").alias("n_announcements"), F.min("first").alias("first_at"), F.max("last").alias("last_at"),
        F.min(F.least("least", "gap")).alias("min_gap_hours"), F.max(F.greatest("most", "gap")).alias("max_gap_hours"))
    mean = F.when(F.col("n_announcements") > 1, hours(F.col("last_at"), F.col("first_at")) / (F.col("n_announcements") - 1))
    return accounts.select(
        "user", "n_announcements", "first_at", "last_at", mean.alias("mean_gap_hours"), "min_gap_hours", "max_gap_hours")
