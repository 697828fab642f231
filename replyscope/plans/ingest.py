"""Ingest: score tracked accounts' new mature original posts and append them to the log.

One plan for all accounts: tracked handles are a semi join, the log is an
anti join on ``status_id``, repeated fetches and pages collapse in
partial aggregates keyed by ``status_id``, and the scored posts join their
reply counts on that same key, so the post side is not shuffled again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.config import Params
from replyscope.operators.quality import require_columns
from replyscope.operators.ranking import top_k
from replyscope.operators.scoring import init_log_state, stored_ratio, to_log_schema
from replyscope.operators.snapshots import first_scrape, last_scrape
from replyscope.operators.timeline import consolidate_posts, is_original, mature_posts, tracked
from replyscope.schemas import LOG_SCHEMA, RAW_TIMELINE_SCHEMA, TIMELINE_COLS
from replyscope.sources.fetch import account_posts, backfill_cursor
from replyscope.sources.log_store import LogVersion, write_part
from replyscope.sources.pages import latest_reply_counts
from replyscope.functions import id_num


def validate_timeline(raw: DataFrame) -> None:
    """The raw timeline has its required columns with their declared types."""
    require_columns(raw, [f.name for f in RAW_TIMELINE_SCHEMA.fields if f.name != "fetched_at"], "timeline")
    wrong = [f.name for f in RAW_TIMELINE_SCHEMA.fields
             if f.name in raw.columns and raw.schema[f.name].dataType != f.dataType]
    if wrong:
        raise TypeError(f"timeline columns with unexpected types: {', '.join(wrong)}")


def readable_counts(pages: DataFrame) -> DataFrame:
    """Per post, the reply count of its latest page when that page can be read."""
    return latest_reply_counts(pages).filter(~F.col("failed")).select("status_id", "reply_count")


def _score(posts: DataFrame, counts: DataFrame, params: Params) -> DataFrame:
    """Join consolidated posts to their latest readable reply count and give them pending state."""
    scored = posts.join(counts, "status_id", "inner").withColumn("ratio", stored_ratio())
    return to_log_schema(init_log_state(scored.select(*TIMELINE_COLS, "reply_count", "ratio"), params))


def forward_candidates(raw: DataFrame, log: DataFrame, accounts: DataFrame, params: Params) -> DataFrame:
    """Tracked accounts' mature original posts not yet in the log, one row per post."""
    rows = mature_posts(tracked(raw, accounts).filter(is_original()), params)
    posts = consolidate_posts(rows, zero_counts=True)
    return posts.join(log.select("status_id"), "status_id", "left_anti")


def backfill_candidates(raw: DataFrame, log: DataFrame, accounts: DataFrame, params: Params) -> DataFrame:
    """For tracked accounts already in the log, up to ``backfill_fetch`` posts at or below the
    oldest logged post; of those, the mature originals not yet logged, one row per post."""
    tracked_users = accounts.filter(F.col("toscrape") == 1).select("user").distinct()
    cursors = backfill_cursor(log).join(tracked_users, "user", "left_semi")
    pairs = account_posts(raw).join(cursors, "user", "inner").filter(id_num("status_id") <= F.col("cursor"))
    window = top_k(pairs, ["user"], [(id_num("status_id"), "desc")], params.backfill_fetch)
    window = window.groupBy("status_id").agg(F.max("user").alias("user"))
    rows = mature_posts(raw.join(window, "status_id", "left_semi").filter(is_original()), params)
    posts = consolidate_posts(rows, zero_counts=True).drop("user").join(window, "status_id")
    return posts.join(log.select("status_id"), "status_id", "left_anti")


def candidate_counts(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Latest reply counts of the candidate posts (one row each).

    Pages are parsed where they are read, so their markup is never shuffled. This is an inner join
    because Spark would move a semi join below the parsing.
    """
    return latest_reply_counts(pages).join(candidates.select("status_id"), "status_id", "inner")


def new_posts(raw: DataFrame, pages: DataFrame, log: DataFrame, accounts: DataFrame, params: Params,
              counts: DataFrame | None = None) -> DataFrame:
    """Forward ingest: tracked accounts' mature original posts not yet in the log, scored.

    ``counts`` may carry precomputed readable reply counts (see ``readable_counts``).
    """
    unseen = forward_candidates(raw, log, accounts, params)
    if counts is None:
        counts = candidate_counts(unseen, pages).filter(~F.col("failed")).select("status_id", "reply_count")
    return _score(unseen, counts, params)


def backfill_posts(raw: DataFrame, pages: DataFrame, log: DataFrame, accounts: DataFrame, params: Params,
                   counts: DataFrame | None = None) -> DataFrame:
    """Backfill: older posts of logged accounts, scored (see ``backfill_candidates``)."""
    unseen = backfill_candidates(raw, log, accounts, params)
    if counts is None:
        counts = candidate_counts(unseen, pages).filter(~F.col("failed")).select("status_id", "reply_count")
    return _score(unseen, counts, params)


def failed_counts(raw: DataFrame, pages: DataFrame, params: Params, latest: DataFrame | None = None) -> DataFrame:
    """Per account: mature original posts, and how many got no readable reply count."""
    rows = mature_posts(raw.filter(F.col("screen_name").isNotNull() & is_original()), params)
    posts = rows.select(F.col("screen_name").alias("user"), "status_id").distinct()
    counts = (latest if latest is not None else latest_reply_counts(pages)).select("status_id", "failed")
    joined = posts.join(counts, "status_id", "left")
    failed = F.coalesce(F.col("failed"), F.lit(True))
    return joined.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(failed).alias("n_failed")
    ).select("user", "n_posts", "n_failed", (F.col("n_posts") - F.col("n_failed")).alias("n_scored"))


@dataclass
class IngestResult:
    log: LogVersion
    new_rows: DataFrame
    cursor_path: str
    report_path: str


def run_ingest(raw: DataFrame, pages: DataFrame, log: LogVersion, accounts: DataFrame, params: Params, out_dir: str,
               backfill: bool = False, previous_cursor: str | None = None) -> IngestResult:
    """Write this cycle's scored posts as a new part of the log, beside the cursor snapshot and
    the failed-count report (this cycle's candidates per account), all under ``out_dir``.

    Earlier parts are never copied, and a forward cycle reads only those that may hold one of its posts.
    A run that starts from the version this one returns adds no post twice.  Only the candidates'
    pages are parsed, once per cycle.  With ``previous_cursor`` the new cursor snapshot is that
    snapshot updated with this cycle's rows, instead of a pass over the whole log.
    """
    spark = log.spark
    validate_timeline(raw)
    if backfill:
        candidates = backfill_candidates(raw, log.added(), accounts, params)
    else:
        sid = id_num("status_id")
        span = mature_posts(raw.filter(is_original()), params).agg(F.min(sid), F.max(sid)).first()
        candidates = forward_candidates(raw, log.added(*span), accounts, params)
    candidates.write.mode("overwrite").parquet(f"{out_dir}/candidates")
    candidates = spark.read.parquet(f"{out_dir}/candidates")
    latest = candidate_counts(candidates, pages)
    report = candidates.join(latest.select("status_id", "failed"), "status_id", "left").groupBy("user").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.coalesce(F.col("failed"), F.lit(True))).alias("n_failed"),
    ).select("user", "n_posts", "n_failed", (F.col("n_posts") - F.col("n_failed")).alias("n_scored"))
    counts = latest.filter(~F.col("failed")).select("status_id", "reply_count")
    part = write_part(_score(candidates, counts, params), f"{out_dir}/rows")
    new_rows = spark.read.schema(LOG_SCHEMA).parquet(part.folder)
    log = log.with_part(part)
    snapshot = first_scrape if backfill else last_scrape
    cursor = snapshot(spark.read.parquet(previous_cursor).unionByName(new_rows) if previous_cursor else log.added())
    cursor_path = f"{out_dir}/{'first_scrape' if backfill else 'last_scrape'}"
    cursor.write.mode("overwrite").parquet(cursor_path)
    report_path = f"{out_dir}/failed_counts"
    report.write.mode("overwrite").parquet(report_path)
    return IngestResult(log, new_rows, cursor_path, report_path)
