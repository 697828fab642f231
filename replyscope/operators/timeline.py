"""Raw timeline projections, filters and per-post consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.config import Params
from replyscope.functions import id_num
from replyscope.operators.ranking import top_k
from replyscope.schemas import TIMELINE_COLS, TIMELINE_SCHEMA


def conform_columns(raw: DataFrame) -> DataFrame:
    """The seven timeline columns in order, with ``screen_name`` renamed ``user``.

    Absent columns are skipped; an empty input keeps the typed schema.
    """
    df = raw.withColumnRenamed("screen_name", "user") if "screen_name" in raw.columns else raw
    return df.select(*[c for c in TIMELINE_COLS if c in df.columns])


def reorder_columns(df: DataFrame, first: list[str] | None = None) -> DataFrame:
    """Move the known columns (present ones, in order) to the front and keep the rest after them."""
    known = [c for c in (first or TIMELINE_COLS) if c in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def empty_timeline(spark) -> DataFrame:
    return spark.createDataFrame([], TIMELINE_SCHEMA)


def is_original() -> F.Column:
    """Neither a retweet nor a reply (an empty reply target still counts as a reply)."""
    return (F.col("is_retweet") == F.lit(False)) & F.col("reply_to_status_id").isNull()


def original_posts(raw: DataFrame, n: int | None = None) -> DataFrame:
    """Drop retweets and replies; optionally keep each account's ``n`` earliest posts."""
    out = raw.filter(is_original())
    if n is not None:
        out = top_k(out, ["screen_name"], [("created_at", "asc"), (id_num("status_id"), "asc")], n)
    return out


def mature_posts(raw: DataFrame, params: Params) -> DataFrame:
    """Posts at least the maturity lag old at run time (exactly the lag is kept)."""
    return raw.filter(F.col("created_at") <= F.lit(params.mature_cutoff))


def consolidate_posts(raw: DataFrame, zero_counts: bool = False) -> DataFrame:
    """One row per post from its repeated fetches.

    Counts come from the rows with the latest ``fetched_at`` (largest
    non-null value there; 0 when ``zero_counts`` and none), the text is the
    latest non-null text, and identity columns come from the latest row.
    A single partial-aggregated shuffle on ``status_id``, so repeated
    fetches collapse on the mappers.
    """
    agg = raw.groupBy("status_id").agg(
        F.max(F.struct("fetched_at", "favorite_count")).alias("_f"),
        F.max(F.struct("fetched_at", "retweet_count")).alias("_r"),
        F.max(F.when(F.col("text").isNotNull(), F.struct("fetched_at", "text"))).alias("_t"),
        F.max(
            F.struct("fetched_at", "user_id", "screen_name", "created_at", "is_retweet", "reply_to_status_id")
        ).alias("_u"),
    )
    fav = F.col("_f.favorite_count")
    rt = F.col("_r.retweet_count")
    if zero_counts:
        fav, rt = F.coalesce(fav, F.lit(0).cast("long")), F.coalesce(rt, F.lit(0).cast("long"))
    return agg.select(
        F.col("_u.user_id").alias("user_id"),
        F.col("_u.screen_name").alias("user"),
        F.col("_u.created_at").alias("created_at"),
        "status_id",
        fav.alias("favorite_count"),
        rt.alias("retweet_count"),
        F.col("_t.text").alias("text"),
        F.col("_u.is_retweet").alias("is_retweet"),
        F.col("_u.reply_to_status_id").alias("reply_to_status_id"),
    )


def tracked(raw: DataFrame, accounts: DataFrame, flag: str = "toscrape") -> DataFrame:
    """Timeline rows of accounts switched on by ``flag``, matched on the exact handle."""
    on = accounts.filter(F.col(flag) == 1).select(F.col("user").alias("screen_name")).distinct()
    return raw.join(on, "screen_name", "left_semi")
