"""Reply ratios, type coercion and the pending decision state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replyscope.config import Params
from replyscope.functions import guarded_ratio, scrape_stamp
from replyscope.schemas import LOG_COLS, LOG_SCHEMA


def stored_ratio(reply="reply_count", fav="favorite_count", rt="retweet_count") -> F.Column:
    """The ratio as stored in the log: Infinity for x/0, 0 for 0/0."""
    return guarded_ratio(F.col(reply), F.col(fav) + F.col(rt), zero_over_zero=0.0)


def score_ratio(log: DataFrame) -> DataFrame:
    """Replies over favorites plus retweets, and over each alone; null for 0/0."""
    r, f, t = F.col("reply_count"), F.col("favorite_count"), F.col("retweet_count")
    return log.select(
        "status_id", "user", "favorite_count", "retweet_count", "reply_count",
        guarded_ratio(r, f + t).alias("ratio"),
        guarded_ratio(r, f).alias("ratio_fav"),
        guarded_ratio(r, t).alias("ratio_rt"),
    )


def _coercion(name: str, dtype: T.DataType) -> F.Column:
    c = F.col(name)
    if name == "created_at" or name.startswith("timestamp"):
        return c.cast("timestamp").alias(name)
    if "_id" in name or "user" in name or name.startswith("text_"):
        return F.coalesce(c.cast("string"), F.lit("")).alias(name)
    if "count" in name:
        return F.coalesce(c.cast("long"), F.lit(0).cast("long")).alias(name)
    if name in ("considered", "posted"):
        return F.coalesce(c.cast("int"), F.lit(0)).alias(name)
    if name == "ratio":
        d = c.cast("double")
        return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d).alias(name)
    return c


def normalize_types(log: DataFrame) -> DataFrame:
    """Coerce columns by name and fill nulls, as whenever a log is loaded or stored.

    Times stay timestamps (null kept); ids, handles and ``text_*`` become
    strings with null as ""; counts and flags become integers with null as
    0; the ratio becomes a double with null and NaN as 0.  ``text`` itself is
    left alone, and unknown columns pass through.
    """
    return log.select(*[_coercion(f.name, f.dataType) for f in log.schema.fields])


def init_log_state(timeline: DataFrame, params: Params, run_time: F.Column | None = None) -> DataFrame:
    """Add the run stamp and the five decision-state columns set to pending.

    The stamp is taken from ``params.now``, or from ``run_time`` (a column)
    when the run time is only known inside the plan, as in a stream batch.
    """
    if "timestamp_scrape" in timeline.columns:
        raise ValueError("input already has a timestamp_scrape column; refusing to overwrite it")
    when = F.lit(params.now) if run_time is None else run_time
    stamp = scrape_stamp(when, params.stamp_resolution_min)
    return timeline.withColumns({
        "timestamp_scrape": stamp,
        "considered": F.lit(0),
        "posted": F.lit(0),
        "status_id_post": F.lit(""),
        "text_post": F.lit(""),
        "timestamp_post": F.lit(None).cast("timestamp"),
    })


def to_log_schema(df: DataFrame) -> DataFrame:
    """Select and cast the fifteen log columns in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields])


def empty_log(spark) -> DataFrame:
    return spark.createDataFrame([], LOG_SCHEMA)


__all__ = ["LOG_COLS", "empty_log", "init_log_state", "normalize_types", "score_ratio", "stored_ratio", "to_log_schema"]
