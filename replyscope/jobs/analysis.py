"""Analysis jobs: engagement, reach, cadence and trends across accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replyscope.config import DEFAULT
from replyscope.operators import analytics as ops
from replyscope.sources.tables import Tables


def posts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per account, largest first."""
    return ops.posts_per_account(Tables(spark, data_dir).score_log)


def distinct_values(spark: SparkSession, data_dir: str, column: str = "user") -> DataFrame:
    """Sorted distinct values of one log column."""
    return ops.distinct_values(Tables(spark, data_dir).score_log, column)


def count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per account and reach flag as a share of all flagged rows."""
    t = Tables(spark, data_dir)
    return ops.count_share(t.score_log, t.account_info, ("user", "ratio_den_exc"), DEFAULT.reach_min_frac)


def reach_share_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's share of rows below and above the reach threshold, with attributes."""
    t = Tables(spark, data_dir)
    return ops.reach_share_pivot(t.score_log, t.account_info, t.accounts, DEFAULT.reach_min_frac)


def share_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of accounts' above-threshold share by category and tones."""
    return ops.share_histogram(reach_share_pivot(spark, data_dir))


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: mean counts, audience, cadence and reply ratio of means."""
    t = Tables(spark, data_dir)
    return ops.account_profile(t.score_log, t.account_info)


def profile_long_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account profile's mean counts melted to metric-value rows."""
    return ops.profile_long(account_profile(spark, data_dir))


def account_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by reply ratio with rounded display values."""
    return ops.account_leaderboard(account_profile(spark, data_dir))


def metric_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale histograms of the profile's mean counts on one shared range."""
    return ops.metric_log_histogram(profile_long_wide(spark, data_dir))


def cadence_trend_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of ratio on cadence for large, frequent accounts."""
    return ops.cadence_trend_linear(ops.cadence_points(account_leaderboard(spark, data_dir)))


def cadence_trend_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic smooth of ratio on cadence on an 80-point grid."""
    return ops.cadence_trend_loess(ops.cadence_points(account_leaderboard(spark, data_dir)))


def reply_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of reply times on a 512-point grid."""
    return ops.reply_time_density(Tables(spark, data_dir).timeline)


def account_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and week: posts, infinite ratios, and mean and maximum finite ratio."""
    return ops.account_ratio_trend(Tables(spark, data_dir).score_log)


def column_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's counts as shares of its account's totals."""
    return ops.column_share(Tables(spark, data_dir).score_log)


def rank_within_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's ratio rank within its account."""
    return ops.rank_within_account(Tables(spark, data_dir).score_log)


def top_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-ratio logged post."""
    return ops.top_post(Tables(spark, data_dir).score_log, 1)


def head_foot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's first and last three rows."""
    return ops.head_foot(Tables(spark, data_dir).score_log, 3)


# Reference SQL (DuckDB, tables registered as views under their names, session zone UTC).

REACH_FLAGS_CTE = """
flags AS (
  SELECT s."user", s.status_id,
    CASE WHEN i.followers_count IS NULL THEN NULL
         WHEN i.followers_count = 0 THEN
           CASE WHEN s.favorite_count + s.retweet_count > 0 THEN 1 END
         ELSE CAST((s.favorite_count + s.retweet_count) / i.followers_count >= 0.0001 AS INTEGER)
    END AS ratio_den_exc
  FROM score_log s LEFT JOIN account_info i ON s."user" = i."user")"""

POSTS_PER_ACCOUNT_SQL = """
SELECT "user", n, CAST(row_number() OVER (ORDER BY n DESC, "user") AS INTEGER) AS rank
FROM (SELECT "user", count(*) AS n FROM score_log GROUP BY "user")
"""

DISTINCT_VALUES_SQL = """
SELECT value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS rank
FROM (SELECT DISTINCT "user" AS value FROM score_log WHERE "user" IS NOT NULL)
"""

COUNT_SHARE_SQL = f"""
WITH {REACH_FLAGS_CTE},
g AS (SELECT "user", ratio_den_exc, count(*) AS n FROM flags WHERE ratio_den_exc IS NOT NULL GROUP BY ALL)
SELECT "user", ratio_den_exc, n, n / sum(n) OVER () AS frac FROM g
"""

REACH_SHARE_PIVOT_SQL = f"""
WITH {REACH_FLAGS_CTE},
s AS (
  SELECT "user",
    avg(CASE WHEN ratio_den_exc = 0 THEN 1.0 ELSE 0.0 END::DOUBLE) AS share_0,
    avg(CASE WHEN ratio_den_exc = 1 THEN 1.0 ELSE 0.0 END::DOUBLE) AS share_1
  FROM flags WHERE ratio_den_exc IS NOT NULL GROUP BY "user")
SELECT s."user", share_0, share_1, a.employer,
  CASE WHEN a.category1 IS NULL THEN NULL WHEN a.category1 = 'politics' THEN 'politics' ELSE 'non-politics' END
    AS category1,
  a.category2, a.user_tone, a.audience_tone, a.toscrape, a.topost
FROM s LEFT JOIN accounts a ON s."user" = a."user"
"""

SHARE_HISTOGRAM_SQL = f"""
WITH p AS ({REACH_SHARE_PIVOT_SQL}),
st AS (
  SELECT 'category1' AS facet, category1 AS facet_value, share_1 AS x FROM p
  UNION ALL SELECT 'user_tone', user_tone, share_1 FROM p
  UNION ALL SELECT 'audience_tone', audience_tone, share_1 FROM p)
SELECT facet, facet_value, ceil(x / 0.1::DOUBLE - 0.5) * 0.1::DOUBLE AS bin_center, count(*) AS count
FROM st WHERE x IS NOT NULL GROUP BY ALL
"""

ACCOUNT_PROFILE_SQL = """
WITH r AS (
  SELECT s.*, i.followers_count, i.statuses_count
  FROM score_log s LEFT JOIN account_info i ON s."user" = i."user"),
p AS (
  SELECT "user",
    (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 3.6e9 / count(*) AS hour_between,
    avg(favorite_count) AS favorite_count, avg(retweet_count) AS retweet_count,
    avg(reply_count) AS reply_count, avg(followers_count) AS followers_count,
    avg(statuses_count) AS statuses_count
  FROM r GROUP BY "user")
SELECT * FROM (
  SELECT *, CASE WHEN retweet_count + favorite_count > 0 THEN reply_count / (retweet_count + favorite_count)
                 WHEN reply_count > 0 THEN 'inf'::DOUBLE END AS ratio
  FROM p) WHERE ratio IS NOT NULL
"""

PROFILE_LONG_WIDE_SQL = f"""
WITH p AS ({ACCOUNT_PROFILE_SQL})
SELECT "user", hour_between, ratio, 'favorite_count' AS metric, favorite_count AS value FROM p
UNION ALL SELECT "user", hour_between, ratio, 'retweet_count', retweet_count FROM p
UNION ALL SELECT "user", hour_between, ratio, 'reply_count', reply_count FROM p
UNION ALL SELECT "user", hour_between, ratio, 'followers_count', followers_count FROM p
UNION ALL SELECT "user", hour_between, ratio, 'statuses_count', statuses_count FROM p
"""

ACCOUNT_LEADERBOARD_SQL = f"""
WITH p AS ({ACCOUNT_PROFILE_SQL})
SELECT "user", CAST(row_number() OVER (ORDER BY ratio DESC, "user") AS INTEGER) AS rank,
  CASE WHEN isinf(ratio) THEN ratio ELSE round_even(ratio, 5) END AS ratio,
  round_even(hour_between, 1) AS hour_between,
  round_even(favorite_count, 0) AS favorite_count, round_even(retweet_count, 0) AS retweet_count,
  round_even(reply_count, 0) AS reply_count, round_even(followers_count, 0) AS followers_count,
  round_even(statuses_count, 0) AS statuses_count
FROM p
"""

METRIC_LOG_HISTOGRAM_SQL = f"""
WITH l AS ({PROFILE_LONG_WIDE_SQL}),
x AS (SELECT metric, log10(value) AS x FROM l WHERE value > 0),
r AS (SELECT (max(x) - min(x)) / 9 AS w FROM x)
SELECT metric, CASE WHEN w = 0 THEN x ELSE ceil(x / w - 0.5) * w END AS bin_center, count(*) AS count
FROM x, r GROUP BY ALL
"""

CADENCE_TREND_LINEAR_SQL = f"""
WITH b AS ({ACCOUNT_LEADERBOARD_SQL}),
pts AS (SELECT hour_between AS x, ratio AS y FROM b
        WHERE hour_between < 24 AND ratio < 1 AND followers_count > 1000000)
SELECT count(*)::BIGINT AS n,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(DISTINCT x) >= 2 AND var_pop(y) > 0 THEN corr(x, y) * corr(x, y) END AS r2
FROM pts
"""

COLUMN_SHARE_SQL = """
SELECT "user", status_id, timestamp_scrape,
  favorite_count / nullif(sum(favorite_count) OVER (PARTITION BY "user"), 0) AS favorite_count,
  retweet_count / nullif(sum(retweet_count) OVER (PARTITION BY "user"), 0) AS retweet_count,
  reply_count / nullif(sum(reply_count) OVER (PARTITION BY "user"), 0) AS reply_count
FROM score_log
"""

RANK_WITHIN_ACCOUNT_SQL = """
SELECT "user", status_id, created_at, timestamp_scrape, reply_count, ratio,
  CAST(row_number() OVER (PARTITION BY "user" ORDER BY ratio DESC NULLS LAST, created_at DESC,
    CAST(status_id AS DECIMAL(20,0)) DESC, timestamp_scrape DESC, reply_count DESC) AS INTEGER) AS rank
FROM score_log
"""

TOP_POST_SQL = """
SELECT 1 AS rank, * FROM (SELECT DISTINCT * FROM score_log WHERE ratio IS NOT NULL)
ORDER BY ratio DESC, created_at DESC, CAST(status_id AS DECIMAL(20,0)) DESC, timestamp_scrape DESC,
  reply_count DESC
LIMIT 1
"""

HEAD_FOOT_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_log),
p AS (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY created_at, CAST(status_id AS DECIMAL(20,0)),
      timestamp_scrape, reply_count, ratio, favorite_count, retweet_count, user_id, text, considered, posted,
      status_id_post, text_post, timestamp_post) AS position,
    count(*) OVER (PARTITION BY "user") AS size
  FROM d)
SELECT "user", status_id, created_at, timestamp_scrape, reply_count, ratio, CAST(position AS INTEGER) AS position
FROM p WHERE position <= 3 OR position > size - 3
"""

ACCOUNT_RATIO_TREND_SQL = """
WITH latest AS (
  SELECT "user", created_at, ratio FROM score_log WHERE ratio IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY timestamp_scrape DESC, reply_count DESC,
    "user" DESC, created_at DESC, ratio DESC) = 1)
SELECT "user", date_trunc('week', timezone('UTC', created_at)) AS week, count(*) AS n_posts,
  count(*) FILTER (WHERE isinf(ratio)) AS n_infinite,
  avg(ratio) FILTER (WHERE NOT isinf(ratio)) AS mean_ratio,
  max(ratio) FILTER (WHERE NOT isinf(ratio)) AS max_ratio
FROM latest GROUP BY ALL
"""
