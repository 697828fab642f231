"""Jobs over the account dimension, profiles and the announcing account's own posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replyscope.config import DEFAULT
from replyscope.operators import maintenance
from replyscope.sources import fetch
from replyscope.sources.tables import Tables
from replyscope.workspace import new_run_dir


def account_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account with the moods of its own and its audience's tone."""
    t = Tables(spark, data_dir)
    return maintenance.account_moods(t.accounts, t.tones)


def rebuild_tone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tone-to-mood table rebuilt from the labels in use; written as a table."""
    tones = maintenance.rebuild_tone_table(Tables(spark, data_dir).accounts)
    path = new_run_dir(spark, "tones")
    tones.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile facts of listed accounts from their latest lookup; writes the table and the loss count."""
    t = Tables(spark, data_dir)
    info, lost = maintenance.refresh_user_info(t.accounts, t.profiles)
    out = new_run_dir(spark, "user_info")
    info.write.mode("overwrite").parquet(f"{out}/account_info")
    lost.write.mode("overwrite").parquet(f"{out}/accounts_lost")
    return spark.read.parquet(f"{out}/account_info")


def own_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The announcing account's newest posts and favorites."""
    return fetch.own_activity(Tables(spark, data_dir).own_posts, DEFAULT.own_status_cap, DEFAULT.own_favorite_cap)


def retraction_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The announcing account's own retweets, listed for deletion."""
    return maintenance.retraction_outbox(Tables(spark, data_dir).own_posts)


# Reference SQL (DuckDB, tables registered as views under their names, session zone UTC).

ACCOUNT_MOODS_SQL = """
SELECT a.*, u.mood AS user_mood, d.mood AS audience_mood
FROM accounts a LEFT JOIN tones u ON a.user_tone = u.tone LEFT JOIN tones d ON a.audience_tone = d.tone
"""

REBUILD_TONE_TABLE_SQL = """
SELECT tone, CASE WHEN tone IN ('debate', 'mockery', 'negative') THEN 'negative'
  WHEN tone IN ('fun', 'sarcastic', 'supportive', 'positive') THEN 'positive'
  WHEN tone IN ('neutral', 'unknown') THEN 'neutral' END AS mood
FROM (SELECT user_tone AS tone FROM accounts UNION SELECT audience_tone FROM accounts) WHERE tone IS NOT NULL
"""

REFRESH_USER_INFO_SQL = """
SELECT screen_name AS "user", followers_count, statuses_count, name, description, '' AS list
FROM profiles WHERE screen_name IN (SELECT "user" FROM accounts)
QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY fetched_at DESC, followers_count DESC NULLS LAST,
  statuses_count DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST) = 1
"""

OWN_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM own_posts)
(SELECT * FROM d WHERE activity = 'status' ORDER BY CAST(status_id AS DECIMAL(20,0)) DESC LIMIT 3200)
UNION ALL
(SELECT * FROM d WHERE activity = 'favorite' ORDER BY CAST(status_id AS DECIMAL(20,0)) DESC LIMIT 3000)
"""

RETRACTION_OUTBOX_SQL = """
SELECT max(screen_name) AS "user", status_id, 1 AS seq, 'delete' AS action, NULL::VARCHAR AS text_post
FROM own_posts WHERE activity = 'status' AND is_retweet GROUP BY status_id
"""
