"""Jobs over the score log: snapshots, coercion, repair, CSV round trips and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.config import DEFAULT
from replyscope.functions import post_url, search_string, selector, time_parts as parts
from replyscope.operators import maintenance, quality, scoring, snapshots
from replyscope.schemas import LOG_COLS, REQUIRED_COLUMNS
from replyscope.sources import log_csv
from replyscope.sources.tables import Tables
from replyscope.workspace import new_run_dir


def last_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forward cursor snapshot."""
    return snapshots.last_scrape(Tables(spark, data_dir).score_log)


def first_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfill cursor snapshot."""
    return snapshots.first_scrape(Tables(spark, data_dir).score_log)


def mature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forward cursor rebuilt from rows at least a day old; written as a table."""
    snap = snapshots.mature_snapshot(Tables(spark, data_dir).score_log, DEFAULT, lag_hours=24.0)
    path = new_run_dir(spark, "last_scrape")
    snap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log coerced by column name with nulls filled."""
    return scoring.normalize_types(Tables(spark, data_dir).score_log)


def score_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation's reply ratios over engagement, favorites and retweets."""
    return scoring.score_ratio(Tables(spark, data_dir).score_log)


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's run stamp split into UTC date and time parts."""
    log = Tables(spark, data_dir).score_log
    return log.select("status_id", "timestamp_scrape", *parts(F.col("timestamp_scrape"), "scrape"))


def post_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permalink, reply-count selector and search string per logged post."""
    log = Tables(spark, data_dir).score_log.select("user", "status_id").distinct()
    return log.select("user", "status_id", post_url(F.col("user"), F.col("status_id")).alias("url"),
                      selector(F.col("status_id")).alias("selector"), search_string(F.col("user")).alias("search"))


def dedupe_by_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat another row except for a run stamp in the same hour, collapsed."""
    return maintenance.dedupe_by_time_bucket(Tables(spark, data_dir).score_log, "hour", "timestamp_scrape")


def dedupe_max_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, the observations with the most replies."""
    return maintenance.dedupe_max_replies(Tables(spark, data_dir).score_log)


def reconcile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log repaired from published announcements, written as a new table."""
    t = Tables(spark, data_dir)
    repaired, unmatched = maintenance.reconcile_log(t.score_log, t.own_posts, DEFAULT.announcement_prefixes)
    out = new_run_dir(spark, "reconcile")
    repaired.write.mode("overwrite").parquet(f"{out}/score_log")
    unmatched.write.mode("overwrite").parquet(f"{out}/unmatched_announcements")
    written = spark.read.parquet(f"{out}/score_log")
    quality.enforce_row_counts(written, t.score_log, equal=True, what="repaired log")
    quality.enforce_log_invariants(written, warn_only=(3,), fail=False)
    return written


def export_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as header CSV and show each field as written."""
    path = new_run_dir(spark, "log_csv")
    log_csv.write_log_csv(Tables(spark, data_dir).score_log, path, mode="overwrite")
    text = log_csv.read_csv_text(spark, path, LOG_COLS)
    return text.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LOG_COLS])


def import_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as CSV, then read it back into the typed log."""
    path = new_run_dir(spark, "log_csv")
    log_csv.write_log_csv(Tables(spark, data_dir).score_log, path, mode="overwrite")
    return log_csv.read_log_csv(spark, path).select(*LOG_COLS)


def read_dimension_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account table as CSV, then read it back typed, nulls unfilled."""
    path = new_run_dir(spark, "accounts_csv")
    log_csv.write_dimension_csv(Tables(spark, data_dir).accounts, path)
    return log_csv.read_accounts_csv(spark, path)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each table kind has each required column; fails the job when one is absent."""
    t = Tables(spark, data_dir)
    tl = t.timeline.withColumnRenamed("screen_name", "user")
    tables = {
        "log": (t.score_log, REQUIRED_COLUMNS["log"]),
        "timeline": (tl, REQUIRED_COLUMNS["timeline"]),
        "user": (t.accounts, REQUIRED_COLUMNS["user"]),
        "user_info": (t.account_info, REQUIRED_COLUMNS["user_info"]),
        "tone": (t.tones, REQUIRED_COLUMNS["tone"]),
    }
    for kind, (df, required) in tables.items():
        quality.require_columns(df, required, kind)
    return quality.schema_report(spark, tables)


def check_log_invariants(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Rows breaking each of the seven decision-state rules.

    Broken rules are logged as warnings, or raise when ``fail`` is set
    (rule 3, a filled ``status_id_post``, only ever warns).  The seven-row
    report is computed once and returned.
    """
    report = quality.log_invariants(Tables(spark, data_dir).score_log)
    rows = report.collect()
    quality.act_on_invariants([r.asDict() for r in rows], warn_only=(3,), fail=fail)
    return spark.createDataFrame(rows, report.schema)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids occurring on more than one log row."""
    return quality.duplicate_keys(Tables(spark, data_dir).score_log, ["status_id"])


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's and the timeline's row counts compared."""
    t = Tables(spark, data_dir)
    return quality.row_count_comparison(t.score_log, t.timeline)


# Reference SQL (DuckDB, tables registered as views under their names, session zone UTC).

_ID = "CAST(status_id AS DECIMAL(20,0))"
# Remaining ties go to the largest remaining column values, in log column order.
_TIES = ("user_id DESC NULLS LAST, status_id DESC, favorite_count DESC NULLS LAST, "
         "retweet_count DESC NULLS LAST, text DESC NULLS LAST, ratio DESC NULLS LAST, "
         "considered DESC NULLS LAST, posted DESC NULLS LAST, status_id_post DESC NULLS LAST, "
         "text_post DESC NULLS LAST, timestamp_post DESC NULLS LAST")


def _cursor_sql(where: str, direction: str) -> str:
    return f"""
SELECT * FROM (SELECT DISTINCT * FROM score_log WHERE {where})
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY created_at {direction}, {_ID} {direction},
  timestamp_scrape {direction}, reply_count {direction}, {_TIES}) = 1
"""


LAST_SCRAPE_SQL = _cursor_sql("ratio IS NOT NULL", "DESC")
FIRST_SCRAPE_SQL = _cursor_sql("ratio IS NOT NULL", "ASC")
MATURE_SNAPSHOT_SQL = _cursor_sql(
    "ratio IS NOT NULL AND created_at <= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 24 HOUR", "DESC")

NORMALIZE_TYPES_SQL = """
SELECT coalesce(user_id, '') AS user_id, coalesce("user", '') AS "user", created_at,
  coalesce(status_id, '') AS status_id, coalesce(favorite_count, 0) AS favorite_count,
  coalesce(retweet_count, 0) AS retweet_count, text, coalesce(reply_count, 0) AS reply_count,
  CASE WHEN ratio IS NULL OR isnan(ratio) THEN 0 ELSE ratio END AS ratio, timestamp_scrape,
  coalesce(considered, 0) AS considered, coalesce(posted, 0) AS posted,
  coalesce(status_id_post, '') AS status_id_post, coalesce(text_post, '') AS text_post, timestamp_post
FROM score_log
"""

_DIV = "CASE WHEN {d} = 0 THEN CASE WHEN {n} > 0 THEN 'inf'::DOUBLE END ELSE {n} / {d} END"

SCORE_RATIO_SQL = f"""
SELECT status_id, "user", favorite_count, retweet_count, reply_count,
  {_DIV.format(n='reply_count', d='(favorite_count + retweet_count)')} AS ratio,
  {_DIV.format(n='reply_count', d='favorite_count')} AS ratio_fav,
  {_DIV.format(n='reply_count', d='retweet_count')} AS ratio_rt
FROM score_log
"""

TIME_PARTS_SQL = """
SELECT status_id, timestamp_scrape, year(w) AS year_scrape, month(w) AS month_scrape, day(w) AS day_scrape,
  hour(w) AS hour_scrape, minute(w) AS minute_scrape, second(w) AS second_scrape
FROM (SELECT *, timezone('UTC', timestamp_scrape) AS w FROM score_log)
"""

POST_LINKS_SQL = """
SELECT "user", status_id, 'https://twitter.com/' || "user" || '/status/' || status_id AS url,
  '#profile-tweet-action-reply-count-aria-' || status_id AS selector,
  '@' || "user" || ' OR to:' || "user" || ' OR ' || "user" AS search
FROM (SELECT DISTINCT "user", status_id FROM score_log)
"""

_OTHERS = ("user_id", '"user"', "created_at", "status_id", "favorite_count", "retweet_count", "text",
           "reply_count", "ratio", "considered", "posted", "status_id_post", "text_post", "timestamp_post")

DEDUPE_BY_TIME_BUCKET_SQL = f"""
SELECT user_id, "user", created_at, status_id, favorite_count, retweet_count, text, reply_count, ratio,
  min(timestamp_scrape) AS timestamp_scrape, considered, posted, status_id_post, text_post, timestamp_post
FROM score_log
GROUP BY {", ".join(_OTHERS)}, date_trunc('hour', timezone('UTC', timestamp_scrape))
"""

DEDUPE_MAX_REPLIES_SQL = """
SELECT * FROM score_log QUALIFY reply_count = max(reply_count) OVER (PARTITION BY status_id)
"""

RECONCILE_LOG_SQL = """
WITH a AS (
  SELECT quoted_status_id AS sid, status_id, text, created_at FROM own_posts
  WHERE activity = 'status' AND starts_with(text, 'Congratulations') AND quoted_status_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY quoted_status_id ORDER BY created_at DESC,
    CAST(status_id AS DECIMAL(20,0)) DESC) = 1)
SELECT s.user_id, s."user", s.created_at, s.status_id, s.favorite_count, s.retweet_count, s.text, s.reply_count,
  s.ratio, s.timestamp_scrape,
  CASE WHEN a.sid IS NULL THEN s.considered ELSE 1 END AS considered,
  CASE WHEN a.sid IS NULL THEN s.posted ELSE 1 END AS posted,
  coalesce(a.status_id, s.status_id_post) AS status_id_post,
  coalesce(a.text, s.text_post) AS text_post,
  coalesce(a.created_at, s.timestamp_post) AS timestamp_post
FROM score_log s LEFT JOIN a ON s.status_id = a.sid
"""

IMPORT_LOG_CSV_SQL = """
SELECT coalesce(user_id, '') AS user_id, coalesce("user", '') AS "user",
  date_trunc('second', created_at) AS created_at,
  coalesce(status_id, '') AS status_id, coalesce(favorite_count, 0) AS favorite_count,
  coalesce(retweet_count, 0) AS retweet_count, nullif(text, '') AS text, coalesce(reply_count, 0) AS reply_count,
  CASE WHEN ratio IS NULL OR isnan(ratio) THEN 0 ELSE ratio END AS ratio,
  date_trunc('second', timestamp_scrape) AS timestamp_scrape,
  coalesce(considered, 0) AS considered, coalesce(posted, 0) AS posted,
  coalesce(status_id_post, '') AS status_id_post, coalesce(text_post, '') AS text_post,
  date_trunc('second', timestamp_post) AS timestamp_post
FROM score_log
"""

READ_DIMENSION_CSV_SQL = """
SELECT nullif("user", '') AS "user", nullif(employer, '') AS employer, nullif(category1, '') AS category1,
  nullif(category2, '') AS category2, nullif(user_tone, '') AS user_tone, nullif(audience_tone, '') AS audience_tone,
  toscrape, topost
FROM accounts
"""

CHECK_LOG_INVARIANTS_SQL = """
WITH c AS (SELECT
  count(*) FILTER (WHERE considered IS NULL OR considered NOT IN (0, 1)) AS r1,
  count(*) FILTER (WHERE posted IS NULL OR posted NOT IN (0, 1)) AS r2,
  count(*) FILTER (WHERE status_id_post IS NOT NULL AND status_id_post <> '') AS r3,
  count(*) FILTER (WHERE posted = 1 AND considered = 0) AS r4,
  count(*) FILTER (WHERE considered = 1 AND timestamp_post IS NULL) AS r5,
  count(*) FILTER (WHERE posted = 1 AND text_post = '') AS r6,
  count(*) FILTER (WHERE posted = 0 AND text_post <> '') AS r7
  FROM score_log)
SELECT rule, n, n = 0 AS ok FROM (
  SELECT 1 AS rule, r1 AS n FROM c UNION ALL SELECT 2, r2 FROM c UNION ALL SELECT 3, r3 FROM c
  UNION ALL SELECT 4, r4 FROM c UNION ALL SELECT 5, r5 FROM c UNION ALL SELECT 6, r6 FROM c
  UNION ALL SELECT 7, r7 FROM c)
"""

CHECK_UNIQUE_KEY_SQL = "SELECT status_id, count(*) AS n FROM score_log GROUP BY status_id HAVING count(*) > 1"

CHECK_ROW_COUNTS_SQL = """
SELECT a.n AS n_first, b.n AS n_second, a.n = b.n AS equal, a.n <= b.n AS not_more
FROM (SELECT count(*) AS n FROM score_log) a, (SELECT count(*) AS n FROM timeline) b
"""
