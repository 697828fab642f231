"""Jobs over the landed timeline and reply pages: fetch windows, scoring and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.config import DEFAULT, Params
from replyscope.functions import id_num, scrape_stamp as stamp_expr
from replyscope.operators import maintenance, scoring, timeline
from replyscope.operators.ranking import best_row
from replyscope.plans import ingest as plan
from replyscope.sources import cache, fetch, pages
from replyscope.schemas import LOG_COLS
from replyscope.sources.log_store import LogVersion
from replyscope.sources.tables import Tables, table_path
from replyscope.workspace import RunRecord, lasting_dir, new_run_dir


def worst_ratio_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account, its mature original post with the highest reply ratio."""
    t = Tables(spark, data_dir)
    rows = timeline.mature_posts(t.timeline.filter(F.col("screen_name").isNotNull() & timeline.is_original()), DEFAULT)
    posts = timeline.consolidate_posts(rows, zero_counts=True)
    counts = pages.latest_reply_counts(t.reply_pages).filter(~F.col("failed")).select("status_id", "reply_count")
    scored = posts.join(counts, "status_id", "inner").withColumn("ratio", scoring.stored_ratio())
    best = best_row(scored, ["user"], [("ratio", "desc"), ("created_at", "desc"), (id_num("status_id"), "desc")],
                    ["status_id", "created_at", "favorite_count", "retweet_count", "reply_count"])
    return best.select("user", "status_id", "created_at", "favorite_count", "retweet_count", "reply_count",
                       scoring.stored_ratio().alias("ratio"))


def _ingest_once(spark: SparkSession, data_dir: str, label: str, params: Params, backfill: bool) -> DataFrame:
    """Run one cycle over the log that the last run for an earlier time left; it replaces a run for the same time."""
    t, runs = Tables(spark, data_dir), RunRecord(spark, label, data_dir)
    out, before = new_run_dir(spark, label), runs.before(params.now)
    log = LogVersion.load(spark, f"{before}/version") if before else LogVersion.landed(spark, table_path(data_dir, "score_log"))
    result = plan.run_ingest(t.timeline, t.reply_pages, log, t.accounts, params, out, backfill=backfill)
    result.log.compacted(f"{out}/merged").save(f"{out}/version")
    runs.record(params.now, out)
    return result.new_rows


def ingest_cycle(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Forward ingest: score new mature original posts of tracked accounts and append them to the log."""
    return _ingest_once(spark, data_dir, "ingest", params, backfill=False)


def backfill_cycle(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Backfill ingest: score up to 100 older posts per logged account and append them."""
    return _ingest_once(spark, data_dir, "backfill", params, backfill=True)


def split_failed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, mature original posts with and without a readable reply count."""
    t = Tables(spark, data_dir)
    return plan.failed_counts(t.timeline, t.reply_pages, DEFAULT)


def extract_reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored page's reply count from the post's own element, or -42."""
    return pages.extract_reply_counts(Tables(spark, data_dir).reply_pages)


def timeline_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """First fetch: each account's newest 100 posts, kept to originals."""
    return fetch.timeline_initial(Tables(spark, data_dir).timeline, DEFAULT.first_fetch)


def timeline_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward fetch: each account's posts after its newest scored post."""
    t = Tables(spark, data_dir)
    return fetch.timeline_since(t.timeline, t.score_log, DEFAULT.first_fetch)


def timeline_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill fetch: each account's newest 100 posts at or below its oldest scored post."""
    t = Tables(spark, data_dir)
    return fetch.timeline_until(t.timeline, t.score_log, DEFAULT.backfill_fetch)


def mention_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts after each tracked account's cursor that name it or reply to it."""
    t = Tables(spark, data_dir)
    return fetch.mention_search(t.timeline, t.accounts, t.score_log, DEFAULT.mention_cap)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw timeline projected to the seven timeline columns."""
    return timeline.conform_columns(Tables(spark, data_dir).timeline)


def original_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw timeline without retweets and replies."""
    return timeline.original_posts(Tables(spark, data_dir).timeline)


def mature_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline rows at least 12 hours old at run time."""
    return timeline.mature_posts(Tables(spark, data_dir).timeline, DEFAULT)


def scrape_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing time quantised to the run-stamp grid."""
    tl = Tables(spark, data_dir).timeline
    return tl.select("status_id", "fetched_at", stamp_expr(F.col("fetched_at"), DEFAULT.stamp_resolution_min).alias("stamp"))


def init_log_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline rows with the run stamp and pending decision state."""
    return scoring.init_log_state(timeline.conform_columns(Tables(spark, data_dir).timeline), DEFAULT)


def write_timeline_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put each account's mature original timeline in place of its earlier copy, and read the cache back."""
    tl = Tables(spark, data_dir).timeline
    rows = timeline.mature_posts(tl.filter(F.col("screen_name").isNotNull() & timeline.is_original()), DEFAULT)
    posts = timeline.consolidate_posts(rows).select(*timeline.TIMELINE_COLS)
    path = lasting_dir(spark, "timeline-cache", data_dir)
    cache.write_timeline_cache(posts, path, cache.buckets_for(tl.count()))
    return cache.read_timeline_cache(spark, path)


def reply_counts_from_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's number of distinct replies found in the timeline itself."""
    return maintenance.reply_counts_from_threads(Tables(spark, data_dir).timeline)


def append_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score log with this cycle's newly scored rows appended, repeats kept."""
    t = Tables(spark, data_dir)
    new_rows = plan.new_posts(t.timeline, t.reply_pages, t.score_log, t.accounts, DEFAULT)
    return maintenance.append_log(t.score_log, new_rows)


def account_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged accounts with no new posts this cycle, and accounts new in this cycle."""
    t = Tables(spark, data_dir)
    new_rows = plan.new_posts(t.timeline, t.reply_pages, t.score_log, t.accounts, DEFAULT)
    return maintenance.account_set_diff(t.score_log, new_rows)


# Reference SQL (DuckDB, tables registered as views under their names, session zone UTC).

_ID = "CAST(status_id AS DECIMAL(20,0))"
_MATURE = "TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 12 HOUR"

PAGE_COUNTS_CTE = """
page_counts AS (
  SELECT status_id, fetched_at,
    CASE WHEN html IS NULL OR html = '' OR pos = 0 THEN -42
      ELSE coalesce(TRY_CAST(nullif(regexp_replace(
        regexp_extract(substr(html, pos + length(marker)), '^[^>]*>([^<]*)', 1), '[^0-9]', '', 'g'), '')
        AS BIGINT), -42)
    END AS reply_count
  FROM (SELECT *, 'id="profile-tweet-action-reply-count-aria-' || status_id || '"' AS marker,
          strpos(coalesce(html, ''), 'id="profile-tweet-action-reply-count-aria-' || status_id || '"') AS pos
        FROM reply_pages)),
latest_page AS (
  SELECT status_id, reply_count FROM page_counts
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC, reply_count DESC) = 1)"""


def _posts_cte(source: str, zero_counts: bool) -> str:
    """One row per post of ``source``: counts from its latest fetch, latest non-null text."""
    fill = ("coalesce(", ", 0)") if zero_counts else ("(", ")")
    return f"""
src AS ({source}),
latest AS (SELECT status_id, max(fetched_at) AS lf FROM src GROUP BY status_id),
posts0 AS (
  SELECT s.status_id,
    max({{'u': s.user_id, 's': s.screen_name, 'c': s.created_at, 'r': s.is_retweet, 't': s.reply_to_status_id}})
      FILTER (WHERE s.fetched_at = l.lf) AS ident,
    {fill[0]}max(s.favorite_count) FILTER (WHERE s.fetched_at = l.lf){fill[1]} AS favorite_count,
    {fill[0]}max(s.retweet_count) FILTER (WHERE s.fetched_at = l.lf){fill[1]} AS retweet_count,
    arg_max(s.text, s.fetched_at) FILTER (WHERE s.text IS NOT NULL) AS text
  FROM src s JOIN latest l ON s.status_id = l.status_id GROUP BY s.status_id),
posts AS (
  SELECT status_id, ident.u AS user_id, ident.s AS "user", ident.c AS created_at, favorite_count, retweet_count,
    text, ident.r AS is_retweet, ident.t AS reply_to_status_id
  FROM posts0)"""


_RATIO = """CASE WHEN favorite_count + retweet_count > 0 THEN reply_count / (favorite_count + retweet_count)
  WHEN reply_count > 0 THEN 'inf'::DOUBLE ELSE 0 END"""
_PENDING = """TIMESTAMPTZ '2024-05-31 23:58:00+00' AS timestamp_scrape, 0 AS considered, 0 AS posted,
  '' AS status_id_post, '' AS text_post, NULL::TIMESTAMPTZ AS timestamp_post"""
_TIMELINE = "user_id, \"user\", created_at, status_id, favorite_count, retweet_count, text"

WORST_RATIO_PER_ACCOUNT_SQL = f"""
WITH {_posts_cte(f'''SELECT * FROM timeline WHERE screen_name IS NOT NULL AND NOT is_retweet
  AND reply_to_status_id IS NULL AND created_at <= {_MATURE}''', True)}, {PAGE_COUNTS_CTE},
s AS (SELECT p.*, lp.reply_count FROM posts p JOIN latest_page lp ON p.status_id = lp.status_id
      WHERE lp.reply_count <> -42)
SELECT "user", status_id, created_at, favorite_count, retweet_count, reply_count, {_RATIO} AS ratio FROM s
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY ratio DESC, created_at DESC, {_ID} DESC) = 1
"""

_NEW_POSTS = f"""
WITH {_posts_cte(f'''SELECT * FROM timeline WHERE screen_name IN (SELECT "user" FROM accounts WHERE toscrape = 1)
  AND NOT is_retweet AND reply_to_status_id IS NULL AND created_at <= {_MATURE}''', True)}, {PAGE_COUNTS_CTE},
s AS (SELECT p.*, lp.reply_count FROM posts p JOIN latest_page lp ON p.status_id = lp.status_id
      WHERE lp.reply_count <> -42 AND p.status_id NOT IN (SELECT status_id FROM score_log))
SELECT {_TIMELINE}, reply_count, {_RATIO} AS ratio, {_PENDING} FROM s
"""

INGEST_CYCLE_SQL = _NEW_POSTS

APPEND_LOG_SQL = f"SELECT * FROM score_log UNION ALL ({_NEW_POSTS})"

ACCOUNT_SET_DIFF_SQL = f"""
WITH b AS ({_NEW_POSTS}),
old AS (SELECT DISTINCT "user" FROM score_log), new AS (SELECT DISTINCT "user" FROM b)
SELECT "user", 'no_new_posts' AS label FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
UNION ALL SELECT "user", 'new_account' FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
"""

BACKFILL_CYCLE_SQL = f"""
WITH cur AS (
  SELECT "user", {_ID} AS cursor FROM score_log
  WHERE ratio IS NOT NULL AND "user" IN (SELECT "user" FROM accounts WHERE toscrape = 1)
  QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY created_at, {_ID}) = 1),
pairs AS (SELECT DISTINCT screen_name AS "user", status_id FROM timeline WHERE screen_name IS NOT NULL),
win AS (
  SELECT p.status_id FROM pairs p JOIN cur c ON p."user" = c."user" WHERE CAST(p.status_id AS DECIMAL(20,0)) <= c.cursor
  QUALIFY row_number() OVER (PARTITION BY p."user" ORDER BY CAST(p.status_id AS DECIMAL(20,0)) DESC) <= 100),
{_posts_cte(f'''SELECT * FROM timeline WHERE status_id IN (SELECT status_id FROM win)
  AND NOT is_retweet AND reply_to_status_id IS NULL AND created_at <= {_MATURE}''', True)}, {PAGE_COUNTS_CTE},
s AS (SELECT p.*, lp.reply_count FROM posts p JOIN latest_page lp ON p.status_id = lp.status_id
      WHERE lp.reply_count <> -42 AND p.status_id NOT IN (SELECT status_id FROM score_log))
SELECT {_TIMELINE}, reply_count, {_RATIO} AS ratio, {_PENDING} FROM s
"""

STREAM_INGEST_SQL = f"""
WITH clock AS (SELECT max(fetched_at) AS now FROM timeline),
{_posts_cte('''SELECT * FROM timeline WHERE screen_name IN (SELECT "user" FROM accounts WHERE toscrape = 1)
  AND NOT is_retweet AND reply_to_status_id IS NULL
  AND status_id NOT IN (SELECT status_id FROM score_log)
  AND created_at <= (SELECT now FROM clock) - INTERVAL 12 HOUR''', True)}, {PAGE_COUNTS_CTE},
readable AS (SELECT status_id, reply_count FROM page_counts WHERE reply_count <> -42
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY fetched_at DESC, reply_count DESC) = 1),
s AS (SELECT p.*, r.reply_count FROM posts p JOIN readable r ON p.status_id = r.status_id)
SELECT {_TIMELINE}, reply_count, {_RATIO} AS ratio,
  (SELECT timezone('UTC', date_trunc('minute', timezone('UTC', now) + INTERVAL 30 SECOND) - INTERVAL 2 MINUTE)
   FROM clock) AS timestamp_scrape,
  0 AS considered, 0 AS posted, '' AS status_id_post, '' AS text_post, NULL::TIMESTAMPTZ AS timestamp_post FROM s
"""

SPLIT_FAILED_COUNTS_SQL = f"""
WITH {PAGE_COUNTS_CTE},
p AS (SELECT DISTINCT screen_name AS "user", status_id FROM timeline
      WHERE screen_name IS NOT NULL AND NOT is_retweet AND reply_to_status_id IS NULL AND created_at <= {_MATURE}),
f AS (SELECT p."user", lp.reply_count IS NULL OR lp.reply_count = -42 AS failed
      FROM p LEFT JOIN latest_page lp ON p.status_id = lp.status_id)
SELECT "user", count(*) AS n_posts, count(*) FILTER (WHERE failed) AS n_failed,
  count(*) FILTER (WHERE NOT failed) AS n_scored
FROM f GROUP BY "user"
"""

EXTRACT_REPLY_COUNTS_SQL = f"WITH {PAGE_COUNTS_CTE} SELECT status_id, fetched_at, reply_count FROM page_counts"

_PAIRS = 'pairs AS (SELECT DISTINCT screen_name AS "user", status_id FROM timeline WHERE screen_name IS NOT NULL)'
_FETCHED = """
SELECT p.user_id, sel."user", p.created_at, p.status_id, p.favorite_count, p.retweet_count, p.text
FROM sel JOIN posts p ON sel.status_id = p.status_id WHERE NOT p.is_retweet AND p.reply_to_status_id IS NULL
"""
_NEWEST_100 = f"QUALIFY row_number() OVER (PARTITION BY \"user\" ORDER BY {_ID} DESC) <= 100"

TIMELINE_INITIAL_SQL = f"""
WITH {_PAIRS}, sel AS (SELECT * FROM pairs {_NEWEST_100}),
{_posts_cte('SELECT * FROM timeline', False)}
{_FETCHED}
"""

_FORWARD_CURSOR = f"""
cur AS (SELECT "user", {_ID} AS cursor FROM score_log WHERE ratio IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY created_at DESC, {_ID} DESC) = 1)"""

TIMELINE_SINCE_SQL = f"""
WITH {_PAIRS}, {_FORWARD_CURSOR},
pc AS (SELECT p.*, c.cursor FROM pairs p LEFT JOIN cur c ON p."user" = c."user"),
sel AS (SELECT "user", status_id FROM pc WHERE cursor IS NOT NULL AND {_ID} > cursor
        UNION ALL (SELECT "user", status_id FROM pc WHERE cursor IS NULL {_NEWEST_100})),
{_posts_cte('SELECT * FROM timeline', False)}
{_FETCHED}
"""

TIMELINE_UNTIL_SQL = f"""
WITH {_PAIRS},
cur AS (SELECT "user", {_ID} AS cursor FROM score_log WHERE ratio IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY created_at, {_ID}) = 1),
sel AS (SELECT p."user", p.status_id FROM pairs p JOIN cur c ON p."user" = c."user"
        WHERE CAST(p.status_id AS DECIMAL(20,0)) <= c.cursor
        QUALIFY row_number() OVER (PARTITION BY p."user" ORDER BY CAST(p.status_id AS DECIMAL(20,0)) DESC) <= 100),
{_posts_cte('SELECT * FROM timeline', False)}
{_FETCHED}
"""

MENTION_SEARCH_SQL = f"""
WITH handles AS (SELECT DISTINCT "user" FROM accounts WHERE toscrape = 1),
{_posts_cte('SELECT * FROM timeline WHERE NOT is_retweet', False)},
words AS (SELECT DISTINCT status_id, unnest(string_split_regex(lower(text), '[^\\p{{L}}\\p{{N}}_]+')) AS word
          FROM posts),
by_name AS (SELECT h."user", w.status_id FROM words w JOIN handles h ON lower(h."user") = w.word
            WHERE w.word <> ''),
own AS (SELECT DISTINCT screen_name AS "user", status_id FROM timeline WHERE screen_name IS NOT NULL),
by_reply AS (SELECT o."user", p.status_id FROM posts p JOIN own o ON p.reply_to_status_id = o.status_id
             WHERE o."user" IN (SELECT "user" FROM handles)),
m AS (SELECT * FROM by_name UNION SELECT * FROM by_reply),
{_FORWARD_CURSOR},
b AS (SELECT m.* FROM m LEFT JOIN cur c ON m."user" = c."user"
      WHERE c.cursor IS NULL OR CAST(m.status_id AS DECIMAL(20,0)) > c.cursor),
k AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY {_ID} DESC) <= 18000)
SELECT k."user", k.status_id, p."user" AS author, p.created_at, p.text FROM k JOIN posts p ON k.status_id = p.status_id
"""

CONFORM_COLUMNS_SQL = f"SELECT user_id, screen_name AS \"user\", created_at, status_id, favorite_count, retweet_count, text FROM timeline"

ORIGINAL_POSTS_SQL = "SELECT * FROM timeline WHERE is_retweet = false AND reply_to_status_id IS NULL"

MATURE_POSTS_SQL = f"SELECT * FROM timeline WHERE created_at <= {_MATURE}"

SCRAPE_STAMP_SQL = """
SELECT status_id, fetched_at,
  timezone('UTC', date_trunc('minute', timezone('UTC', fetched_at) + INTERVAL 30 SECOND) - INTERVAL 2 MINUTE) AS stamp
FROM timeline
"""

INIT_LOG_STATE_SQL = f"{CONFORM_COLUMNS_SQL.replace(' FROM timeline', '')}, {_PENDING} FROM timeline"

WRITE_TIMELINE_CACHE_SQL = f"""
WITH {_posts_cte(f'''SELECT * FROM timeline WHERE screen_name IS NOT NULL AND NOT is_retweet
  AND reply_to_status_id IS NULL AND created_at <= {_MATURE}''', False)}
SELECT {_TIMELINE} FROM posts
"""

REPLY_COUNTS_FROM_THREADS_SQL = """
WITH ids AS (SELECT DISTINCT status_id FROM timeline),
r AS (SELECT reply_to_status_id AS target, count(DISTINCT status_id) AS n FROM timeline
      WHERE reply_to_status_id IS NOT NULL GROUP BY 1)
SELECT ids.status_id, coalesce(r.n, 0) AS reply_count FROM ids LEFT JOIN r ON ids.status_id = r.target
"""
