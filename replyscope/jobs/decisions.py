"""Jobs that choose, describe and record announcements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.config import AS_WRITTEN, DEFAULT, NOT_POSTED, Params
from replyscope.functions import id_num
from replyscope.operators import decisions as ops
from replyscope.operators import snapshots
from replyscope.operators.quality import enforce_row_counts, enforce_unique_key
from replyscope.operators.ranking import best_row
from replyscope.plans import decide as plan
from replyscope.plans import ingest as ingest_plan
from replyscope.sources.log_store import LogVersion
from replyscope.sources.tables import Tables, table_path
from replyscope.workspace import RunRecord, new_run_dir


def pending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows still waiting for a decision."""
    return ops.pending_posts(Tables(spark, data_dir).score_log)


def accounts_to_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts switched on for ingest."""
    return ops.accounts_to_scrape(Tables(spark, data_dir).accounts)


def accounts_to_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts switched on for announcements that have log rows."""
    t = Tables(spark, data_dir)
    return ops.accounts_to_post(t.accounts, t.score_log)


def attach_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged observation's engagement and replies, raw and per follower."""
    t = Tables(spark, data_dir)
    return ops.attach_reach(t.score_log, t.account_info, "left")


def reach_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for observations whose engagement or replies per follower reach the threshold."""
    t = Tables(spark, data_dir)
    return ops.reach_flags(t.score_log, t.account_info, DEFAULT.reach_min_frac)


def eligible_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows of accounts passing the volume, cooldown and reach gates."""
    t = Tables(spark, data_dir)
    return ops.eligible_candidates(t.score_log, t.accounts, t.account_info, DEFAULT)


def eligible_candidates_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict-volume variant of the gates: 23 pending rows and no cooldown."""
    t = Tables(spark, data_dir)
    return ops.eligible_candidates(t.score_log, t.accounts, t.account_info, AS_WRITTEN)


def pick_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's highest-ratio pending row."""
    return ops.pick_winner(ops.pending_posts(Tables(spark, data_dir).score_log))


def non_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows other than each account's winner."""
    return ops.non_winners(Tables(spark, data_dir).score_log)


def past_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's best pending post with its earlier announced posts."""
    return ops.past_announcements(Tables(spark, data_dir).score_log)


def history_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and previous announced ratio per account."""
    return ops.history_extremes(Tables(spark, data_dir).score_log)


def last_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-post snapshot."""
    return snapshots.last_post(Tables(spark, data_dir).score_log)


def message_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's winning pending post classified against its history."""
    log = Tables(spark, data_dir).score_log
    return ops.message_kind(log, ops.pick_winner(ops.pending_posts(log)), DEFAULT)


def compose_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's announcement text."""
    log = Tables(spark, data_dir).score_log
    kinds = ops.message_kind(log, ops.pick_winner(ops.pending_posts(log)), DEFAULT)
    return ops.compose_message(kinds, DEFAULT)


def compose_message_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The announcement text in the variant that reads the record low from the highest announced row."""
    log = Tables(spark, data_dir).score_log
    kinds = ops.message_kind(log, ops.pick_winner(ops.pending_posts(log)), DEFAULT, as_written=True)
    return ops.compose_message(kinds, DEFAULT)


def action_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery outbox for this cycle's winners, written keyed by post and action.

    The small per-account plan (winner, message, deliverability) is stored
    first, so the message text is computed once and never re-derived
    inside a filter.
    """
    t = Tables(spark, data_dir)
    out = new_run_dir(spark, "outbox")
    rows = t.score_log.dropDuplicates()

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    eligible = store(ops.eligible_candidates(rows, t.accounts, t.account_info, DEFAULT), "eligible")
    stored = store(plan.account_plan(rows, eligible, None, DEFAULT, materialize=store), "account_plan")
    outbox = ops.action_outbox(stored.select("user", "status_id", "text_post", "too_long"), DEFAULT)
    outbox.write.mode("overwrite").partitionBy("action").parquet(f"{out}/outbox")
    return spark.read.parquet(f"{out}/outbox").select("user", "status_id", "seq", "action", "text_post")


def delivery_updates(receipts: DataFrame) -> DataFrame:
    """Successful deliveries as state updates: the latest attempt per post."""
    ok = receipts.filter(F.col("status_id_post") != NOT_POSTED)
    latest = best_row(ok, ["status_id"], [("attempted_at", "desc"), (id_num("status_id_post"), "desc")],
                      ["status_id_post"])
    return latest.select(
        "status_id", F.lit(1).alias("considered"), F.lit(1).alias("posted"), "status_id_post",
        F.lit(None).cast("string").alias("text_post"), F.lit(None).cast("timestamp").alias("timestamp_post"))


def merge_decisions(spark: SparkSession, data_dir: str, how: str = "left", verify: bool = True) -> DataFrame:
    """The log with delivery results merged into its state columns."""
    t = Tables(spark, data_dir)
    updates = delivery_updates(t.receipts)
    if verify:
        enforce_unique_key(updates, ["status_id"], "delivery updates")
    merged = ops.merge_decisions(t.score_log, updates, how=how)
    if verify and how == "left":
        enforce_row_counts(merged, t.score_log, equal=True, what="merged log")
    return merged


def pending_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: pending posts by age at run time, to size the announcement backlog."""
    return ops.pending_backlog_age(Tables(spark, data_dir).score_log, DEFAULT)


def announcement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per announcing account: announcements and hours between successive ones."""
    return ops.announcement_gaps(Tables(spark, data_dir).score_log)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: announcement delivery attempts, failures and delivered posts."""
    t = Tables(spark, data_dir)
    return ops.delivery_report(t.score_log, t.receipts)


def decision_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision cycle; writes the changed rows, the last-post snapshot and the outbox, and reads the new log."""
    t = Tables(spark, data_dir)
    out = new_run_dir(spark, "decision")
    log = LogVersion.landed(spark, table_path(data_dir, "score_log"))
    log = plan.run_decision(log, t.accounts, t.account_info, t.receipts, DEFAULT, out).log
    log.save(f"{out}/version")
    return log.read()


def daily_cycle(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The scheduled daily run: forward ingest, then one decision cycle over the grown log.

    A day starts from the log that the day before left. Running a day again takes in what has landed
    since, and its log and announcements replace those of the first run.
    """
    t, runs = Tables(spark, data_dir), RunRecord(spark, "daily", data_dir)
    out, before = new_run_dir(spark, "daily"), runs.before(params.now)
    log = LogVersion.load(spark, f"{before}/version") if before else LogVersion.landed(spark, table_path(data_dir, "score_log"))
    log = ingest_plan.run_ingest(t.timeline, t.reply_pages, log, t.accounts, params, f"{out}/ingest").log
    log = plan.run_decision(log, t.accounts, t.account_info, t.receipts, params, f"{out}/decision").log
    log = log.compacted(f"{out}/merged")
    log.save(f"{out}/version")
    runs.record(params.now, out)
    return log.read()


# Reference SQL (DuckDB, tables registered as views under their names, session zone UTC).

_LOG_COLUMNS = ("user_id", "user", "created_at", "status_id", "favorite_count", "retweet_count", "text",
                "reply_count", "ratio", "timestamp_scrape", "considered", "posted", "status_id_post",
                "text_post", "timestamp_post")
_ID = "CAST(status_id AS DECIMAL(20,0))"
# Remaining ties go to the largest remaining column values, in log column order.
_WINNER_ORDER = (f"ratio DESC, created_at DESC, {_ID} DESC, timestamp_scrape DESC, reply_count DESC, "
                 "user_id DESC NULLS LAST, status_id DESC, favorite_count DESC NULLS LAST, "
                 "retweet_count DESC NULLS LAST, text DESC NULLS LAST, considered DESC NULLS LAST, "
                 "posted DESC NULLS LAST, status_id_post DESC NULLS LAST, text_post DESC NULLS LAST, "
                 "timestamp_post DESC NULLS LAST")

PENDING_POSTS_SQL = "SELECT * FROM score_log WHERE considered = 0 AND posted = 0"

ACCOUNTS_TO_SCRAPE_SQL = 'SELECT DISTINCT "user" FROM accounts WHERE toscrape = 1'

ACCOUNTS_TO_POST_SQL = """
SELECT DISTINCT "user" FROM accounts WHERE topost = 1 AND "user" IN (SELECT "user" FROM score_log)
"""

_FRAC = """CASE WHEN {f} IS NULL THEN NULL WHEN {f} = 0 THEN CASE WHEN {x} > 0 THEN 'inf'::DOUBLE END
  ELSE {x} / {f} END"""

ATTACH_REACH_SQL = f"""
SELECT s.status_id, s."user", i.followers_count,
  s.favorite_count + s.retweet_count AS ratio_den, s.reply_count AS ratio_num,
  {_FRAC.format(f='i.followers_count', x='(s.favorite_count + s.retweet_count)')} AS ratio_den_frac,
  {_FRAC.format(f='i.followers_count', x='s.reply_count')} AS ratio_num_frac
FROM score_log s LEFT JOIN account_info i ON s."user" = i."user"
"""

REACH_FLAGS_SQL = f"""
SELECT status_id, "user", ratio_den_frac, ratio_num_frac,
  CAST(ratio_den_frac >= 0.0001 AS INTEGER) AS ratio_den_exc,
  CAST(ratio_num_frac >= 0.0001 AS INTEGER) AS ratio_num_exc
FROM ({ATTACH_REACH_SQL})
"""


def _eligible_sql(min_pending: int, cooldown_hours: int) -> str:
    return f"""
WITH rows AS (SELECT DISTINCT * FROM score_log),
pend AS (SELECT * FROM rows WHERE considered = 0 AND posted = 0
         AND "user" IN (SELECT "user" FROM accounts WHERE topost = 1)),
q AS (SELECT "user" FROM pend GROUP BY "user" HAVING count(*) >= {min_pending}
      EXCEPT SELECT "user" FROM rows WHERE posted = 1
        AND timestamp_post > TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL {cooldown_hours} HOUR)
SELECT p.* FROM pend p JOIN q ON p."user" = q."user" JOIN account_info i ON p."user" = i."user"
WHERE {_FRAC.format(f='i.followers_count', x='(p.favorite_count + p.retweet_count)')} >= 0.0001
"""


ELIGIBLE_CANDIDATES_SQL = _eligible_sql(10, 23)
ELIGIBLE_CANDIDATES_AS_WRITTEN_SQL = _eligible_sql(23, 0)

PICK_WINNER_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM score_log WHERE considered = 0 AND posted = 0 AND ratio IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY {_WINNER_ORDER}) = 1
"""

_SAME_ROW = " AND ".join(f'p."{c}" IS NOT DISTINCT FROM w."{c}"' for c in _LOG_COLUMNS)

NON_WINNERS_SQL = f"""
WITH w AS ({PICK_WINNER_SQL}),
p AS (SELECT * FROM score_log WHERE considered = 0 AND posted = 0)
SELECT p.* FROM p LEFT JOIN w ON p."user" = w."user"
WHERE w.status_id IS NULL OR NOT ({_SAME_ROW})
"""

PAST_ANNOUNCEMENTS_SQL = f"""
WITH c AS ({PICK_WINNER_SQL}),
a AS (SELECT DISTINCT * FROM score_log WHERE posted = 1)
SELECT c.status_id AS candidate_status_id, a."user", a.status_id, a.ratio, a.created_at, a.timestamp_post
FROM a JOIN c ON a."user" = c."user" WHERE a.status_id <> c.status_id
"""

LAST_POST_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM score_log WHERE text_post IS NOT NULL AND text_post <> '')
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY created_at DESC, {_ID} DESC,
  timestamp_post DESC NULLS LAST) = 1
"""

HISTORY_EXTREMES_SQL = f"""
WITH h AS (SELECT * FROM score_log WHERE posted = 1 AND ratio IS NOT NULL),
hi AS (SELECT "user", ratio AS hi_ratio, timestamp_post AS hi_time FROM h
       QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY ratio DESC, created_at, {_ID},
         timestamp_post NULLS LAST) = 1),
lo AS (SELECT "user", ratio AS lo_ratio, timestamp_post AS lo_time FROM h
       QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY ratio, created_at, {_ID},
         timestamp_post NULLS LAST) = 1),
lp AS ({LAST_POST_SQL})
SELECT hi."user", hi_ratio, hi_time, lo_ratio, lo_time, lp.ratio AS prev_ratio, lp.timestamp_post AS prev_time
FROM hi JOIN lo ON hi."user" = lo."user" LEFT JOIN lp ON hi."user" = lp."user"
"""


def _message_kind_sql(winners: str, rows: str, as_written: bool = False) -> str:
    """Kinds of the winners in the CTE ``winners`` against history in ``rows``."""
    lo = "hi_ratio" if as_written else "lo_ratio"
    return f"""
w AS ({winners}),
h AS (SELECT s.* FROM ({rows}) s JOIN w ON s."user" = w."user"
      WHERE s.posted = 1 AND s.ratio IS NOT NULL AND s.status_id <> w.status_id),
hi AS (SELECT "user", ratio AS hi_ratio, timestamp_post AS hi_time FROM h
       QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY ratio DESC, created_at, {_ID},
         timestamp_post NULLS LAST) = 1),
lo AS (SELECT "user", ratio AS lo_ratio, timestamp_post AS lo_time FROM h
       QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY ratio, created_at, {_ID},
         timestamp_post NULLS LAST) = 1),
latest AS (SELECT "user", ratio AS l_ratio, timestamp_post AS l_time FROM h
       QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY timestamp_post DESC NULLS LAST, {_ID} DESC) = 1),
nh AS (SELECT "user", count(*) AS n FROM h GROUP BY "user"),
lp AS (SELECT "user", status_id AS lp_sid, ratio AS lp_ratio, timestamp_post AS lp_time
       FROM (SELECT DISTINCT * FROM ({rows}) WHERE text_post IS NOT NULL AND text_post <> '')
       QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY created_at DESC, {_ID} DESC,
         timestamp_post DESC NULLS LAST) = 1),
k0 AS (
  SELECT w."user", w.status_id, w.ratio, hi_ratio, hi_time, {lo} AS lo_ratio, lo_time,
    CASE WHEN lp_sid IS NULL THEN NULL WHEN lp_sid = w.status_id THEN l_ratio ELSE lp_ratio END AS prev_ratio,
    CASE WHEN lp_sid IS NULL THEN NULL WHEN lp_sid = w.status_id THEN l_time ELSE lp_time END AS prev_time,
    coalesce(nh.n, 0) AS n_hist
  FROM w LEFT JOIN hi ON w."user" = hi."user" LEFT JOIN lo ON w."user" = lo."user"
  LEFT JOIN latest ON w."user" = latest."user" LEFT JOIN nh ON w."user" = nh."user"
  LEFT JOIN lp ON w."user" = lp."user"),
k AS (
  SELECT *, CASE WHEN n_hist = 0 THEN 'first' WHEN ratio < 0.25 THEN 'encourage'
    WHEN ratio < lo_ratio THEN 'low' WHEN ratio > hi_ratio THEN 'high'
    WHEN ratio < prev_ratio THEN 'lower' ELSE 'higher' END AS kind
  FROM k0),
kinds AS (
  SELECT "user", status_id, ratio, kind,
    CASE WHEN kind = 'low' THEN lo_ratio WHEN kind = 'high' THEN hi_ratio END AS record_ratio,
    CASE WHEN kind = 'low' THEN lo_time WHEN kind = 'high' THEN hi_time END AS record_time,
    prev_ratio, prev_time
  FROM k)"""


def _fixed(x: str, digits: int) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'NA' WHEN {x} = 'inf'::DOUBLE THEN 'Inf' "
            f"ELSE printf('%.{digits}f', {x}) END")


def _when(t: str) -> str:
    return f"coalesce(strftime(timezone('UTC', {t}), '%I:%M %p, %m/%d/%Y'), 'NA')"


_HEAD = f"""'Congratulations @' || "user" || ' on your ratio of ' || {_fixed('ratio', 3)} || '!'"""

_COMPOSE = f"""
messages AS (
  SELECT "user", status_id, ratio, kind, text_post, length(text_post) > 280 AS too_long FROM (
    SELECT *, CASE
      WHEN kind = 'first' THEN {_HEAD} || ' This is the first time I''ve scored you. Be aware of your ratio with future tweets! '
      WHEN kind = 'encourage' THEN 'You''ve been doing a good job with keeping your ratio low since the last time I tweeted about you (at ' || {_when('prev_time')} || '). Keep it up! '
      WHEN kind IN ('low', 'high') THEN {_HEAD} || ' This ratio breaks your previous all-time ' || upper(kind) || ' (' || {_fixed('record_ratio', 2)} || ' at ' || {_when('record_time')} || ')! '
      ELSE {_HEAD} || ' This ratio is ' || upper(kind) || ' than the one (' || {_fixed('prev_ratio', 3)} || ') I tweeted about last (at ' || {_when('prev_time')} || ')! '
    END AS text_post FROM kinds))"""

MESSAGE_KIND_SQL = f"WITH {_message_kind_sql(PICK_WINNER_SQL, 'SELECT * FROM score_log')} SELECT * FROM kinds"
COMPOSE_MESSAGE_SQL = (
    f"WITH {_message_kind_sql(PICK_WINNER_SQL, 'SELECT * FROM score_log')}, {_COMPOSE} SELECT * FROM messages")
COMPOSE_MESSAGE_AS_WRITTEN_SQL = (
    f"WITH {_message_kind_sql(PICK_WINNER_SQL, 'SELECT * FROM score_log', as_written=True)}, {_COMPOSE} "
    "SELECT * FROM messages")

_ELIGIBLE_WINNERS = f"""
SELECT * FROM ({ELIGIBLE_CANDIDATES_SQL}) WHERE ratio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY {_WINNER_ORDER}) = 1"""

ACTION_OUTBOX_SQL = f"""
WITH {_message_kind_sql(_ELIGIBLE_WINNERS, 'SELECT DISTINCT * FROM score_log')}, {_COMPOSE}
SELECT "user", status_id, 1 AS seq, 'favorite' AS action, NULL AS text_post FROM messages WHERE NOT too_long
UNION ALL
SELECT "user", status_id, 2 AS seq, 'reply' AS action, text_post FROM messages WHERE NOT too_long
"""

_SAME_ELIGIBLE = " AND ".join(f'r."{c}" IS NOT DISTINCT FROM e."{c}"' for c in _LOG_COLUMNS)
_SAME_WINNER = " AND ".join(f'r."{c}" IS NOT DISTINCT FROM m."w_{c}"' for c in _LOG_COLUMNS)

DECISION_CYCLE_SQL = f"""
WITH {_message_kind_sql(_ELIGIBLE_WINNERS, 'SELECT DISTINCT * FROM score_log')}, {_COMPOSE},
ok AS (
  SELECT m.text_post AS message, {", ".join(f'w."{c}" AS "w_{c}"' for c in _LOG_COLUMNS)}
  FROM messages m JOIN w ON m."user" = w."user"
  WHERE NOT m.too_long
    AND m.status_id NOT IN (SELECT status_id FROM receipts WHERE status_id_post = '-42')),
e AS (SELECT DISTINCT e.* FROM ({ELIGIBLE_CANDIDATES_SQL}) e WHERE e."user" IN (SELECT "w_user" FROM ok)),
rows AS (SELECT DISTINCT * FROM score_log),
flagged AS (
  SELECT r.*, e.status_id IS NOT NULL AS is_elig, m.message, ({_SAME_WINNER}) AS is_win
  FROM rows r
  LEFT JOIN e ON {_SAME_ELIGIBLE}
  LEFT JOIN ok m ON r."user" = m."w_user")
SELECT user_id, "user", created_at, status_id, favorite_count, retweet_count, text, reply_count, ratio,
  timestamp_scrape,
  CASE WHEN is_elig THEN 1 ELSE considered END AS considered,
  CASE WHEN is_elig AND is_win THEN 1 WHEN is_elig THEN 0 ELSE posted END AS posted,
  status_id_post,
  CASE WHEN is_elig AND is_win THEN message WHEN is_elig THEN '' ELSE text_post END AS text_post,
  CASE WHEN is_elig THEN TIMESTAMPTZ '2024-06-01 00:00:00+00' ELSE timestamp_post END AS timestamp_post
FROM flagged
"""

_DELIVERY_UPDATES = f"""
u AS (SELECT status_id, status_id_post FROM receipts WHERE status_id_post <> '-42'
      QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY attempted_at DESC,
        CAST(status_id_post AS DECIMAL(20,0)) DESC) = 1)"""

MERGE_DECISIONS_SQL = f"""
WITH {_DELIVERY_UPDATES}
SELECT s.user_id, s."user", s.created_at, s.status_id, s.favorite_count, s.retweet_count, s.text,
  s.reply_count, s.ratio, s.timestamp_scrape,
  CASE WHEN u.status_id IS NOT NULL THEN 1 ELSE s.considered END AS considered,
  CASE WHEN u.status_id IS NOT NULL THEN 1 ELSE s.posted END AS posted,
  coalesce(u.status_id_post, s.status_id_post) AS status_id_post, s.text_post, s.timestamp_post
FROM score_log s LEFT JOIN u ON s.status_id = u.status_id
"""


def _on_grown_log(sql: str) -> str:
    """A decision query run over the log grown by this cycle's ingest."""
    from replyscope.jobs.ingest import INGEST_CYCLE_SQL

    body = sql.strip()
    assert body.startswith("WITH ")
    grown = f"grown_log AS (SELECT * FROM score_log UNION ALL ({INGEST_CYCLE_SQL}))"
    return "WITH " + grown + ", " + body[len("WITH "):].replace("score_log", "grown_log")


DAILY_CYCLE_SQL = _on_grown_log(DECISION_CYCLE_SQL)

DELIVERY_REPORT_SQL = """
WITH owners AS (SELECT status_id, max("user") AS "user" FROM score_log GROUP BY status_id)
SELECT o."user", count(*) AS n_attempts, count(*) FILTER (WHERE r.status_id_post = '-42') AS n_failed,
  count(DISTINCT r.status_id) FILTER (WHERE r.status_id_post <> '-42') AS n_delivered_posts,
  max(r.attempted_at) AS last_attempt_at
FROM receipts r JOIN owners o ON r.status_id = o.status_id GROUP BY o."user"
"""

PENDING_BACKLOG_AGE_SQL = """
WITH p AS (
  SELECT DISTINCT * FROM score_log WHERE considered = 0 AND posted = 0),
a AS (SELECT "user", created_at,
        (epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00') - epoch_us(created_at)) / 3.6e9 AS h FROM p)
SELECT "user", count(*) AS n_pending,
  count(*) FILTER (WHERE h < 24) AS n_under_1d,
  count(*) FILTER (WHERE h >= 24 AND h < 168) AS n_1d_to_7d,
  count(*) FILTER (WHERE h >= 168 AND h < 720) AS n_7d_to_30d,
  count(*) FILTER (WHERE h >= 720) AS n_over_30d,
  min(created_at) AS oldest_pending_at
FROM a GROUP BY "user"
"""

ANNOUNCEMENT_GAPS_SQL = """
WITH a AS (
  SELECT "user", status_id, min(timestamp_post) AS announced_at FROM score_log
  WHERE posted = 1 AND timestamp_post IS NOT NULL GROUP BY ALL),
g AS (
  SELECT *, (epoch_us(announced_at) - epoch_us(lag(announced_at) OVER (PARTITION BY "user"
      ORDER BY announced_at, CAST(status_id AS DECIMAL(20,0))))) / 3.6e9 AS gap_h
  FROM a)
SELECT "user", count(*) AS n_announcements, min(announced_at) AS first_at, max(announced_at) AS last_at,
  avg(gap_h) AS mean_gap_hours, min(gap_h) AS min_gap_hours, max(gap_h) AS max_gap_hours
FROM g GROUP BY "user"
"""
