"""Each job against its reference SQL, on a regular and on an irregular data folder."""

from __future__ import annotations

import pytest

from replyscope.jobs import accounts, analysis, decisions, ingest, logs, streams
from tests.compare import assert_same_rows
from tests.conftest import data_root, duckdb_for

PAIRS = {
    "posts_per_account": (analysis.posts_per_account, analysis.POSTS_PER_ACCOUNT_SQL),
    "distinct_values": (analysis.distinct_values, analysis.DISTINCT_VALUES_SQL),
    "count_share": (analysis.count_share, analysis.COUNT_SHARE_SQL),
    "reach_share_pivot": (analysis.reach_share_pivot, analysis.REACH_SHARE_PIVOT_SQL),
    "share_histogram": (analysis.share_histogram, analysis.SHARE_HISTOGRAM_SQL),
    "account_profile": (analysis.account_profile, analysis.ACCOUNT_PROFILE_SQL),
    "account_ratio_trend": (analysis.account_ratio_trend, analysis.ACCOUNT_RATIO_TREND_SQL),
    "profile_long_wide": (analysis.profile_long_wide, analysis.PROFILE_LONG_WIDE_SQL),
    "account_leaderboard": (analysis.account_leaderboard, analysis.ACCOUNT_LEADERBOARD_SQL),
    "metric_log_histogram": (analysis.metric_log_histogram, analysis.METRIC_LOG_HISTOGRAM_SQL),
    "cadence_trend_linear": (analysis.cadence_trend_linear, analysis.CADENCE_TREND_LINEAR_SQL),
    "column_share": (analysis.column_share, analysis.COLUMN_SHARE_SQL),
    "rank_within_account": (analysis.rank_within_account, analysis.RANK_WITHIN_ACCOUNT_SQL),
    "top_post": (analysis.top_post, analysis.TOP_POST_SQL),
    "head_foot": (analysis.head_foot, analysis.HEAD_FOOT_SQL),
    "pending_posts": (decisions.pending_posts, decisions.PENDING_POSTS_SQL),
    "pending_backlog_age": (decisions.pending_backlog_age, decisions.PENDING_BACKLOG_AGE_SQL),
    "accounts_to_scrape": (decisions.accounts_to_scrape, decisions.ACCOUNTS_TO_SCRAPE_SQL),
    "accounts_to_post": (decisions.accounts_to_post, decisions.ACCOUNTS_TO_POST_SQL),
    "attach_reach": (decisions.attach_reach, decisions.ATTACH_REACH_SQL),
    "reach_flags": (decisions.reach_flags, decisions.REACH_FLAGS_SQL),
    "eligible_candidates": (decisions.eligible_candidates, decisions.ELIGIBLE_CANDIDATES_SQL),
    "eligible_candidates_as_written": (decisions.eligible_candidates_as_written,
                                       decisions.ELIGIBLE_CANDIDATES_AS_WRITTEN_SQL),
    "pick_winner": (decisions.pick_winner, decisions.PICK_WINNER_SQL),
    "non_winners": (decisions.non_winners, decisions.NON_WINNERS_SQL),
    "past_announcements": (decisions.past_announcements, decisions.PAST_ANNOUNCEMENTS_SQL),
    "last_post": (decisions.last_post, decisions.LAST_POST_SQL),
    "history_extremes": (decisions.history_extremes, decisions.HISTORY_EXTREMES_SQL),
    "message_kind": (decisions.message_kind, decisions.MESSAGE_KIND_SQL),
    "compose_message": (decisions.compose_message, decisions.COMPOSE_MESSAGE_SQL),
    "compose_message_as_written": (decisions.compose_message_as_written, decisions.COMPOSE_MESSAGE_AS_WRITTEN_SQL),
    "action_outbox": (decisions.action_outbox, decisions.ACTION_OUTBOX_SQL),
    "decision_cycle": (decisions.decision_cycle, decisions.DECISION_CYCLE_SQL),
    "daily_cycle": (decisions.daily_cycle, decisions.DAILY_CYCLE_SQL),
    "delivery_report": (decisions.delivery_report, decisions.DELIVERY_REPORT_SQL),
    "announcement_gaps": (decisions.announcement_gaps, decisions.ANNOUNCEMENT_GAPS_SQL),
    "merge_decisions": (decisions.merge_decisions, decisions.MERGE_DECISIONS_SQL),
    "worst_ratio_per_account": (ingest.worst_ratio_per_account, ingest.WORST_RATIO_PER_ACCOUNT_SQL),
    "ingest_cycle": (ingest.ingest_cycle, ingest.INGEST_CYCLE_SQL),
    "backfill_cycle": (ingest.backfill_cycle, ingest.BACKFILL_CYCLE_SQL),
    "append_log": (ingest.append_log, ingest.APPEND_LOG_SQL),
    "account_set_diff": (ingest.account_set_diff, ingest.ACCOUNT_SET_DIFF_SQL),
    "split_failed_counts": (ingest.split_failed_counts, ingest.SPLIT_FAILED_COUNTS_SQL),
    "extract_reply_counts": (ingest.extract_reply_counts, ingest.EXTRACT_REPLY_COUNTS_SQL),
    "timeline_initial": (ingest.timeline_initial, ingest.TIMELINE_INITIAL_SQL),
    "timeline_since": (ingest.timeline_since, ingest.TIMELINE_SINCE_SQL),
    "timeline_until": (ingest.timeline_until, ingest.TIMELINE_UNTIL_SQL),
    "mention_search": (ingest.mention_search, ingest.MENTION_SEARCH_SQL),
    "conform_columns": (ingest.conform_columns, ingest.CONFORM_COLUMNS_SQL),
    "original_posts": (ingest.original_posts, ingest.ORIGINAL_POSTS_SQL),
    "mature_posts": (ingest.mature_posts, ingest.MATURE_POSTS_SQL),
    "scrape_stamp": (ingest.scrape_stamp, ingest.SCRAPE_STAMP_SQL),
    "init_log_state": (ingest.init_log_state, ingest.INIT_LOG_STATE_SQL),
    "write_timeline_cache": (ingest.write_timeline_cache, ingest.WRITE_TIMELINE_CACHE_SQL),
    "reply_counts_from_threads": (ingest.reply_counts_from_threads, ingest.REPLY_COUNTS_FROM_THREADS_SQL),
    "stream_ingest": (streams.stream_ingest, ingest.STREAM_INGEST_SQL),
    "last_scrape": (logs.last_scrape, logs.LAST_SCRAPE_SQL),
    "first_scrape": (logs.first_scrape, logs.FIRST_SCRAPE_SQL),
    "mature_snapshot": (logs.mature_snapshot, logs.MATURE_SNAPSHOT_SQL),
    "normalize_types": (logs.normalize_types, logs.NORMALIZE_TYPES_SQL),
    "score_ratio": (logs.score_ratio, logs.SCORE_RATIO_SQL),
    "time_parts": (logs.time_parts, logs.TIME_PARTS_SQL),
    "post_links": (logs.post_links, logs.POST_LINKS_SQL),
    "dedupe_by_time_bucket": (logs.dedupe_by_time_bucket, logs.DEDUPE_BY_TIME_BUCKET_SQL),
    "dedupe_max_replies": (logs.dedupe_max_replies, logs.DEDUPE_MAX_REPLIES_SQL),
    "reconcile_log": (logs.reconcile_log, logs.RECONCILE_LOG_SQL),
    "import_log_csv": (logs.import_log_csv, logs.IMPORT_LOG_CSV_SQL),
    "read_dimension_csv": (logs.read_dimension_csv, logs.READ_DIMENSION_CSV_SQL),
    "check_log_invariants": (logs.check_log_invariants, logs.CHECK_LOG_INVARIANTS_SQL),
    "check_unique_key": (logs.check_unique_key, logs.CHECK_UNIQUE_KEY_SQL),
    "check_row_counts": (logs.check_row_counts, logs.CHECK_ROW_COUNTS_SQL),
    "account_moods": (accounts.account_moods, accounts.ACCOUNT_MOODS_SQL),
    "rebuild_tone_table": (accounts.rebuild_tone_table, accounts.REBUILD_TONE_TABLE_SQL),
    "refresh_user_info": (accounts.refresh_user_info, accounts.REFRESH_USER_INFO_SQL),
    "own_activity": (accounts.own_activity, accounts.OWN_ACTIVITY_SQL),
    "retraction_outbox": (accounts.retraction_outbox, accounts.RETRACTION_OUTBOX_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def get(folder):
        if folder not in cons:
            cons[folder] = duckdb_for(data_root() / folder)
        return cons[folder]

    return get


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, duck, name, folder):
    job, sql = PAIRS[name]
    result = job(spark, str(data_root() / folder))
    expected = duck(folder).execute(sql).df()
    assert_same_rows(result, expected, f"{name}@{folder}")
