"""Table schemas and column lists."""

from __future__ import annotations

from pyspark.sql import types as T

TIMELINE_COLS = [
    "user_id", "user", "created_at", "status_id", "favorite_count", "retweet_count", "text",
]
BASE_COLS = TIMELINE_COLS + ["reply_count", "ratio", "timestamp_scrape"]
STATE_COLS = ["considered", "posted", "status_id_post", "text_post", "timestamp_post"]
LOG_COLS = BASE_COLS + STATE_COLS

RAW_TIMELINE_COLS = [
    "user_id", "screen_name", "created_at", "status_id", "favorite_count", "retweet_count",
    "text", "is_retweet", "reply_to_status_id", "fetched_at",
]

LOG_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status_id", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("timestamp_scrape", T.TimestampType()),
    T.StructField("considered", T.IntegerType()),
    T.StructField("posted", T.IntegerType()),
    T.StructField("status_id_post", T.StringType()),
    T.StructField("text_post", T.StringType()),
    T.StructField("timestamp_post", T.TimestampType()),
])

TIMELINE_SCHEMA = T.StructType([LOG_SCHEMA[c] for c in TIMELINE_COLS])

# The log as written by streaming jobs, one folder per micro-batch.
BATCHED_LOG_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

RAW_TIMELINE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status_id", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("reply_to_status_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

REPLY_PAGES_SCHEMA = T.StructType([
    T.StructField("status_id", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

OWN_POSTS_SCHEMA = T.StructType(
    [f for f in RAW_TIMELINE_SCHEMA if f.name != "fetched_at"]
    + [
        T.StructField("quoted_user_id", T.StringType()),
        T.StructField("quoted_screen_name", T.StringType()),
        T.StructField("quoted_status_id", T.StringType()),
        T.StructField("activity", T.StringType()),
    ]
)

RECEIPTS_SCHEMA = T.StructType([
    T.StructField("status_id", T.StringType()),
    T.StructField("status_id_post", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("employer", T.StringType()),
    T.StructField("category1", T.StringType()),
    T.StructField("category2", T.StringType()),
    T.StructField("user_tone", T.StringType()),
    T.StructField("audience_tone", T.StringType()),
    T.StructField("toscrape", T.IntegerType()),
    T.StructField("topost", T.IntegerType()),
])

ACCOUNT_INFO_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("list", T.StringType()),
])

PROFILES_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("account_created_at", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TONES_SCHEMA = T.StructType([
    T.StructField("tone", T.StringType()),
    T.StructField("mood", T.StringType()),
])

OUTBOX_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("status_id", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("text_post", T.StringType()),
])

TABLE_SCHEMAS = {
    "timeline": RAW_TIMELINE_SCHEMA,
    "reply_pages": REPLY_PAGES_SCHEMA,
    "score_log": LOG_SCHEMA,
    "own_posts": OWN_POSTS_SCHEMA,
    "receipts": RECEIPTS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "account_info": ACCOUNT_INFO_SCHEMA,
    "profiles": PROFILES_SCHEMA,
    "tones": TONES_SCHEMA,
}

# Required columns per table kind, checked when a table is loaded.
REQUIRED_COLUMNS = {
    "log": LOG_COLS,
    "timeline": TIMELINE_COLS,
    "user": ["user", "category1", "category2", "user_tone", "audience_tone", "toscrape", "topost"],
    "user_info": ["user", "followers_count", "statuses_count", "name", "description", "list"],
    "tone": ["tone", "mood"],
}
