"""Run parameters and fixed values shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

UTC = timezone.utc

# Reply count recorded when a post page cannot be read.
FAILED_REPLY_COUNT = -42
# status_id_post recorded when delivering an announcement failed.
NOT_POSTED = "-42"
# Prefix of the element id that holds a post's reply count on its page.
REPLY_COUNT_ELEMENT_PREFIX = "profile-tweet-action-reply-count-aria-"
# Base of post permalinks.
POST_URL_BASE = "https://twitter.com/"
# Maximum announcement length in characters.
MAX_MESSAGE_CHARS = 280
# Start of an announcement as published by the announcing account.
ANNOUNCEMENT_PREFIX = "Congratulations"

# Mood of each tone label; labels not listed (such as "informative") have none.
MOOD_BY_TONE = {
    "debate": "negative",
    "mockery": "negative",
    "negative": "negative",
    "fun": "positive",
    "sarcastic": "positive",
    "supportive": "positive",
    "positive": "positive",
    "neutral": "neutral",
    "unknown": "neutral",
}


@dataclass(frozen=True)
class Params:
    """Settings of one run.  ``now`` is fixed per run; nothing reads the clock."""

    now: datetime = datetime(2024, 6, 1, tzinfo=UTC)
    lag_hours: float = 12.0
    first_fetch: int = 100
    backfill_fetch: int = 100
    min_pending: int = 10
    cooldown_hours: float = 23.0
    reach_min_frac: float = 0.0001
    ratio_good_ceiling: float = 0.25
    stamp_resolution_min: int = 1
    reply: bool = True
    quote: bool = False
    retweet: bool = False
    favorite: bool = True
    post: bool = True
    message_zone: str = "UTC"
    mention_cap: int = 18000
    own_status_cap: int = 3200
    own_favorite_cap: int = 3000
    announcement_prefixes: tuple[str, ...] = field(default=(ANNOUNCEMENT_PREFIX,))

    @property
    def mature_cutoff(self) -> datetime:
        return self.now - timedelta(hours=self.lag_hours)

    @property
    def cooldown_cutoff(self) -> datetime:
        return self.now - timedelta(hours=self.cooldown_hours)

    def with_(self, **changes) -> "Params":
        from dataclasses import replace

        return replace(self, **changes)


DEFAULT = Params()
# The strict-volume variant of the eligibility gates: a 23-row volume gate and no cooldown.
AS_WRITTEN = Params(min_pending=23, cooldown_hours=0.0)
