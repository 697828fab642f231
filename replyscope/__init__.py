"""Engagement analytics for tracked social-media accounts, built on Spark.

Posts are scored by their replies relative to their likes and reposts; the
score log keeps every scored post with its decision state; the decision cycle
picks each account's most contested pending post and describes it against the
account's announcement history; the analysis jobs profile reach, cadence and
trend across all accounts at once.

Every operator is a ``DataFrame -> DataFrame`` transformation.  Network reads
are replaced by landed tables and network writes by outbox tables.
"""

from replyscope.config import Params

__all__ = ["Params"]
