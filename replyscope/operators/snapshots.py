"""Per-account snapshots of the log: the ingest cursors and the last announcement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.config import Params
from replyscope.functions import status_num, id_num, is_blank
from replyscope.operators.ranking import best_row
from replyscope.schemas import LOG_COLS

NEWEST = [("created_at", "desc"), (status_num, "desc"), ("timestamp_scrape", "desc"), ("reply_count", "desc")]
OLDEST = [("created_at", "asc"), (status_num, "asc"), ("timestamp_scrape", "asc"), ("reply_count", "asc")]


def _rows(log: DataFrame) -> list[str]:
    return [c for c in LOG_COLS if c != "user"]


def last_scrape(log: DataFrame) -> DataFrame:
    """Forward cursor: each account's newest row with a ratio."""
    scored = log.filter(F.col("ratio").isNotNull())
    return best_row(scored, ["user"], NEWEST, _rows(log)).select(*LOG_COLS)


def first_scrape(log: DataFrame) -> DataFrame:
    """Backfill cursor: each account's oldest row with a ratio."""
    scored = log.filter(F.col("ratio").isNotNull())
    return best_row(scored, ["user"], OLDEST, _rows(log)).select(*LOG_COLS)


def last_post(log: DataFrame) -> DataFrame:
    """Each account's newest row (by post time) that carries announcement text."""
    announced = log.filter(~is_blank("text_post"))
    order = [("created_at", "desc"), (id_num("status_id"), "desc"), ("timestamp_post", "desc")]
    return best_row(announced, ["user"], order, _rows(log)).select(*LOG_COLS)


def mature_snapshot(log: DataFrame, params: Params, lag_hours: float = 24.0) -> DataFrame:
    """The forward cursor rebuilt from rows at least ``lag_hours`` old."""
    cutoff = params.with_(lag_hours=lag_hours).mature_cutoff
    return last_scrape(log.filter(F.col("created_at") <= F.lit(cutoff)))
