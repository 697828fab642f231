"""Streaming jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replyscope.config import DEFAULT
from replyscope.sources.tables import Tables, table_glob
from replyscope.streaming.decision_stream import DecisionStream, run_decision_stream
from replyscope.streaming.ingest_stream import IngestStream, run_ingest_stream
from replyscope.workspace import new_run_dir

# A batch costs several jobs, so a table of many part files is read some at a time.
FILES_PER_BATCH = 256


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the timeline as a stream and score each original post once it is mature and readable."""
    t = Tables(spark, data_dir)
    out = new_run_dir(spark, "stream_ingest")
    stream = IngestStream(out, t.reply_pages, t.score_log, t.accounts, DEFAULT)
    return run_ingest_stream(spark, table_glob(data_dir, "timeline"), stream, f"{out}/checkpoint", FILES_PER_BATCH)


def stream_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log as a stream and run one decision cycle per batch over the carried log."""
    t = Tables(spark, data_dir)
    out = new_run_dir(spark, "stream_decisions")
    stream = DecisionStream(out, t.accounts, t.account_info, t.receipts, DEFAULT)
    return run_decision_stream(spark, table_glob(data_dir, "score_log"), stream, f"{out}/checkpoint", FILES_PER_BATCH)
