"""The ingest cycle: appending by cycle, reruns adding nothing, and incremental cursors."""

from __future__ import annotations

import tempfile

from replyscope.config import DEFAULT
from replyscope.operators.snapshots import last_scrape
from replyscope.plans import ingest as plan
from replyscope.sources.log_store import LogVersion
from replyscope.sources.tables import Tables, table_path
from tests.conftest import data_root


def test_rerun_adds_nothing_and_cursor_matches_full_pass(spark):
    folder = str(data_root() / "sf0.001")
    t = Tables(spark, folder)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = LogVersion.landed(spark, table_path(folder, "score_log"))
    first = plan.run_ingest(t.timeline, t.reply_pages, landed, t.accounts, DEFAULT, f"{out}/c1")
    n_first = first.new_rows.count()
    assert n_first > 0
    later = DEFAULT.with_(now=DEFAULT.now.replace(hour=6))
    second = plan.run_ingest(t.timeline, t.reply_pages, first.log, t.accounts, later, f"{out}/c2",
                             previous_cursor=first.cursor_path)
    grown = second.log.added()
    assert grown.count() == t.score_log.count() + n_first + second.new_rows.count()
    assert grown.groupBy("status_id").count().filter("count > 1").count() == \
        t.score_log.groupBy("status_id").count().filter("count > 1").count()
    incremental = sorted(spark.read.parquet(second.cursor_path).collect())
    full = sorted(last_scrape(grown).collect())
    assert incremental == full
    third = plan.run_ingest(t.timeline, t.reply_pages, second.log, t.accounts, later, f"{out}/c3")
    assert third.new_rows.count() == 0 and third.log == second.log
