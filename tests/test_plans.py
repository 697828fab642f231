"""Plan shape: no Python on the hot path, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from replyscope.jobs import analysis, decisions, ingest, logs
from tests.conftest import data_root

JOBS = [analysis.posts_per_account, analysis.account_leaderboard, analysis.reply_time_density,
        decisions.eligible_candidates, decisions.compose_message, decisions.pick_winner,
        ingest.worst_ratio_per_account, ingest.mention_search, ingest.timeline_since, logs.last_scrape,
        logs.dedupe_by_time_bucket]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    text = plan_text(job(spark, str(data_root() / "sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_scan_prunes_columns(spark):
    text = plan_text(logs.check_unique_key(spark, str(data_root() / "sf0.001")))
    assert "ReadSchema: struct<status_id:string>" in text


def test_maturity_filter_reaches_scan(spark):
    text = plan_text(ingest.mature_posts(spark, str(data_root() / "sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), LessThanOrEqual(created_at" in text


@pytest.mark.parametrize("job", [decisions.pick_winner, logs.last_scrape, logs.first_scrape,
                                 ingest.worst_ratio_per_account, decisions.history_extremes],
                         ids=lambda j: j.__name__)
def test_per_account_selection_is_an_aggregate_not_a_window(spark, job):
    text = plan_text(job(spark, str(data_root() / "sf0.001")))
    assert "Window" not in text
    assert "partial_max" in text


def test_consolidation_reduces_before_the_shuffle(spark):
    text = plan_text(ingest.timeline_initial(spark, str(data_root() / "sf0.001")))
    exchange = text.index("Exchange hashpartitioning(status_id")
    assert "partial_max" in text[exchange:]


def test_schema_checks_see_a_missing_column(spark, scratch_dir):
    from replyscope.jobs import logs as log_jobs
    from replyscope.operators.quality import CheckFailed

    src = data_root() / "sf0.001"
    folder = f"{scratch_dir}/missing-column"
    for name in ["timeline", "accounts", "account_info", "tones"]:
        spark.read.parquet(str(src / f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(str(src / "score_log.parquet")).drop("ratio").write.parquet(f"{folder}/score_log.parquet")
    with pytest.raises(CheckFailed):
        log_jobs.check_schema(spark, folder)
