"""CSV log and dimension files: exact text on export, typed log on import."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from replyscope.operators.quality import CheckFailed
from replyscope.schemas import LOG_COLS
from replyscope.sources import log_csv
from tests.helpers import accounts_df, log_df, log_row

UTC_TIME = datetime(2024, 5, 2, 3, 4, 5, 678000)


def tricky_log(spark):
    # Made-up post texts that exercise CSV quoting.
    return log_df(spark, [
        log_row(status_id="1874718666663133184", user_id="987654", text='a, "quoted" post\nwith a newline 🔥',
                ratio=float("inf"), fav=0, reply=3),
        log_row(status_id="123456", text=None, text_post=None, considered=None),
        log_row(status_id="999", text="", ratio=0.1 + 0.2, text_post="Congratulations @x, well\n done"),
    ])


def test_export_writes_prefixed_ids_iso_times_and_inf(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    log_csv.write_log_csv(tricky_log(spark), path)
    rows = {r.status_id: r for r in log_csv.read_csv_text(spark, path, LOG_COLS).collect()}
    first = rows["x1874718666663133184"]
    assert first.user_id == "x987654"
    assert first.text == 'a, "quoted" post\nwith a newline 🔥'
    assert first.ratio == "Inf"
    assert first.created_at.endswith("Z") and "T" in first.created_at
    assert rows["x123456"].text is None and rows["x123456"].considered is None
    assert float(rows["x999"].ratio) == 0.1 + 0.2


def test_import_restores_typed_log(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    log = tricky_log(spark)
    log_csv.write_log_csv(log, path)
    back = {r.status_id: r for r in log_csv.read_log_csv(spark, path).collect()}
    assert back["1874718666663133184"].ratio == float("inf")
    assert back["1874718666663133184"].user_id == "987654"
    assert back["123456"].text_post == "" and back["123456"].considered == 0 and back["123456"].text is None
    assert back["999"].text_post == "Congratulations @x, well\n done"
    assert back["999"].ratio == 0.1 + 0.2


def test_append_mode_and_missing_file(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    log = tricky_log(spark)
    log_csv.write_log_csv(log, path)
    log_csv.write_log_csv(log, path, mode="append")
    assert log_csv.read_log_csv(spark, path).count() == 6
    assert log_csv.read_log_csv(spark, path + "-absent", optional=True).count() == 0
    with pytest.raises(Exception):
        log_csv.read_log_csv(spark, path + "-absent")


def test_import_requires_columns(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    log_csv.write_log_csv(tricky_log(spark).drop("ratio"), path)
    with pytest.raises(CheckFailed):
        log_csv.read_log_csv(spark, path)


def test_dimension_round_trip_keeps_spaces_and_nulls(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/accounts"
    acc = accounts_df(spark, ["trailing ", "a,b", 'q"uote'])
    log_csv.write_dimension_csv(acc, path)
    back = log_csv.read_accounts_csv(spark, path)
    assert sorted(r.user for r in back.collect()) == sorted(["trailing ", "a,b", 'q"uote'])
    assert all(r.employer is None and r.toscrape == 1 for r in back.collect())
