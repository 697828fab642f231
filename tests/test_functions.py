"""Column helpers: ratios, number text, stamps, time parts, links and page reading."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from replyscope.functions import (
    decimal_text,
    guarded_ratio,
    post_url,
    reply_count_from_html,
    scrape_stamp,
    search_string,
    selector,
    time_parts,
    utc_text,
)

UTC = timezone.utc


def test_guarded_ratio_never_nan(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (3, 4), (None, 1), (5, None)], "n long, d long")
    rows = df.select(guarded_ratio("n", "d").alias("a"), guarded_ratio("n", "d", 0).alias("b")).collect()
    assert [r.a for r in rows] == [float("inf"), None, 0.75, None, None]
    assert [r.b for r in rows] == [float("inf"), 0.0, 0.75, None, None]


def test_golden_ratios(spark):
    golden = [(172, 13, 16, 0.086486486), (19, 4, 18, 0.782608696), (6, 2, 3, 0.375), (5, 0, 8, 1.6),
              (0, 0, 1, float("inf")), (208, 71, 2240, 8.028673835)]
    df = spark.createDataFrame([g[:3] for g in golden], "f long, t long, r long")
    got = [r.x for r in df.select(guarded_ratio(F.col("r"), F.col("f") + F.col("t")).alias("x")).collect()]
    for value, (*_, want) in zip(got, golden):
        assert value == want or abs(value - want) < 1e-9


def test_decimal_text_matches_printf(spark):
    random.seed(7)
    values = [0.0625, 0.0005, 2.675, 1.0005, 0.025, 3 / 80, 0.125, 2.5, 0.0, 1e-9, 7 / 16, 1 / 2000]
    values += [(k * 10 + 5) / 10**4 for k in range(0, 3000)]
    values += [(k * 10 + 5) / 10**3 for k in range(0, 3000)]
    values += [random.randint(0, 5000) / random.randint(1, 5000) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", decimal_text("x", 3).alias("t3"), decimal_text("x", 2).alias("t2")).collect()
    bad = [(r.x, r.t3, r.t2) for r in rows if r.t3 != f"{r.x:.3f}" or r.t2 != f"{r.x:.2f}"]
    assert not bad, bad[:5]


def test_decimal_text_specials(spark):
    df = spark.createDataFrame([(float("inf"),), (None,), (12345.6789,)], "x double")
    assert [r.t for r in df.select(decimal_text("x", 3).alias("t")).collect()] == ["Inf", "NA", "12345.679"]


def test_scrape_stamp_rounds_then_steps_back(spark):
    times = [
        datetime(2024, 6, 1, 0, 0, 0, tzinfo=UTC),
        datetime(2024, 5, 31, 13, 5, 29, 999999, tzinfo=UTC),
        datetime(2024, 5, 31, 13, 0, 30, tzinfo=UTC),
        datetime(2024, 5, 31, 13, 1, 10, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [utc_text(scrape_stamp(F.col("ts")), "yyyy-MM-dd HH:mm").alias("s") for _ in [0]]
    out = [r.s for r in df.select(*got).collect()]
    assert out == ["2024-05-31 23:58", "2024-05-31 13:03", "2024-05-31 12:59", "2024-05-31 12:59"]


def test_scrape_stamp_coarser_grid_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(datetime(2024, 5, 31, 13, 0, 0, tzinfo=UTC),)], "ts timestamp")
    # res = 2 and minute 0: offset 2 * round_half_even(-1.5) = -4 minutes.
    out = df.select(utc_text(scrape_stamp(F.col("ts"), 2), "HH:mm").alias("s")).first().s
    assert out == "12:56"


def test_time_parts_are_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(datetime(2024, 3, 1, 2, 3, 4, tzinfo=UTC),), (None,)], "ts timestamp")
        rows = df.select(*time_parts(F.col("ts"), "x")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(rows[0]) == (2024, 3, 1, 2, 3, 4)
    assert tuple(rows[1]) == (None,) * 6


def test_links(spark):
    df = spark.createDataFrame([("Some One ", "123")], "user string, status_id string")
    r = df.select(post_url("user", "status_id").alias("u"), selector("status_id").alias("s"),
                  search_string("user").alias("q")).first()
    assert r.u == "https://twitter.com/Some One /status/123"
    assert r.s == "#profile-tweet-action-reply-count-aria-123"
    assert r.q == "@Some One  OR to:Some One  OR Some One "


def test_reply_count_from_html(spark):
    target = 'id="profile-tweet-action-reply-count-aria-123"'
    pages = [
        ("123", f'<span id="profile-tweet-action-reply-count-aria-999">5</span><span class="a" {target}> abc  3,600 abc</span>', 3600),
        ("123", None, -42),
        ("123", "", -42),
        ("123", '<span id="profile-tweet-action-reply-count-aria-1234">7</span>', -42),
        ("123", f"<span {target}> no digits </span>", -42),
        ("123", f"<span {target}>0 replies</span>", 0),
        ("123", "<span id='profile-tweet-action-reply-count-aria-123'>12</span>", 12),
    ]
    df = spark.createDataFrame([p[:2] for p in pages], "status_id string, html string")
    got = [r.n for r in df.select(reply_count_from_html("html", "status_id").alias("n")).collect()]
    assert got == [p[2] for p in pages]
