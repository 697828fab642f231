"""Local quadratic smooth and kernel density against a brute-force NumPy version."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from replyscope.operators.analytics import cadence_trend_linear, cadence_trend_loess, reply_time_density
from replyscope.schemas import RAW_TIMELINE_SCHEMA


def brute_loess(x, y, grid_size=80, span=0.75):
    n = len(x)
    q = int(np.floor(span * n))
    grid = np.linspace(x.min(), x.max(), grid_size)
    out = []
    for g in grid:
        dist = np.abs(x - g)
        d = np.sort(dist)[q - 1] if q > 0 else 0.0
        if d <= 0:
            out.append(None)
            continue
        w = np.where(dist < d, (1 - (dist / d) ** 3) ** 3, 0.0)
        u = x - g
        if len(set(x[w > 0])) < 3:
            out.append(None)
            continue
        a = np.vstack([np.ones_like(u), u, u * u]).T
        coef = np.linalg.solve(a.T @ (w[:, None] * a), a.T @ (w * y))
        out.append(coef[0])
    return grid, out


def test_loess_matches_formula(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.uniform(0, 23, 60), 1)
    y = np.round(0.2 + 0.01 * x + rng.normal(0, 0.05, 60), 5)
    pts = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = sorted(cadence_trend_loess(pts).collect(), key=lambda r: r.grid_index)
    grid, want = brute_loess(x, y)
    assert len(got) == 80
    for r, g, w in zip(got, grid, want):
        assert abs(r.x - g) < 1e-9
        if w is None:
            assert r.fitted is None
        else:
            assert abs(r.fitted - w) < 1e-6


def test_linear_fit_and_degenerate_case(spark):
    pts = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)], "x double, y double")
    r = cadence_trend_linear(pts).first()
    slope, intercept = np.polyfit([1, 2, 3], [2, 4, 6.5], 1)
    assert r.n == 3 and abs(r.slope - slope) < 1e-9 and abs(r.intercept - intercept) < 1e-9
    assert abs(r.r2 - np.corrcoef([1, 2, 3], [2, 4, 6.5])[0, 1] ** 2) < 1e-9
    one = cadence_trend_linear(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")).first()
    assert one.n == 2 and one.slope is None and one.r2 is None


def replies(spark, secs, base=datetime(2024, 3, 1, tzinfo=timezone.utc)):
    rows = [("1", "a", base + timedelta(seconds=int(s)), str(1000 + i), 1, 0, "t", False, "77", base)
            for i, s in enumerate(secs)]
    rows += [("1", "a", base, "5", 1, 0, "t", False, None, base)]
    return spark.createDataFrame(rows, RAW_TIMELINE_SCHEMA), base.timestamp() + np.asarray(secs, float)


@pytest.mark.parametrize("shape", ["even", "few far from many", "repeated"])
def test_density_matches_formula(spark, shape):
    rng = np.random.default_rng(5)
    secs = {"even": np.sort(rng.integers(0, 90 * 86400, 300)),
            "few far from many": np.r_[0, rng.integers(4_000_000, 4_000_900, 600), 7_000_000, 9_000_001],
            "repeated": np.repeat(rng.integers(0, 10**6, 40), 9)}[shape]
    timeline, x = replies(spark, secs)
    got = sorted(reply_time_density(timeline).collect(), key=lambda r: r.grid_index)
    n = len(x)
    iqr = np.percentile(x, 75) - np.percentile(x, 25)
    h = 0.9 * min(np.std(x, ddof=1), iqr / 1.34) * n ** -0.2
    grid = np.linspace(x.min(), x.max(), 512)
    want = [np.sum(np.exp(-0.5 * ((g - x) / h) ** 2)) / (np.sqrt(2 * np.pi) * n * h) for g in grid]
    assert len(got) == 512
    for r, g, w in zip(got, grid, want):
        assert abs(r.x - g) < 1e-3
        assert abs(r.density - w) <= 1e-9 * max(w, 1e-300) + 1e-18


def test_density_of_one_time_and_of_none(spark):
    timeline, x = replies(spark, [5, 5, 5])
    got = reply_time_density(timeline).collect()
    assert len(got) == 512 and {r.x for r in got} == {x[0]}
    h = 0.9 * x[0] * 3 ** -0.2
    assert all(abs(r.density * h * np.sqrt(2 * np.pi) - 1) < 1e-9 for r in got)
    assert reply_time_density(replies(spark, [])[0]).collect() == []
