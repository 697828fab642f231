"""Properties: results do not depend on partitioning; number text always matches printf."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replyscope.functions import decimal_text
from replyscope.jobs import analysis, decisions, ingest
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.mark.parametrize("job", [decisions.pick_winner, decisions.decision_cycle, analysis.rank_within_account,
                                 analysis.posts_per_account, ingest.mention_search],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, job):
    folder = str(data_root() / "sf0.001")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = job(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(job(spark, folder), few, job.__name__)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1e6, allow_nan=False, allow_infinity=False), min_size=1,
                max_size=300),
       st.integers(min_value=0, max_value=5))
def test_decimal_text_is_printf(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(decimal_text("x", digits).alias("t")).collect()]
    want = [f"{v:.{digits}f}" for v in values]
    assert got == want, [(v, g, w) for v, g, w in zip(values, got, want) if g != w][:3]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 3)).map(lambda t: (t[0] * 10 + 5) / 10 ** (t[1] + 1)),
                min_size=1, max_size=200))
def test_decimal_text_on_decimal_ties(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (0, 1, 2, 3):
        got = [r.t for r in df.select(decimal_text("x", digits).alias("t")).collect()]
        assert got == [f"{v:.{digits}f}" for v in values]
    assert not any(math.isnan(v) for v in values)
