"""Neighbours from one-bit codes against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from replyscope.llm import neighbours
from replyscope.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("group", [neighbours.GROUP_VECTORS, 300])
def test_recall_against_all_products(spark, monkeypatch, group):
    monkeypatch.setattr(neighbours, "GROUP_VECTORS", group)
    r = np.random.default_rng(2)
    x = (r.standard_normal((30, 48))[r.integers(0, 30, 1500)] + 0.6 * r.standard_normal((1500, 48))).astype(np.float32)
    x[7] = x[8] = x[40]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 48, [float("nan")] + [1.0] * 47, [float("inf")] + [1.0] * 47, [None] + [1.0] * 47]
    rows += [(2000 + 20 * i, v, None) for i, v in enumerate(odd)] + [(None, [1.0] * 48, None), (5000, [1.0, 2.0], None), (5001, [3.0, 1.0], None)]
    found = {}
    for row in nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(row["query_id"], {})[row["rank"]] = (row["id"], row["score"])
    assert found.pop(5000) == {1: (5001, 5.0)}
    assert set(found) == set(range(0, 1500, 20))
    exact = x.astype(float) @ x.astype(float).T
    hits = 0
    for q, got in found.items():
        order = [int(i) for i in np.lexsort((np.arange(1500), -exact[q])) if i != q][:20]
        assert sorted(got) == list(range(1, 21))
        assert [s for _, s in (got[k] for k in sorted(got))] == pytest.approx([exact[q, i] for i, _ in (got[k] for k in sorted(got))], rel=1e-12)
        hits += len({i for i, _ in got.values()} & set(order))
    assert hits >= 0.99 * 20 * len(found)


def test_few_and_no_rows(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    one = spark.createDataFrame([(0, [1.0, 2.0], "")], SCHEMA)
    assert nearest_vectors(one, F.lit(True)).collect() == []
