"""Lexical ranking against a plain scoring of every document for every item, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from replyscope.llm import lexical
from replyscope.llm.lexical import BallTree, Best, Sparse, rank_documents
from tests.llm.helpers import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected(texts: dict[int, str | None], items: list[str | None], top: int) -> list[tuple]:
    docs = {i: c for i, t in texts.items() if (c := terms(t))}
    n_docs, n_terms = len(docs), sum(c.total() for c in docs.values())
    df = Counter(t for c in docs.values() for t in c)
    rows = []
    for k, item in enumerate(items):
        scores = []
        for i, found in docs.items():
            m = 100 - 50 + (50 * found.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * found[t] // (1000 * found[t] + 20 * m)) for t in terms(item) if found[t])
            if score > 0:
                scores.append((-score, i))
        rows += [(k, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return rows


def text(r: random.Random, n: int) -> str:
    return r.choice([" ", ", ", "\n"]).join(r.choice(["É", "é", "W", "w", "日"]) + str(int(r.paretovariate(0.6)) % 900) for _ in range(n))


def test_ranking_equals_plain_scoring(spark, monkeypatch):
    r = random.Random(9)
    texts = [text(r, r.randrange(1, 80)) for _ in range(1500)] + [None, "", " .,- ", text(r, 20_000)]
    texts += texts[:40] * 3
    items = [text(r, 30) for _ in range(25)] + [None, "", "absentterm", texts[7], texts[7]]
    docs = documents(spark, texts).withColumnRenamed("lang", "score").withColumnRenamed("source", "item").repartition(3)
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    right = expected(dict(enumerate(texts)), items, 50)
    assert sorted(map(tuple, rank_documents(docs, table).collect())) == right
    monkeypatch.setattr(lexical, "ITEMS_PER_PASS", 11)
    assert sorted(map(tuple, rank_documents(docs, table, top=3).collect())) == expected(dict(enumerate(texts)), items, 3)


def test_empty_tables_null_ids_and_repeated_rows(spark):
    docs = documents(spark, ["a b", "a b", "c"]).selectExpr("IF(doc_id = 0, NULL, 7) AS doc_id", "text")
    items = spark.createDataFrame([(None, "a"), (1, "x")], "item_id long, text string")
    found = rank_documents(docs.union(docs), items).collect()
    assert [(r["item_id"], r["rank"], r["id"]) for r in sorted(found, key=lambda r: r["rank"])] == [(None, 1, 7), (None, 2, 7), (None, 3, None), (None, 4, None)]
    assert rank_documents(docs.where("false"), items).collect() == []
    assert rank_documents(docs, items.where("false")).collect() == []


def test_search_leaves_hopeless_balls_closed():
    r = np.random.default_rng(2)
    topic = np.repeat(np.arange(32), 128)
    values = r.integers(300_000, 900_000, (len(topic), 8))
    docs = Sparse(np.arange(len(topic) + 1) * 8, (topic[:, None] * 8 + np.arange(8)).ravel(), values.ravel())
    item = Sparse(np.array([0, 8]), np.arange(8), np.full(8, math.sqrt(5000)))
    tree = BallTree(docs, np.full(256, math.sqrt(5000)), item)
    opened, weights, best = [], np.where(np.arange(256) < 8, 5000, 0), Best(20)
    best.ids = np.arange(len(topic))
    add = best.add
    best.add = lambda score, rows: (opened.append(len(rows)), add(score, rows))
    tree.search(0, weights, best)
    scores = docs.dot(weights)
    assert best.id.tolist() == np.lexsort((best.ids, -scores))[:20].tolist()
    assert sum(opened) < len(topic) / 4
