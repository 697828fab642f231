"""Benchmark items found in documents against a search of every item in every document."""

from __future__ import annotations

import random
import re

import pytest

from replyscope.llm import decontaminate
from replyscope.llm.decontaminate import find_items, hash_functions
from tests.llm.helpers import documents, words


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = re.findall(r"[^\W_]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


@pytest.mark.parametrize("per_pass", [decontaminate.ITEMS_PER_PASS, 7])
def test_matches_a_plain_search(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", per_pass)
    r = random.Random(1)
    items = [words(n, 100 + n) for n in (5, 6, 7, 9, 12, 15, 17, 30, 33, 60, 64, 65, 130, 300)] + [None, "", "four words are few"]
    texts: list[str | None] = [None, "", items[3], words(3000, 1)]
    for k, item in enumerate(items[:14]):
        w = item.split()
        texts.append(words(r.randrange(3000), 200 + k) + " " + item.upper().replace(" ", ", ") + " " + words(r.randrange(900), 300 + k))
        w[len(w) // 2] = "changed"
        texts.append(words(r.randrange(900), 400 + k) + " " + " ".join(w) + " " + words(r.randrange(900), 500 + k))
        texts.append(words(50, 600 + k) + " " + " ".join(w[: len(w) // 2]))
    expected = {}
    for i, t in enumerate(texts):
        held = shingles(t)
        for j, item in enumerate(items):
            own = shingles(item)
            if own and len(own & held) >= 0.8 * len(own):
                expected[i, j] = len(own & held) / len(own)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, id string")
    got = {(r["id"], r["item_id"]): r["containment"] for r in find_items(documents(spark, texts).repartition(3), table).collect()}
    assert got == pytest.approx(expected)
    assert len(got) >= 20


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_items(documents(spark, [words(20, 1)]), items).collect() == []
    assert find_items(documents(spark, []), items).collect() == []


def test_low_shares_of_an_item_are_found_too(spark):
    assert hash_functions(64, 0.3) > 64
    items = [words(64, 100 + k) for k in range(60)]
    texts = [words(400, 200 + k) + " " + " ".join(item.split()[:28]) + " " + words(400, 300 + k) for k, item in enumerate(items)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_items(documents(spark, texts), table, containment=0.3)
    assert sorted((r["id"], r["item_id"]) for r in found.collect()) == [(k, k) for k in range(60)]
