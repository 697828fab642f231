"""Removal of repeated strings against a version that compares every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from replyscope.llm import repeats
from replyscope.llm.arrays import text_bytes
from replyscope.llm.repeats import remove_repeats
from tests.llm.helpers import documents, words


def slow(texts: list[str | None], window: int = 400) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        covered = np.zeros(len(d) + 2, dtype=bool)
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                covered[i + 1 : i + window + 1] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~covered[1:-1]])
        out.append((len(d), int(covered.sum()), int((covered[1:] & ~covered[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts() -> list[str | None]:
    r = random.Random(3)
    base, other = words(300, 1), words(200, 2)
    texts = [None, "", "short", base, base, words(150, 9) + " " + base[200:640] + words(90, 10), "x" * 1500, "ab" * 450, "é" * 230 + other[:500], other]
    for size in (398, 399, 400, 401, 415, 656, 657, 900):
        texts.append(words(r.randrange(5, 90), size) + base[37 : 37 + size] + words(r.randrange(5, 90), size + 1))
    for k in range(12):
        at = r.randrange(0, 900)
        texts.append(base[:at] + f"#{k}#" + base[at + r.randrange(20) :])
    twice = words(120, 77)
    return texts + [twice + " between " + twice, words(2500, 5), words(2500, 5)[3000:9000]]


def test_long_texts_are_cut_between_windows(monkeypatch):
    texts = pa.array([words(900, 1), None, "short", words(30, 2) * 3, words(400, 3)])
    data, offsets = text_bytes(texts)
    whole = repeats.window_runs(data, offsets)
    monkeypatch.setattr(repeats, "_BLOCK", 700)
    parts = repeats.window_runs(data, offsets)
    assert len(parts[0]) > len(whole[0])
    for row, low, high, *_ in (whole, parts):
        starts = sorted((int(r), s) for r, a, b in zip(row, low, high) for s in range(a, b + 1))
        assert starts == [(r, s) for r, t in enumerate(texts.to_pylist()) for s in range(len(t or "") - 399)]


@pytest.mark.parametrize("window", [400, 240, 129])
def test_matches_a_plain_version(spark, window):
    texts = made_up_texts()
    got = {r["id"]: r for r in remove_repeats(documents(spark, texts).repartition(5), window=window).collect()}
    for i, (size, removed, spans, digest) in enumerate(slow(texts, window)):
        row = got[i]
        cut = sum(s["high"] - s["low"] for s in row["removed"])
        assert (len(row["kept"]) + cut, cut, len(row["removed"]), hashlib.sha256(row["kept"]).hexdigest()) == (size, removed, spans, digest), i


def test_repeated_and_null_ids(spark):
    text = words(100, 4)
    docs = spark.createDataFrame([(1, text), (1, text), (None, words(100, 5)), (None, words(100, 6)), (1, "b")], "doc_id long, text string")
    got = sorted((r["id"] or 0, len(r["kept"])) for r in remove_repeats(docs).collect())
    assert got == sorted([(0, len(words(100, 5))), (0, len(words(100, 6))), (1, 0), (1, 0), (1, 1)])


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
