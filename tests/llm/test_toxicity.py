"""The classifier chain on held-out texts. Labels and the words that earn them are made up."""

from __future__ import annotations

import random

import numpy as np

from replyscope.llm.toxicity import classify_toxicity
from tests.llm.helpers import documents, words

CATEGORIES = {"rude": "rude = 1", "toxic": "toxic = 1"}


def labelled(n: int) -> tuple[list[str], list[tuple[int, int]]]:
    r = random.Random(7)
    texts, marks = [], []
    for i in range(n):
        w = words(r.randrange(20, 400), i, 300).split()
        rude, toxic = r.random() < 0.3, r.random() < 0.2
        for insult, on in (("grumblor", rude), ("Snarkwit", toxic)):
            if on:
                w.insert(r.randrange(len(w)), insult + r.choice(["", "s", "ish", "eria"]))
        texts.append(" ".join(w))
        marks.append((int(rude), int(toxic)))
    return texts, marks


def test_held_out_texts(spark):
    texts, marks = labelled(1500)
    docs = documents(spark, texts + [None, ""]).repartition(4)
    labels = spark.createDataFrame([(i, *m) for i, m in enumerate(marks[:1000])] + [(0, *marks[0]), (1200, None, 1)], "doc_id long, rude int, toxic int")
    got = {r["id"]: (r["rude"], r["toxic"]) for r in classify_toxicity(docs, labels, CATEGORIES).collect()}
    assert len(got) == 1502
    right = np.array([[(p > 0.5) == bool(m) for p, m in zip(got[i], marks[i])] for i in range(1000, 1500)])
    assert right.mean(axis=0).min() > 0.99
    assert got[1500] == got[1501] and max(got[1500]) < 0.5


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, rude int, toxic int")
    (row,) = classify_toxicity(documents(spark, ["some text"]), labels, CATEGORIES).collect()
    assert row["toxic"] < 0.01
    assert classify_toxicity(documents(spark, []), labels, CATEGORIES).collect() == []
