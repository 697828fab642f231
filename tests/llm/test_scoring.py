"""Language-model scores against counts made one by one, and on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from replyscope.llm import scoring
from replyscope.llm.scoring import Mix, score_texts
from tests.llm.helpers import documents


def made_up_texts(n: int) -> list[str | None]:
    r = random.Random(4)
    follows = {w: [f"t{r.randrange(60)}" for _ in range(3)] for w in (f"t{k}" for k in range(60))}
    texts = [None, "", "Rare WORDS\x0bhere", "rare"]
    for _ in range(n):
        w = ["t0"]
        for _ in range(r.randrange(1, 80)):
            w.append(r.choice(follows[w[-1]]) if w[-1] in follows and r.random() < 0.9 else f"t{int(r.paretovariate(0.7)) % 10**6}")
        texts.append(" ".join(w))
    return texts


@pytest.mark.parametrize("size", [scoring.BLOCK_BYTES, 3000])
def test_counts_and_base_score(spark, monkeypatch, size):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", size)
    monkeypatch.setattr(scoring, "RANGE_BYTES", size)
    texts = made_up_texts(400)
    part = F.when(F.col("doc_id") % 7 == 2, 2).when(F.col("doc_id") % 7 == 3, 1).otherwise(0)
    rows = {r["id"]: r for r in score_texts(documents(spark, texts).repartition(3), part).collect()}
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    c = Counter(w for i, t in enumerate(split) if i % 7 != 2 for w in t)
    total = sum(c.values())
    for i, t in enumerate(split):
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i % 7 == 2, len(t), sum(c[w] > 0 for w in t), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((c[w] + 1) / (total + len(c) + 1)) for w in t))
    held = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.9 * sum(r["base_score"] for r in held)
    assert all(r["score"] < 0 for r in rows.values())


def test_probabilities_add_up_and_contexts_help():
    r = np.random.default_rng(1)
    follow = r.dirichlet(np.full(30, 0.1), 30)
    seen, fresh = (np.array([r.multinomial(n, p) for p in follow]) for n in (360, 60))
    seen[5] = 0
    context, word = seen.sum(axis=1), seen.sum(axis=0)
    mix = Mix(int(word.sum()), 30, 0.99, np.array([0, *[0.9] * 9]))
    mixed = mix.follow(seen, context[:, None], word)
    assert mixed.sum(axis=1) + (1 - mix.weight(context)) * mix.alone(0) == pytest.approx(np.ones(30))
    assert (fresh * np.log(mixed)).sum() > (fresh * np.log(word / word.sum() + 1e-6)).sum()


@pytest.mark.parametrize("size", [scoring.BLOCK_BYTES, 3000])
def test_pairs_of_infrequent_words_count(spark, monkeypatch, size):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", size)
    monkeypatch.setattr(scoring, "RANGE_BYTES", size)
    r = random.Random(7)
    pairs = [(f"a{k}", f"b{k}") for k in range(3000)]
    texts = [" ".join(w for p in r.sample(pairs, 30) for w in p) for _ in range(700)]
    texts += [" ".join(f"a{k} b{k}" for k in range(50)), " ".join(f"a{k} b{k + 1}" for k in range(50))]
    part = F.when(F.col("doc_id") >= 700, 2).when(F.col("doc_id") % 7 == 3, 1).otherwise(0)
    usual, mixed_up = (x["score"] for x in score_texts(documents(spark, texts), part).where("held_out").orderBy("id").collect())
    assert usual > mixed_up + 50


def plain_scores(texts: list[str | None], part: list[int]) -> list[float]:
    """The same model from counts in dictionaries, with weights learned one held-out token at a time."""
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    steps = [list(zip([None, *t[:-1]], t)) for t in split]

    def counts(parts: tuple[int, ...]) -> tuple[Counter, Counter]:
        chosen = [t for t, p in zip(steps, part) if p in parts]
        return Counter(w for t in chosen for _, w in t), Counter(x for t in chosen for x in t)

    def learn(rows: list[tuple[float, float]]) -> float:
        weight = 0.5
        for _ in range(30):
            weight = sum(weight * a / (weight * a + (1 - weight) * b) for a, b in rows) / len(rows)
        return min(weight, 1 - 1e-6)

    (word, pair), (words, pairs) = counts((0,)), counts((0, 1))
    held, kinds = [x for t, p in zip(steps, part) if p == 1 for x in t], len(words)
    known = learn([(word[w] / word.total(), 1 / (kinds + 1)) for _, w in held])
    alone = {w: known * word[w] / word.total() + (1 - known) / (kinds + 1) for _, w in held}
    buckets: dict[int, list[tuple[float, float]]] = {}
    for b, w in held:
        buckets.setdefault(word[b].bit_length(), []).append((pair[b, w] / max(word[b], 1), alone[w]))
    weights = {k: learn(rows) if k else 0 for k, rows in buckets.items()}
    top = max(weights)

    def follow(b: str | None, w: str | None) -> float:
        weight = weights.get(min(words[b].bit_length(), top), 0.5)
        return weight * pairs[b, w] / max(words[b], 1) + (1 - weight) * (known * words[w] / words.total() + (1 - known) / (kinds + 1))

    return [sum(math.log10(follow(b, w)) for b, w in t) for t in steps]


def test_model_score_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 5000)
    texts = [*made_up_texts(300), "t1 t2 " * 20_000]
    texts += texts[5:8]
    part = [2 if i % 7 == 2 else int(i % 7 == 3) for i in range(len(texts))]
    column = F.when(F.col("doc_id") % 7 == 2, 2).when(F.col("doc_id") % 7 == 3, 1).otherwise(0)
    got = [r["score"] for r in score_texts(documents(spark, texts).repartition(3), column).orderBy("id").collect()]
    assert got == pytest.approx(plain_scores(texts, part), rel=0.003)


def test_nothing_to_learn_from(spark):
    (row,) = score_texts(documents(spark, ["a b"]), F.lit(2)).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)
    assert score_texts(documents(spark, []), F.lit(0)).collect() == []
