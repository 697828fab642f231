"""Roles recovered from made-up transcripts, and block-wise search against one pass."""

from __future__ import annotations

import random

import numpy as np
import pytest

from replyscope.llm.chats import _chain, best_states, block_scores, learn_roles, parse_transcripts
from tests.llm.helpers import words

LABELLED = "conv_id long, line long, text string, role string, begins boolean"


def made_up_chats(n: int, first: int = 0) -> list[tuple]:
    r = random.Random(first)
    rows = []
    for c in range(first, first + n):
        names = r.choice([("User", "Assistant"), ("Human", "AI"), ("Q", "A")])
        at = 0
        for turn in range(r.randrange(2, 9)):
            role = turn % 2
            text = [words(r.randrange(3, 9), r.randrange(10**6)) + "?"] if not role else [words(r.randrange(15, 60), r.randrange(10**6)) + "." for _ in range(r.randrange(1, 5))]
            if r.random() > 0.1:
                text[0] = f"{names[role]}: {text[0]}"
            for k, t in enumerate(text):
                rows.append((c, at, t, ("user", "assistant")[role], k == 0))
                at += 1
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return learn_roles(spark.createDataFrame(made_up_chats(200), LABELLED))


@pytest.mark.parametrize("block_lines", [1 << 16, 4])
def test_held_out_transcripts(spark, model, block_lines):
    rows = made_up_chats(150, 1000)
    lines = spark.createDataFrame([row[:3] for row in rows] + [(9, 0, None), (9, None, "User: hi?"), (None, 1, "AI: yes.")], "conv_id long, line long, text string").repartition(4)
    got = {}
    for t in parse_transcripts(lines, model, block_lines=block_lines).collect():
        got[t["id"], t["turn"]] = (t["role"], t["text"])
        assert t["rendered"] == f"<|{t['role']}|>\n{t['text']}\n<|end|>"
    expected, turn = {}, -1
    for c, line, text, role, begins in rows:
        turn = 0 if line == 0 else turn + begins
        text = text.split(": ", 1)[-1]
        expected[c, turn] = (role, text if begins else expected[c, turn][1] + "\n" + text)
    right = sum(got.get(key) == value for key, value in expected.items())
    assert right > 0.97 * len(expected)
    assert got[9, 0] == ("user", "hi?") and got[None, 0] == ("assistant", "yes.")


def test_blocks_give_the_states_of_one_pass(model):
    r = np.random.default_rng(3)
    for _ in range(30):
        f = np.column_stack([r.integers(0, n, 23) for n in (4096, 16, 4, 3)])
        cuts = [0, 1, 7, 8, 20, 23]
        parts = [f[a:b] for a, b in zip(cuts, cuts[1:])]
        ends = _chain([block_scores(model, part, k == 0) for k, part in enumerate(parts)])
        joined = np.concatenate([best_states(model, part, ends[k - 1] if k else None, ends[k]) for k, part in enumerate(parts)])
        assert joined.tolist() == best_states(model, f, None, None).tolist()


def test_without_labelled_lines(spark):
    empty = spark.createDataFrame([], LABELLED)
    lines = spark.createDataFrame([("a", 0, "User: hello"), ("a", 1, "there")], "conv_id string, line long, text string")
    assert {r["role"] for r in parse_transcripts(lines, learn_roles(empty)).collect()} == {"unknown"}
    assert parse_transcripts(empty, learn_roles(empty)).collect() == []
