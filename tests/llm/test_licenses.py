"""Licence notices found in documents against a search of every notice at every place."""

from __future__ import annotations

import re

from replyscope.llm.licenses import NOTICES, find_notices
from tests.llm.helpers import documents, words


def runs(text: str | None) -> list[tuple[str, ...]]:
    w = [x for x in re.split(r"[\x00-/:-@\[-`{-\x7f]+", (text or "").lower()) if x]
    return [tuple(w[i : i + 5]) for i in range(len(w) - 4)]


def test_every_notice_is_found_and_no_other(spark):
    texts: list[str | None] = [None, "", "MIT License", words(500, 1), "Released under the MIT License." * 3]
    for k, notice in enumerate(NOTICES.values()):
        w = notice.split()
        texts.append(words(37 * k, k) + "\n" + notice.upper() + "\n" + words(11 * k, 50 + k))
        texts.append(words(300, 90 + k) + " " + " ".join(w[:-1]) + " instead " + words(9, k))
        texts.append(" ".join(w[: len(w) // 2]) + " " + words(80, k))
    expected = set()
    for i, t in enumerate(texts):
        held = set(runs(t))
        for name, notice in NOTICES.items():
            own = set(runs(notice))
            if len(own & held) >= 0.8 * len(own):
                expected.add((i, name))
    found = find_notices(documents(spark, texts).repartition(3)).collect()
    assert {(r["id"], r["license"]) for r in found} == expected
    assert len(found) == len(expected) >= len(NOTICES) + 3
    assert all(0.8 <= r["containment"] <= 1 for r in found)


def test_without_documents_or_notices(spark):
    assert find_notices(documents(spark, [])).collect() == []
    assert find_notices(documents(spark, [NOTICES["BSD"]]), {"short": "too few words"}).collect() == []
