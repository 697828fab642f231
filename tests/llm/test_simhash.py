"""SimHash groups against fingerprints and all-pairs links worked out one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from replyscope.llm.simhash import fingerprints_of, near_fingerprints, simhash_groups
from tests.llm.helpers import documents, words


def slow_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def slow_groups(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


ODD = [None, "", " \t\n", "one", "Two  WORDS", "É Ünïcode stays\x0bword", "a b c", "a b c", "A\tB\rc ", "x " * 5000, "\x1cnot blank\x85", "tail\n"]


def test_fingerprints_match_a_plain_version():
    texts = ODD + [words(n, n) for n in (2, 3, 4, 50, 700)]
    got = fingerprints_of(pa.array(texts))
    assert got.tolist() == [slow_fingerprint(t) for t in texts]
    assert fingerprints_of(pa.array(texts).slice(3, 4)).tolist() == [slow_fingerprint(t) for t in texts[3:7]]


def test_all_links_within_three_bits_are_found(spark):
    r = random.Random(5)
    values = set()
    for _ in range(60):
        seed = r.getrandbits(64)
        values.add(seed)
        for _ in range(6):
            block = r.choice([None, 0, 16, 32, 48])
            places = r.sample(range(64), r.randint(1, 5)) if block is None else [block + k for k in r.sample(range(16), 3)]
            values.add(seed ^ sum(1 << p for p in places))
    prints = {int(np.uint64(v).view(np.int64)): v for v in values}
    df = spark.createDataFrame([(k,) for k in prints], "fingerprint long")
    links = near_fingerprints(df).collect()
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    expected = slow_groups(prints)
    assert {i: find(i) for i in prints} == {i: min(j for j in prints if expected[j] == expected[i]) for i in prints}


def test_groups_of_documents(spark):
    base = words(400, 1).split()
    near = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 400, 40)]
    texts = ODD + [" ".join(base)] * 3 + near + [words(60, s) for s in range(2, 30)]
    docs = documents(spark, texts).repartition(7)
    got = {r["id"]: (r["fingerprint"], r["component_id"]) for r in simhash_groups(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: v[0] % 2**64 for i, v in got.items()} == prints
    assert {i: v[1] for i, v in got.items()} == slow_groups(prints)


def test_empty_table(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
