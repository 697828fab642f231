"""Packing: token ids against the tokenizer itself, and sequences that hold every piece once."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from replyscope.llm.packing import Packer, pack_documents, pack_pieces, token_bytes
from tests.llm.helpers import documents, words

FILE = "word_bpe_49k.json"
ODD = [None, "", " ", "It's  DON'T\tstop\n\nnow", "<|endoftext|> x<|startoftext|>y", "Ünḯ é ﬁ ǅ İ", "a b c\x85d\x1ce\x0bf", "12345 3.14 ,,, --", "日本語 テスト 👩‍👩‍👧", "x" * 3000]


def plain_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_by_word_equal_ids_of_the_text():
    r = random.Random(2)
    pool = " \t\n'sdltermve<|>endoftext09.,!?éßñ́ͅ ΣσςİI-_"
    texts = [t or "" for t in ODD] + ["".join(r.choice(pool) for _ in range(r.randrange(1, 60))) for _ in range(600)]
    latin = [c for c in map(chr, range(1, 256))] + list(" '' '' stdmrevl AZ")
    texts += ["".join(r.choice(latin) for _ in range(r.randrange(1, 60))) for _ in range(3000)]
    found = token_bytes(texts, os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packing_documents(spark):
    texts = ODD + [words(n, n) for n in (1, 2, 700, 2500)] + ["same text"] * 30
    rows = pack_documents(documents(spark, texts).repartition(3)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids, at = [*plain_ids(text), 0], 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r["piece"])):
            piece = np.array(ids[at : at + 2048], "<u4")
            assert (r["piece"], r["start"], r["length"], r["ids_crc32"]) == (k, at, len(piece), zlib.crc32(piece.tobytes()))
            at += len(piece)
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
    assert len(by_sequence) == -(-sum(r["length"] for r in rows) // 2048)


def test_crossing_finds_a_full_packing():
    r = random.Random(11)
    sizes = []
    for _ in range(60):
        cuts = sorted(r.sample(range(1, 100), 2))
        sizes += [cuts[0], cuts[1] - cuts[0], 100 - cuts[1]]
    packer = Packer(sizes, 100, 1)
    best = packer.evolve([])
    assert sorted(i for g in best for i in g) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in g) <= 100 for g in best)
    child = packer.cross(best, packer.best_fit([], list(range(len(sizes)))))
    assert sorted(i for g in child for i in g) == list(range(len(sizes)))
    assert len(best) <= 61


def test_other_columns_and_empty_tables(spark):
    table = spark.createDataFrame([(5, 2048, "a", 1), (6, 1, None, 2), (6, 1, None, 2)], "id long, length long, shard string, size int")
    rows = pack_pieces(table).collect()
    assert sorted((r["id"], r["offset"]) for r in rows) == [(5, 0), (6, 0), (6, 1)]
    assert pack_documents(documents(spark, [])).collect() == []
