"""Token counts against the tokenizer itself, with chunks small enough that made-up texts need many."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from replyscope.llm.byte_tokens import ByteEncoder
from replyscope.llm.token_counts import TOKENIZER, count_tokens
from tests.llm.helpers import documents, words

ODD = [None, "", " ", "It's  DON'T\tstop\n\nnow ", "<|endoftext|> x  <|endoftext|>y<|endoft", "Ünḯ é ﬁ ǅ İ \x1c\x85\xa0 !\x1c!", "日本語 テスト 👩‍👩‍👧", "x" * 900, " " * 700]


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def random_texts(n: int, longest: int) -> list[str]:
    r = random.Random(3)
    pools = ["  \n\t'sdltmrev<|>endoftext09.,!?éß¼ª\xa0\x85\x1c", " \nabc日本👩‍é́<|endoftext|>", [" <|endoftext|>", "  ", "\n", "a", "'ll", "!"]]
    return ["".join(r.choice(pools[i % 3]) for _ in range(r.randrange(1, longest))) for i in range(n)]


def test_ids_by_word_equal_ids_of_the_text():
    texts = [t or "" for t in ODD] + random_texts(3000, 60)
    for plain_specials in (False, True):
        tokenizer = Tokenizer.from_file(path())
        tokenizer.encode_special_tokens = plain_specials
        for text, ids in zip(texts, ByteEncoder(path(), plain_specials).encode(texts)):
            assert memoryview(ids).cast("I").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_spliced_chunks_count_like_whole_texts(spark):
    texts = ODD + [words(n, n) for n in (1, 200, 3000)] + random_texts(150, 1500)
    texts += [words(100, 5) + "y" * 4000 + words(100, 6), words(60, 7) + " " * 3000 + "<|endoftext|>" * 40]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id % 3 = 0")).repartition(3)
    tokenizer = Tokenizer.from_file(path())
    for chunk, overlap in ((128, 48), (1 << 15, 1 << 9)):
        found = count_tokens(docs.withColumnRenamed("lang", "row").withColumnRenamed("source", "seam"), chunk=chunk, overlap=overlap).collect()
        expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]
        assert sorted(map(tuple, found)) == sorted(expected + expected[::3])


def test_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["one two", "three"]).selectExpr("IF(doc_id = 0, NULL, doc_id) AS doc_id", "text")
    assert {(r["id"], r["n_tokens"]) for r in count_tokens(docs, chunk=4, overlap=2).collect()} == {(None, 2), (1, 1)}
    assert count_tokens(docs.where("false")).collect() == []
