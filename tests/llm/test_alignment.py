"""Token alignment against a plain comparison of token ends, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from replyscope.llm import alignment
from replyscope.llm.alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, align_tokens, common_ends, score_links
from tests.llm.helpers import documents, words

ODD = [None, "", " ", "  ", "It's  DON'T\tstop\n\nnow ", "<|endoftext|> x<s>y</s> <0x41>", "a▁b", "Ünḯ é ﬁ \x1c\x85\xa0 \0", "日本語 テスト 👩‍👩‍👧", "x" * 900, " " * 700]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))


def plain_tokens(text: str) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]:
    """Ids and bytes by each library, one token at a time. A byte-level token has a letter for each of its bytes."""
    a, b = libraries()
    found = a.encode(" " + text, add_special_tokens=False)
    content, at, ids = (" " + text).encode(), 0, []
    for i, token in zip(found.ids, found.tokens):
        ids.append((i, content[at : at + len(token)]))
        at += len(token)
    assert at == len(content)
    pieces = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    return ids, pieces


def expected(texts: list[str | None]) -> list[tuple]:
    rows, counts, best = [], Counter(), Counter()
    for text in texts:
        a, b = plain_tokens(text) if text else ([], [])
        if b"".join(x for _, x in b) != (" " + (text or "")).encode():
            a, b = [], []
        ends = []
        for tokens in (a, b):
            at = 0
            ends.append({(at := at + len(x)): k for k, (_, x) in enumerate(tokens)})
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            x, y = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(str(t) for t, _ in a[i:x]) + "|" + ",".join(str(t) for t, _ in b[j:y]))
            links.append((a[x - 1][0], b[y - 1][0]))
            i, j = x, y
        counts.update(links)
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(i, a, b, len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), digest) for i, (a, b, x, digest) in enumerate(rows)]


def aligned(docs) -> list[tuple]:
    found = score_links(align_tokens(docs)).selectExpr("id", "n_a", "n_b", "size(links)", "n_best", "count_sum", "groups_sha256")
    return sorted(map(tuple, found.collect()))


def test_alignment_equals_a_plain_comparison(spark):
    r = random.Random(4)
    texts = ODD + [words(n, n) for n in (1, 40, 900)] + ["The quick brown foxes aren't jumping, über-lazily; 3.14 naïve rôles."]
    texts += ["".join(r.choice(" \n'sdle.,09éß日<>|") for _ in range(r.randrange(1, 80))) for _ in range(60)]
    texts += texts[-5:]
    docs = documents(spark, texts).withColumnRenamed("lang", "links").repartition(3)
    assert aligned(docs) == expected(texts)
    assert aligned(docs.where("false")) == []


def test_long_texts_are_cut_between_words(monkeypatch):
    r = random.Random(8)
    texts = ["".join(r.choice("  \n.ab cé") for _ in range(r.randrange(1, 400))) for _ in range(200)]
    aligner = alignment._aligner(BYTE_TOKENIZER, PIECE_TOKENIZER)
    whole = alignment.align_texts(aligner, texts)
    monkeypatch.setattr(alignment, "_SEGMENT", 20)
    monkeypatch.setattr(alignment, "_MOST_WORDS", 50)
    assert whole == alignment.align_texts(aligner, texts)


def test_words_with_other_signs_are_not_aligned_again(monkeypatch):
    aligner = alignment._aligner(BYTE_TOKENIZER, PIECE_TOKENIZER)
    monkeypatch.setattr(aligner, "table", {})
    plain = words(300, 3)
    alignment.align_texts(aligner, [plain])
    known = len(aligner.table)
    alignment.align_texts(aligner, [plain.replace(" ", sign + " ") for sign in (",", ".", "!", ";")])
    assert len(aligner.table) <= known + 5


def test_parts_of_words_give_the_same_as_whole_words(monkeypatch):
    r = random.Random(12)
    bits = [" ", " ", "  ", "\n", "\n\n", "\t", "'", "'s", "don", "The", "été", ".", ",", "--", "(", ")", "²", "3", "\xa0", "▁", "ß", "слово", "日本", "e\u0301", "\0"]
    texts = ["".join(r.choice(bits) for _ in range(r.randrange(1, 25))) for _ in range(2000)]
    aligner = alignment._aligner(BYTE_TOKENIZER, PIECE_TOKENIZER)
    parts = alignment.align_texts(aligner, texts)
    assert [(a, b, len(links) // 4, digest) for a, b, links, digest in parts] == [(row[1], row[2], row[3], row[6]) for row in expected(texts)]
    monkeypatch.setattr(aligner, "table", {})
    monkeypatch.setattr(aligner, "split", alignment._WORDS.findall)
    assert parts == alignment.align_texts(aligner, texts)


def test_galloping_finds_all_common_values():
    r = random.Random(6)
    for _ in range(2000):
        x, y = (sorted(r.sample(range(60), r.randrange(0, 40))) for _ in range(2))
        i, j = common_ends(x, y)
        assert [x[k] for k in i] == [y[k] for k in j] == sorted({*x} & {*y})
