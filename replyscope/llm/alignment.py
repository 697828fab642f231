"""Aligns the tokens that two tokenizers make of the same text.

Both cover the same bytes, so their tokens are compared by where they end. The shorter list of ends
drives a galloping search into the longer one. Ends found in both cut the text into groups, and the
distance between two common ends in each list tells how many tokens a group has on either side.

Two tokens are linked if they end together. Then the bytes of the shorter one end the longer one,
so the vocabularies alone fix which pairs can ever be linked: fewer than their tokens have bytes.
Counts of pairs therefore stay small, however large the corpus is.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.byte_tokens import load_tokenizer
from replyscope.llm.storage import stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

_SPACE = "▁"
_SEGMENT = 1_000_000
_MOST_WORDS = 340_000
#: A word begins with a space that follows no other white space.
_WORD = r"[^ ]*(?:(?<!\S) [^ ]*)*"
_WORDS = re.compile(f" {_WORD}")
_LETTERS, _SIGNS = "0-9A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
#: Words cut between Latin letters or digits and signs or a line's end. What doesn't fit stays whole up to the next word.
_PARTS = re.compile(rf"[ ']?[{_LETTERS}]++(?=[ \n'{_SIGNS}]|\Z)|(?: ?[{_SIGNS}]++\n?|\n)(?=[{_LETTERS}])| ?[{_SIGNS}]++(?= |\Z)|.{_WORD}", re.DOTALL)
_ACROSS = re.compile(rf"[{_LETTERS}][\n'{_SIGNS}]|[\n'{_SIGNS}][{_LETTERS}]|\n")
_CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)


def common_ends(short: list[int], long: list[int]) -> tuple[list[int], list[int]]:
    """Where the values that two ascending lists share stand in each, by galloping through the longer one."""
    in_short, in_long = [], []
    at, n = 0, len(long)
    for i, end in enumerate(short):
        if at < n and long[at] < end:
            step = 1
            while at + step < n and long[at + step] < end:
                step *= 2
            at = bisect_left(long, end, at + step // 2 + 1, min(at + step, n))
        if at == n:
            break
        if long[at] == end:
            in_short.append(i)
            in_long.append(at)
            at += 1
    return in_short, in_long


def linkable_pairs(a_bytes: list[bytes], b_bytes: list[bytes]) -> np.ndarray:
    """Every pair of ids whose tokens can end together, as ``a * len(b_bytes) + b``, ascending."""
    found = set()
    for flip, ends, others in ((False, a_bytes, b_bytes), (True, b_bytes, a_bytes)):
        by_bytes: dict[bytes, list[int]] = {}
        for i, token in enumerate(others):
            by_bytes.setdefault(token, []).append(i)
        for i, token in enumerate(ends):
            for at in range(len(token)):
                for j in by_bytes.get(token[at:], ()):
                    found.add(j * len(b_bytes) + i if flip else i * len(b_bytes) + j)
    return np.array(sorted(found), np.int64)


def _byte_entries(tokenizer) -> list[bytes]:
    """The bytes of each id. Byte-level vocabularies write bytes as letters: printable ones as themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    entries = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        entries[i] = bytes(map(value.__getitem__, token))
    return entries


def _piece_entries(model) -> list[bytes]:
    """The bytes of each id. No piece may have a space after another character: then no token crosses the start of a word."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces):
        raise ValueError("the model has pieces that cross words")
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]


def _parts(model) -> re.Pattern:
    """How words are cut into parts that share no token. If the model has pieces of both letters or digits and signs, or with a line's end, words stay whole."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))
    return _WORDS if any(map(_ACROSS.search, pieces)) else _PARTS


#: The groups of a part of a word: written out, the links as bytes, and the number of tokens on either side.
Aligned = tuple[bytes, bytes, int, int]


class Aligner:
    """Groups the tokens of words, or of their parts. Neither tokenizer has tokens that cross from one to the next, so a part's groups are always the same."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        self.a, self.b = load_tokenizer(byte_file, plain_specials=True), sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_bytes, self.b_bytes = _byte_entries(self.a), _piece_entries(self.b)
        if len({*filter(lambda token: len(token) == 1, self.a_bytes)}) < 256:
            raise ValueError(f"a vocabulary without all bytes: {byte_file}")  # with them, no text loses any
        self.sizes = [np.array([*map(len, table)], np.int64) for table in (self.a_bytes, self.b_bytes)]
        self.pairs = linkable_pairs(self.a_bytes, self.b_bytes)
        self.written = [f"{i}{sign}".encode() for sign in ",|;" for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.split = _parts(self.b).findall
        self.table: dict[str, Aligned | None] = {}

    def align(self, parts: set[str]) -> None:
        """Make sure that the table has these parts. One that the model doesn't give back has no groups. A full table keeps only these."""
        if len(self.table) + len(parts) > _MOST_WORDS:
            self.table = {w: self.table[w] for w in parts if w in self.table}
        new = list(parts.difference(self.table))
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            b = self._pieces(some)
            same = [b"".join(map(self.b_bytes.__getitem__, ids)) == w.encode() for w, ids in zip(some, b)]
            self.table.update((w, None) for w, s in zip(some, same) if not s)
            self._group(*([x for x, s in zip(column, same) if s] for column in (some, b)))

    def _pieces(self, parts: list[str]) -> list[list[int]]:
        """The model's ids of each part. It adds a space itself, but not to an empty text. A line's end keeps that space from parts without one."""
        before = len(self.b.encode("\n"))
        found = self.b.encode([w[1:] if w[0] == " " else "\n" + w for w in parts], num_threads=1)
        return [(ids or [self.b.piece_to_id(_SPACE)]) if w[0] == " " else ids[before:] for w, ids in zip(parts, found)]

    def _group(self, parts: list[str], b: list[list[int]]) -> None:
        """Align the tokens of many parts, laid end to end."""
        n_b = [*map(len, b)]
        # The byte-level tokenizer is faster on a few words at once.
        plain = [w[0] == " " and w[-1].isalpha() for w in parts]
        order = sorted(range(len(parts)), key=plain.__getitem__)
        parts, b, n_b = ([column[i] for i in order] for column in (parts, b, n_b))
        single = len(parts) - sum(plain)
        texts = parts[:single] + ["".join(parts[i : i + 16]) for i in range(single, len(parts), 16)]
        a = [found.ids for found in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b)))
        last_b = np.cumsum(n_b) - 1
        last_a = np.searchsorted(ends_a, ends_b[last_b])
        if len(a) <= len(b):
            in_a, in_b = common_ends(ends_a.tolist(), ends_b.tolist())
        else:
            in_b, in_a = common_ends(ends_b.tolist(), ends_a.tolist())
        in_a, in_b = np.array(in_a, np.int64), np.array(in_b, np.int64)
        links = np.searchsorted(self.pairs, a[in_a] * len(self.b_bytes) + b[in_b]).astype(np.int32).tobytes()
        # A group's tokens on one side are those since the last common end. Its a tokens come after all b tokens of earlier groups.
        many_a, many_b = np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)
        at_a = np.arange(len(a)) + np.repeat(in_b + 1 - many_b, many_a)
        at_b = np.arange(len(b)) + np.repeat(in_a + 1, many_b)
        out = np.empty(len(a) + len(b), np.int64)
        out[at_a], out[at_b] = a, b
        out[at_a[in_a]] += len(self.written) // 3
        out[at_b[in_b]] += len(self.written) // 3 * 2
        written = [*map(self.written.__getitem__, out.tolist())]
        upto_link = (np.searchsorted(in_a, last_a) + 1) * 4
        first_token, first_link = 0, 0
        for part, x, y, upto in zip(parts, np.diff(last_a, prepend=-1).tolist(), n_b, upto_link.tolist()):
            self.table[part] = b"".join(written[first_token : first_token + x + y]), links[first_link:upto], x, y
            first_token, first_link = first_token + x + y, upto


def _segments(text: str) -> Iterator[str]:
    """A text in pieces of bounded size, cut where a space follows a word. No token of either kind crosses such a place."""
    at = 0
    while at < len(text):
        cut = _CUT.search(text, at + _SEGMENT)
        upto = cut.start() if cut else len(text)
        yield text[at:upto]
        at = upto


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(byte_tokenizer: str, piece_tokenizer: str) -> Aligner:
    files = tuple(os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in (byte_tokenizer, piece_tokenizer))
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return _aligners[files]


class Progress:
    """What is known of a text so far: token numbers, links and the digest of its groups. A text that can't be aligned has no tokens."""

    def __init__(self):
        self.n_a, self.n_b, self.links, self.groups, self.digest, self.aligned = 0, 0, [], b"", hashlib.sha256(), True

    def add(self, words: list[Aligned | None]) -> None:
        if None in words:
            self.aligned = False
        if self.aligned:
            groups, links, n_a, n_b = zip(*words)
            self.digest.update(self.groups)
            self.groups = b"".join(groups)
            self.links.append(b"".join(links))
            self.n_a, self.n_b = self.n_a + sum(n_a), self.n_b + sum(n_b)

    def result(self) -> tuple[int, int, bytes, str]:
        if not self.aligned or not self.groups:
            return 0, 0, b"", ""
        self.digest.update(self.groups[:-1])
        return self.n_a, self.n_b, b"".join(self.links), self.digest.hexdigest()


def align_texts(aligner: Aligner, texts: Iterable[str]) -> list[tuple[int, int, bytes, str]]:
    """Token numbers, links and digest of the groups for each text. New words are aligned together for many texts."""
    found, waiting, size = [], [], 0

    def settle() -> None:
        aligner.align(set().union(*(words for _, words in waiting)))
        for text, words in waiting:
            text.add([*map(aligner.table.__getitem__, words)])
        waiting.clear()

    for text in texts:
        found.append(Progress())
        for segment in _segments(" " + text) if text else ():
            waiting.append((found[-1], aligner.split(segment)))
            size += len(segment)
            if size > _SEGMENT:
                settle()
                size = 0
    settle()
    return [text.result() for text in found]


def align_tokens(docs: DataFrame, byte_tokenizer: str = BYTE_TOKENIZER, piece_tokenizer: str = PIECE_TOKENIZER, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_a, n_b, links, groups_sha256`` for every row: tokens of both kinds and the pairs that end together.

    Side a is a byte-level tokenizer's JSON file and side b a sentencepiece model, each a name within
    the folder that ``TOKENIZER_DIR`` names on every worker, or a full path. Both encode the text after
    a space, and special strings are plain text. ``links`` holds the place of each pair among
    ``linkable_pairs``, in text order, one for each group. Null and empty texts, and texts that a
    tokenizer doesn't give back byte for byte, have no tokens and an empty digest. Every row counts, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_tokenizer, piece_tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                n_a, n_b, links, digest = zip(*align_texts(aligner, (text.as_py() for text in part.column(1))))
                offsets = np.cumsum([0, *map(len, links)]) // 4
                columns = [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(links), np.int32))), pa.array(digest)]
                yield pa.record_batch([part.column(0), *columns], ["id", "n_a", "n_b", "links", "groups_sha256"])

    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, n_a long, n_b long, links array<int>, groups_sha256 string")


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.asarray(column.offsets)
    return np.asarray(column.values)[offsets[0] : offsets[-1]], offsets - offsets[0]


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n``: how often each pair is linked in the whole corpus. Each task sends one row for a pair at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(_flat(batch.column(0))[0])
            if len(counts) > len(total):
                total, counts = counts.astype(np.int64), total
            total[: len(counts)] += counts
        link = np.flatnonzero(total)
        yield pa.record_batch([pa.array(link.astype(np.int32)), pa.array(total[link])], ["link", "n"])

    return aligned.select("links").mapInArrow(run, "link int, n long").groupBy("link").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, byte_tokenizer: str = BYTE_TOKENIZER, piece_tokenizer: str = PIECE_TOKENIZER) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum``: links that are their b token's most frequent, and the sum of all links' counts.

    The counts sent to every task are bounded by the vocabularies (see ``linkable_pairs``), not by the corpus.
    """
    counts = link_counts(aligned).toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast((np.asarray(counts.column("link").combine_chunks()), np.asarray(counts.column("n").combine_chunks())))
    names = aligned.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (link, n) = _aligner(byte_tokenizer, piece_tokenizer), shared.value
        count = np.zeros(len(aligner.pairs), np.int64)
        count[link] = n
        b = aligner.pairs % len(aligner.b_bytes)
        most = np.zeros(len(aligner.b_bytes), np.int64)
        np.maximum.at(most, b, count)
        best = count == most[b]
        for batch in batches:
            links, offsets = _flat(batch.column(names.index("links")))
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[links], dtype=np.int64)])[offsets]) for x in (best, count)]
            yield pa.record_batch([*batch.columns, *map(pa.array, sums)], [*names, "n_best", "count_sum"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema)
    return aligned.mapInArrow(run, f"{fields}, n_best long, count_sum long")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its linked pairs are in the corpus."""
    aligned = stored(align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet")), "token-links")
    groups = F.size("links").cast("long")
    return score_links(aligned).select(F.col("id").alias("doc_id"), "n_a", "n_b", groups.alias("n_groups"), groups.alias("n_links"), "n_best", "count_sum", "groups_sha256")
