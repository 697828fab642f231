"""Scores texts with a word-pair language model learned by deleted interpolation.

A token is predicted from the one before it, by a mix of how often it followed that one and how
likely it is by itself; the latter mixes its share of all tokens with an even chance. The weight
of the first part depends on how often the token before was seen. Weights are learned by
expectation-maximisation on counts from a part of the training texts that the estimates don't use.

Texts are gathered into blocks. A block asks once for the counts of its distinct words and pairs: the
requests are shuffled by ranges of their hashes, added up, and answered in the order they were asked.
So counts of the whole corpus reach each text without a table of words or pairs in any one place, and
a frequent pair costs no more than one number for each block. Only totals of fixed size reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.arrays import BLANK, LOWER, find_words, hash_words, text_bytes
from replyscope.llm.arrays import mix as mix_bits
from replyscope.llm.storage import stored

#: Bytes of text in a block, and bytes of text for each range of hashes.
BLOCK_BYTES = 2 << 20
RANGE_BYTES = 16 << 20
_END = np.uint64(0x656E64 << 8)
_PAIR = np.uint64(1)
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_MOST = 1 - 1e-6
_NEVER = -(1 << 20)


class Tokens(NamedTuple):
    """Hashed tokens of a batch with an end after each text, and the row of each."""

    word: np.ndarray
    row: np.ndarray


def tokens_of(column: pa.Array) -> Tokens:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets, BLANK)
    rows = len(column)
    length = np.bincount(words.row, minlength=rows) + 1
    word = np.full(len(words.row) + rows, _END)
    word[np.arange(len(words.row)) + words.row] = hash_words(data, words)
    return Tokens(word, np.repeat(np.arange(rows), length))


def bits(n: np.ndarray) -> np.ndarray:
    """Binary digits of each count, by which contexts share a weight; none for 0."""
    return np.ceil(np.log2(np.asarray(n) + 1.0)).astype(np.int64)


class Mix(NamedTuple):
    """The learned weights, with what they apply to."""

    tokens: int  # training tokens
    kinds: int  # distinct words among them
    known: float  # weight of a word's share of all tokens, against an even chance
    follows: np.ndarray  # weight of what followed a context, by the binary digits of the context's count

    def alone(self, n: np.ndarray) -> np.ndarray:
        """Probability of a word with this count by itself. All unknown words together count as one."""
        return self.known * np.asarray(n) / max(self.tokens, 1) + (1 - self.known) / (self.kinds + 1)

    def weight(self, context: np.ndarray) -> np.ndarray:
        return self.follows[np.minimum(bits(context), len(self.follows) - 1)]

    def follow(self, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Probability of a word after a context, from the counts of the pair and of both."""
        w = self.weight(context)
        return w * pair / np.maximum(context, 1) + (1 - w) * self.alone(word)


def learn_weights(estimates: np.ndarray, held: np.ndarray, bucket: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Mixture weights by bucket that make held-out counts most likely.

    ``estimates`` has a row for each held-out pair and a column for each estimate; ``held`` counts
    the pair and ``bucket`` is its context's. Buckets without counts keep even weights.
    """
    buckets = int(bucket.max(initial=0)) + 1
    weights = np.full((buckets, estimates.shape[1]), 1 / estimates.shape[1])
    for _ in range(rounds):
        part = weights[bucket] * estimates
        part *= (held / np.maximum(part.sum(axis=1), 1e-300))[:, None]
        total = np.column_stack([np.bincount(bucket, column, buckets) for column in part.T])
        seen = total.sum(axis=1) > 0
        weights[seen] = total[seen] / total[seen].sum(axis=1, keepdims=True)
    return weights


class Keys(NamedTuple):
    """The distinct words and pairs of a block in the order of their hashes, and where each token's are."""

    key: np.ndarray
    count: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray  # the word before; an end also comes before the first token of a text
    row: np.ndarray


def keys_of(texts: pa.Array) -> Keys:
    tokens = tokens_of(texts)
    word, n = tokens.word & ~_PAIR, len(tokens.word)
    first = np.r_[True, tokens.row[1:] != tokens.row[:-1]]
    before = np.where(first, n - 1, np.arange(n) - 1)
    pair = mix_bits(word[before] * _FIRST + word * _SECOND) | _PAIR
    key, at, count = np.unique(np.concatenate([word, pair]), return_inverse=True, return_counts=True)
    return Keys(key, count, at[:n], at[n:], at[before], tokens.row)


def pack_bytes(data: np.ndarray) -> bytes:
    """Compressed bytes after their length."""
    return len(data).to_bytes(8, "little") + (pa.compress(data, codec="zstd", asbytes=True) if len(data) else b"")


def unpack_bytes(packed: pa.BinaryScalar) -> np.ndarray:
    packed = packed.as_buffer()
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, codec="zstd") if size else b"", np.uint8)


def pack_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones and so on, as the high ones are mostly zero."""
    return pack_bytes(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).ravel())


def unpack_numbers(packed: pa.BinaryScalar) -> np.ndarray:
    return np.ascontiguousarray(unpack_bytes(packed).reshape(8, -1).T).view(np.int64).ravel()


def _texts(length: pa.BinaryScalar, data: pa.BinaryScalar) -> pa.Array:
    """The texts of a block."""
    offsets = np.r_[0, np.cumsum(unpack_numbers(length))]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(unpack_bytes(data)))


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def gather_blocks(texts: DataFrame) -> DataFrame:
    """``block, part, ids, length, data, size``: texts of one part in compressed blocks of bounded size. A longer text has its own. Input: ``id, text, part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(part: int) -> pa.RecordBatch:
            rows, size = pa.Table.from_batches(held[part]).combine_chunks(), sizes[part]
            held[part], sizes[part] = [], 0
            data, offsets = text_bytes(pa.concat_arrays(rows.column("text").chunks))
            packed = (pa.array([x], pa.binary()) for x in (pack_numbers(np.diff(offsets)), pack_bytes(data)))
            ids = _lists([0, len(rows)], pa.concat_arrays(rows.column("id").chunks))
            return pa.record_batch([pa.array([part], pa.int32()), ids, *packed, pa.array([size])], ["part", "ids", "length", "data", "size"])

        held, sizes = {0: [], 1: [], 2: []}, {0: 0, 1: 0, 2: 0}
        for batch in batches:
            parts, length = np.asarray(batch.column(2)), pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False) + 1
            for part in held:
                at = np.flatnonzero(parts == part)
                piece = np.cumsum(length[at]) // BLOCK_BYTES
                for rows in np.split(at, np.flatnonzero(np.diff(piece)) + 1) if len(at) else []:
                    held[part].append(batch.take(pa.array(rows)))
                    sizes[part] += int(length[rows].sum())
                    if sizes[part] >= BLOCK_BYTES:
                        yield block(part)
        yield from (block(part) for part in held if held[part])

    id_type = texts.schema["id"].dataType.simpleString()
    blocks = texts.select("id", "text", "part").mapInArrow(run, f"part int, ids array<{id_type}>, length binary, data binary, size long")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def ask_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """``range, block, part, keys, counts``: the steps between a block's keys and how often it has each, by ranges of hashes (a power of two)."""
    shift = np.uint64(64 - (ranges.bit_length() - 1))

    def ask(block: int, part: int, length: pa.BinaryScalar, data: pa.BinaryScalar) -> pa.RecordBatch:
        key, count = keys_of(_texts(length, data))[:2]
        place = (key >> shift).astype(np.int64)
        start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        n, steps = len(start), np.diff(key, prepend=np.uint64(0)).view(np.int64)
        steps[start] = key[start].view(np.int64)
        cells = (pa.array([pack_numbers(x) for x in np.split(values, start[1:])], pa.binary()) for values in (steps, count))
        return pa.record_batch([pa.array(place[start]), pa.array(np.full(n, block)), pa.array(np.full(n, part, np.int32)), *cells], ["range", "block", "part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, part, *texts in zip(*batch.columns):
                yield ask(block.as_py(), part.as_py(), *texts)

    return blocks.select("block", "part", "length", "data").mapInArrow(run, "range long, block long, part int, keys binary, counts binary")


def _levels(values: np.ndarray) -> np.ndarray:
    """Values rounded to a sixteenth of a binary digit, by which totals are kept."""
    return np.where(values > 0, np.round(16 * np.log2(np.maximum(values, 1e-30))), _NEVER).astype(np.int64)


def _values(levels: np.ndarray) -> np.ndarray:
    return np.where(levels == _NEVER, 0, np.exp2(levels / 16))


def answer_counts(asked: DataFrame) -> DataFrame:
    """``block, part, range, kept, n``: for each key asked, its count in part 0 and in both training parts.

    One row of each range also has totals of its words: ``kinds, kept_tokens, tokens``, and held-out counts by level of the kept one.
    """

    def run(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack_numbers(x)) for x in table.column("keys")]
        counts = np.concatenate([unpack_numbers(x) for x in table.column("counts")])
        ends = np.cumsum([len(x) for x in keys])
        part, keys = np.repeat(table.column("part").to_numpy(), np.diff(ends, prepend=0)), np.concatenate(keys)
        key, at = np.unique(keys, return_inverse=True)
        kept, held = (np.bincount(at, counts * (part == k), len(key)).astype(np.int64) for k in (0, 1))
        n, word = kept + held, key & 1 == 0
        level, of = np.unique(_levels(kept[word]), return_inverse=True)
        totals = [(n[word] > 0).sum(), kept[word].sum(), n[word].sum()]
        once = np.arange(len(table)) == 0
        upto = np.r_[0, np.full(len(table), len(level))]
        found = {name: pa.array([pack_numbers(x) for x in np.split(values[at], ends[:-1])], pa.binary()) for name, values in (("kept", kept), ("n", n))}
        lists = {"levels": _lists(upto, level), "level_held": _lists(upto, np.bincount(of, held[word], len(level)).astype(float))}
        sums = {name: pa.array(np.where(once, x, 0).astype(np.int64)) for name, x in zip(("kinds", "kept_tokens", "tokens"), totals)}
        return pa.table({**{c: table.column(c) for c in ("block", "part", "range")}, **found, **lists, **sums})

    schema = "block long, part int, range long, kept binary, n binary, levels array<long>, level_held array<double>, kinds long, kept_tokens long, tokens long"
    return asked.groupBy("range").applyInArrow(run, schema)


def _with_answers(blocks: DataFrame, answers: DataFrame, count: str) -> DataFrame:
    """Blocks with the counts of all their keys, as lists in order."""
    found = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", F.col(count).alias("n")))).alias("found"))
    return blocks.join(found.select("block", F.col("found.n").alias("n")), "block").select("ids", "part", "length", "data", "n")


def _counted(length: pa.BinaryScalar, data: pa.BinaryScalar, n: pa.ListScalar) -> tuple[Keys, np.ndarray]:
    return keys_of(_texts(length, data)), np.concatenate([unpack_numbers(x) for x in n.values])


def learn_mix(blocks: DataFrame, answers: DataFrame) -> Mix:
    """Weights that make part 1 most likely under the counts of part 0; the mix then applies to the counts of both."""
    total = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("kinds", "kept_tokens", "tokens"))).first()
    pairs = answers.select(F.explode(F.arrays_zip("levels", "level_held")).alias("x")).groupBy("x.levels").agg(F.sum("x.level_held").alias("held"))
    seen = pairs.where("held > 0").toPandas()
    share = _values(seen["levels"].to_numpy(float)) / max(total["kept_tokens"], 1)
    known = learn_weights(np.column_stack([share, np.full(len(seen), 1 / (total["kinds"] + 1))]), seen["held"].to_numpy(float), np.zeros(len(seen), np.int64))[0, 0]
    first = Mix(total["kept_tokens"], total["kinds"], float(np.clip(known, 0, _MOST)), np.zeros(1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in zip(*batch.columns[2:]):
                keys, n = _counted(*block)
                context = n[keys.before]
                level = _levels(n[keys.pair] / np.maximum(context, 1) / first.alone(n[keys.word]))
                cell, held = np.unique(np.column_stack([bits(context), level]), axis=0, return_counts=True)
                del keys, n, context, level
                yield pa.record_batch([pa.array(cell[:, 0]), pa.array(cell[:, 1]), pa.array(held)], ["bucket", "level", "held"])

    held_out = _with_answers(blocks.where("part = 1"), answers.where("part = 1"), "kept")
    cells = held_out.mapInArrow(run, "bucket long, level long, held long").groupBy("bucket", "level").agg(F.sum("held").alias("held")).toPandas()
    ratio = _values(cells["level"].to_numpy(float))
    follows = learn_weights(np.column_stack([ratio, np.ones(len(cells))]), cells["held"].to_numpy(float), cells["bucket"].to_numpy(np.int64))[:, 0]
    follows = np.clip(follows, 0, _MOST)
    follows[0] = 0
    return first._replace(tokens=total["tokens"], follows=follows)


def score_texts(docs: DataFrame, part: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row with a model learned from the rows whose ``part`` is 0 or 1.

    Part 0 gives the estimates, part 1 their weights, then both together the final estimates; other
    rows are only scored. Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``; scores are log10 probabilities, the base one from single words with one added to each
    count. Null texts count as empty, which leaves the end token. Repeated rows are counted and scored
    each by itself. Without training rows all words are unknown.
    """
    part = F.when(part.isin(0, 1), part).otherwise(2).cast("int")
    blocks = stored(gather_blocks(docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), part.alias("part"))), "text-blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    answers = stored(answer_counts(ask_counts(blocks, 1 << max(1, (size // RANGE_BYTES).bit_length()))), "counts")
    mix = learn_mix(blocks, answers)
    smoothed = float(mix.tokens + mix.kinds + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, part, *block in zip(*batch.columns):
                (keys, n), rows = _counted(*block), len(ids)
                word = n[keys.word]
                score = np.log10(mix.follow(n[keys.pair], n[keys.before], word))
                sums = [np.bincount(keys.row, x, rows) for x in (None, word > 0, np.log10((word + 1) / smoothed), score)]
                sums = [pa.array(x.astype(kind)) for x, kind in zip(sums, (np.int64, np.int64, float, float))]
                del keys, n, word, score
                yield pa.record_batch([ids.values, pa.array(np.full(rows, part.as_py() == 2)), *sums], ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema[key].dataType.simpleString()
    scored = _with_answers(blocks, answers, "n").mapInArrow(run, f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("id", "held_out", "n_tokens", "n_known", F.lit(mix.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a seventh of them, by a checksum of the id, is held out from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    part = F.when(fold == 2, 2).when(fold == 3, 1).otherwise(0)
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), part).withColumnRenamed("id", "doc_id")
