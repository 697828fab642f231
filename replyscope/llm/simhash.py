"""Near-duplicate documents by SimHash: fingerprints that differ in at most three bits are linked.

Fingerprints are matched by meeting in the middle. Two fingerprints that differ in two bits
share a variant that is one bit away from both. For a third bit, one of four 16-bit blocks is
left out of the variant in turn. So each distinct fingerprint emits 4 x 49 variants, the
variants are shuffled, and fingerprints that meet are checked by their bit distance. Work grows
with the number of fingerprints, not with the pairs among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.arrays import BLANK, LOWER, find_words, text_bytes
from replyscope.llm.components import connected_components, forest
from replyscope.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_REST = (1 << 48) - 1


def fingerprints_of(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text of an Arrow column; zero for a text without words."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    out = np.zeros(len(column), np.uint64)
    if not len(words.start):
        return out
    # Words of one row joined by single spaces, so that each shingle is one slice.
    length = words.end - words.start
    at = np.cumsum(length + 1) - length - 1
    keep = ~BLANK[data]
    joined = np.full(int(at[-1] + length[-1] + 1), 32, np.uint8)
    target = np.arange(int(length.sum())) + np.repeat(np.arange(len(at)), length)
    joined[target] = LOWER[data[keep]]
    text = joined.tobytes()

    rows, first, count = np.unique(words.row, return_index=True, return_counts=True)
    shingles = np.maximum(count - shingle_words + 1, 1)
    starts = np.cumsum(shingles) - shingles
    begin = np.arange(int(shingles.sum())) - np.repeat(starts - first, shingles)
    last = np.minimum(begin + shingle_words, np.repeat(first + count, shingles)) - 1
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(text[s:e], SEED) for s, e in zip(at[begin].tolist(), (at[last] + length[last]).tolist())), np.uint64, len(begin))
    for bit in range(8):
        ones = ((h >> np.uint64(bit)) & np.uint64(0x0101010101010101)).view(np.uint8).reshape(-1, 8)
        set_in = np.add.reduceat(ones, starts, axis=0, dtype=np.int64)
        most = (2 * set_in > shingles[:, None]).astype(np.uint8)
        out[rows] |= np.ascontiguousarray(most).view(np.uint64).ravel() << np.uint64(bit)
    return out


def simhash_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` (as a signed long) of every row. An id may be a struct."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.record_batch([part.column(0), pa.array(fingerprints_of(part.column(1), shingle_words).view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, fingerprint long")


def _turned(fingerprint: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Rotate each fingerprint so that its left-out block comes to the top 16 bits."""
    by = (block * np.uint64(16)).astype(np.uint64)
    return (fingerprint << by) | (fingerprint >> ((np.uint64(64) - by) & np.uint64(63)))


def meeting_links(variant: np.ndarray, fingerprint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that met on a variant, as one tree for each group of linked ones.

    Fingerprints of one variant whose left-out blocks are equal differ in two bits at most, so a
    chain through them is enough. Blocks that differ in one bit are then looked up, and so are
    blocks that differ in three bits where everything else is equal.
    """
    order = np.argsort(variant, kind="stable")
    variant, fingerprint = variant[order], fingerprint[order]
    same = variant[1:] == variant[:-1]
    shared = np.zeros(len(variant), dtype=bool)
    shared[1:] |= same
    shared[:-1] |= same
    variant, fingerprint = variant[shared], fingerprint[shared]
    if not len(variant):
        return fingerprint, fingerprint
    turned = _turned(fingerprint, variant >> np.uint64(48))
    group = np.cumsum(np.r_[0, variant[1:] != variant[:-1]]).astype(np.uint64)
    code = (group << np.uint64(16)) | (turned >> np.uint64(48))
    order = np.argsort(code, kind="stable")
    code, fingerprint, whole = code[order], fingerprint[order], ((turned ^ variant) & np.uint64(_REST) == 0)[order]
    chain = code[1:] == code[:-1]
    left, right = [fingerprint[:-1][chain]], [fingerprint[1:][chain]]

    def look_up(code: np.ndarray, owner: np.ndarray, bits: int) -> None:
        inside = np.flatnonzero(np.bincount((code >> np.uint64(16)).astype(np.int64)) > 1)
        some = np.isin((code >> np.uint64(16)).astype(np.int64), inside)
        code, owner = code[some], owner[some]
        for places in combinations(range(16), bits) if len(code) else ():
            other = code ^ np.uint64(sum(1 << k for k in places))
            at = np.minimum(np.searchsorted(code, other), len(code) - 1)
            hit = (code[at] == other) & (other > code)
            left.append(owner[hit])
            right.append(owner[at[hit]])

    for rows, bits in ((np.ones(len(code), dtype=bool), 1), (whole, 3)):
        distinct, first = np.unique(code[rows], return_index=True)
        look_up(distinct, fingerprint[rows][first], bits)
    a, b = np.concatenate(left), np.concatenate(right)
    near = np.bitwise_count(a ^ b) <= MAX_BITS
    return forest(a[near].view(np.int64), b[near].view(np.int64))


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within three bits of each other (input: distinct ``fingerprint``)."""
    variants = F.array(*(F.struct(F.lit(16 * block).alias("turn"), F.lit((block << 48) | flip).cast("long").alias("flip")) for block in range(4) for flip in (0, *(1 << k for k in range(48)))))
    turned = F.expr("(shiftleft(fingerprint, v.turn) | IF(v.turn = 0, 0L, shiftrightunsigned(fingerprint, 64 - v.turn)))")
    emitted = fingerprints.select("fingerprint", F.explode(variants).alias("v")).select(turned.bitwiseAND(F.lit(_REST)).bitwiseXOR(F.col("v.flip")).alias("variant"), "fingerprint")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[np.asarray(c).view(np.uint64) for c in batch.columns] for batch in batches]
        if parts:
            a, b = meeting_links(*(np.concatenate(column) for column in zip(*parts)))
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return emitted.repartition("variant").mapInArrow(meet, "a long, b long")


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each row's fingerprint and near-duplicate group: ``id, fingerprint, component_id`` (its smallest id).

    Null and empty texts have fingerprint zero and are linked like any other. An empty table gives
    an empty result; other columns are ignored.
    """
    prints = stored(simhash_fingerprints(docs, key, text, shingle_words), "simhash-fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(near_fingerprints(distinct.select("fingerprint")), "simhash-links")
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
