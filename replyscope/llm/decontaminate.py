"""Finds benchmark items inside documents: MinHash containment search by item size, then exact shingles.

An item is a few dozen words and a document may be a book, so their similarity as whole sets says
nothing. Items are therefore partitioned by size. For each size class a document is cut into
blocks of as many shingles as the class's largest item, and two neighbouring blocks make a window.
Every occurrence of an item lies in one window, of which it is a known share at least, and that
share sets the number of MinHash values needed to find it. A window that agrees with an item on
one value is a candidate. Candidates are kept if the document holds enough of the item's shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.arrays import LOWER, PUNCTUATION, Words, find_words, hash_shingles, hash_words, text_bytes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS_RATE = 1e-4
ITEMS_PER_PASS = 20_000


def _seeds(n: int) -> np.ndarray:
    """Each function orders hash values by their distance from one of these. Any number of them is spread over all values."""
    turns = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio
    return turns ^ np.random.default_rng(5).integers(0, 2**32, n, dtype=np.uint64)


def hash_functions(largest: int, containment: float, miss_rate: float = MISS_RATE) -> int:
    """MinHash values needed so that an item of a size class is missed at most at the given rate.

    The class holds items of more than half ``largest`` shingles; a window has twice ``largest``.
    """
    smallest = largest // 2 + 1
    shared = containment * smallest
    similarity = shared / (2 * largest + smallest - shared)
    return math.ceil(math.log(miss_rate) / math.log(1 - similarity))


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    words = find_words(data, offsets, PUNCTUATION)
    hashes, first = hash_shingles(hash_words(data, words), words.row, SHINGLE_WORDS)
    return words, hashes, words.row[first]


class ItemIndex:
    """MinHash values of benchmark items by size class, and their shingles."""

    def __init__(self, ids: list, texts: list[str | None], containment: float):
        self.ids, self.containment = ids, containment
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        _, hashes, row = _shingles(LOWER[data], offsets)
        self.items = [np.unique(part) for part in np.split(hashes, np.searchsorted(row, np.arange(1, len(ids))))] if ids else []
        self.classes = []
        sizes = np.array([len(x) for x in self.items], np.int64)
        largest = 1
        while largest < 2 * max(sizes, default=0):
            members = np.flatnonzero((sizes <= largest) & (sizes > largest // 2))
            if len(members):
                n = hash_functions(largest, containment)
                values = np.array([[(self.items[i] ^ seed).min() for seed in _seeds(n)] for i in members])
                tables = []
                for column in values.T:
                    order = np.argsort(column, kind="stable")
                    tables.append((column[order], members[order]))
                self.classes.append((largest, tables))
            largest *= 2

    def candidates(self, hashes: np.ndarray, row: np.ndarray) -> set[tuple[int, int]]:
        """``(row, item)`` where a window of the row agrees with the item on a MinHash value."""
        found: set[tuple[int, int]] = set()
        rows, first, count = np.unique(row, return_index=True, return_counts=True)
        for largest, tables in self.classes:
            blocks = -(-count // largest)
            owner = np.repeat(rows, blocks)
            begin = np.repeat(first, blocks) + largest * (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
            joined = np.flatnonzero(owner[1:] == owner[:-1])
            for seed, (values, members) in zip(_seeds(len(tables)), tables):
                least = np.minimum.reduceat(hashes ^ seed, begin)
                least[joined] = np.minimum(least[joined], least[joined + 1])
                low, high = np.searchsorted(values, least), np.searchsorted(values, least, side="right")
                for k in np.flatnonzero(high > low):
                    found.update((int(owner[k]), int(m)) for m in members[low[k] : high[k]])
        return found

    def matches(self, column: pa.Array) -> list[tuple[int, int, float]]:
        """``(row, item, containment)`` for every item that a text of the column holds."""
        data, offsets = text_bytes(column)
        _, hashes, row = _shingles(LOWER[data], offsets)
        if not len(hashes) or not self.classes:
            return []
        out = []
        for i, item in sorted(self.candidates(hashes, row)):
            text = hashes[np.searchsorted(row, i) : np.searchsorted(row, i, side="right")]
            share = float(np.isin(self.items[item], text).mean())
            if share >= self.containment:
                out.append((i, item, share))
        return out


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``id, item_id, containment`` for every benchmark item of which a document holds the given share.

    The share counts the item's distinct runs of five words; case and punctuation don't matter.
    Items and documents of fewer than five words, nulls included, match nothing. Items are read in
    passes of bounded size, so any number works: each pass searches all documents.
    """
    spark = docs.sparkSession
    id_type = docs.schema[key].dataType.simpleString()
    item_type = items.schema[item_key].dataType.simpleString()
    schema = f"id {id_type}, item_id {item_type}, containment double"
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def search(index: ItemIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.slice(at, 256)
                    if found := shared.value.matches(part.column(1)):
                        row, item, share = zip(*found)
                        ids = pa.array([shared.value.ids[k] for k in item])
                        yield pa.record_batch([part.column(0).take(pa.array(row)), ids, pa.array(share)], ["id", "item_id", "containment"])

        return texts.mapInArrow(run, schema)

    found = spark.createDataFrame([], schema)
    rows = items.select(F.col(item_key).alias("id"), F.col(item_text).cast("string").alias("text")).toLocalIterator()
    while block := list(islice(rows, ITEMS_PER_PASS)):
        found = found.union(search(ItemIndex([r["id"] for r in block], [r["text"] for r in block], containment)))
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's shingles that they hold."""
    found = find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "containment")
