"""Exact ranking of all documents for each of many queries, by inner products of sparse vectors in ball trees.

A document's vector holds the damped frequency of each query term in it, an item's vector the
terms' weights. Documents are gathered in balls: a centroid and the distance of the farthest
member. No member's score can exceed the centroid's by more than the item's length times that
distance, so a search that opens the most promising ball first soon meets balls that it can leave
closed. Bounds are rounded up, and documents in open leaves are scored in whole numbers, so the
result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyscope.llm.arrays import LOWER, PUNCTUATION, find_words, hash_words, text_bytes
from replyscope.llm.storage import discard, stored

TOP = 50
LEAF_DOCUMENTS = 64
ITEMS_PER_PASS = 1000

_UNKNOWN_ID = np.iinfo(np.int64).max


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's values. Rows are summed apart, so that rounding in one doesn't reach the next."""
    out = np.zeros(len(offsets) - 1, values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full])
    return out


class Sparse(NamedTuple):
    """Rows of (term, value) pairs, one after the other; row i spans ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Sparse:
        size = np.diff(self.offsets)[rows]
        offsets = np.r_[0, np.cumsum(size)]
        at = np.arange(offsets[-1]) + np.repeat(self.offsets[rows] - offsets[:-1], size)
        return Sparse(offsets, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Each row's inner product with a dense vector, in the vector's number type."""
        return _row_sums(self.values.astype(dense.dtype) * dense[self.terms], self.offsets)


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of each term: runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets, PUNCTUATION)
    return words.row, hash_words(data, words)


def term_counts(docs: DataFrame, vocabulary: np.ndarray, key: str, text: str) -> DataFrame:
    """``id, n, terms, tf`` for every row: all its terms, and how often it holds each that the sorted vocabulary has."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                row, term = text_terms(part.column(1))
                place = np.minimum(np.searchsorted(known, term), len(known) - 1)
                met = known[place] == term
                found, tf = np.unique(row[met] * len(known) + place[met], return_counts=True)
                offsets = pa.array(np.searchsorted(found, np.arange(len(part) + 1) * len(known)), pa.int32())
                columns = [pa.array(np.bincount(row, minlength=len(part)), pa.int64()), *(pa.ListArray.from_arrays(offsets, pa.array(x, t)) for x, t in ((found % len(known), pa.int32()), (tf, pa.int64())))]
                yield pa.record_batch([part.column(0), *columns], ["id", "n", "terms", "tf"])

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, n long, terms array<int>, tf array<long>")


class BallTree:
    """Balls over a block of document vectors, with an upper bound of every item's scores in each. Lengths are squared.

    Terms are scaled by the root of their weight on both sides. That leaves scores as they are, but
    common terms then hardly widen a ball.
    """

    def __init__(self, docs: Sparse, scale: np.ndarray, items: Sparse):
        self.docs, self.items = docs, items
        self.scaled = Sparse(docs.offsets, docs.terms, docs.values * scale[docs.terms])
        self.length = _row_sums(self.scaled.values**2, docs.offsets)
        self.item_length = _row_sums(items.values**2, items.offsets)
        self.children: list[tuple[int, int] | None] = []
        self.leaves: list[tuple[np.ndarray, Sparse] | None] = []
        self.bounds: list[np.ndarray] = []
        self.size = len(scale)
        self._grow(np.arange(len(docs.offsets) - 1))

    def _split(self, rows: np.ndarray, own: Sparse, away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Halves of a ball: nearer to its farthest document, or to the one farthest from that."""
        ends = []
        for _ in range(2):
            pole = np.zeros(self.size)
            far = int(np.argmax(away))
            pole[own.terms[own.offsets[far] : own.offsets[far + 1]]] = own.values[own.offsets[far] : own.offsets[far + 1]]
            ends.append(self.length[rows] - 2 * own.dot(pole))
            away = ends[-1]
        order = np.argsort(ends[0] - ends[1], kind="stable")
        return rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.bounds)
        own = self.scaled.take(rows)
        centre = np.bincount(own.terms, own.values, self.size) / len(rows)
        away = self.length[rows] - 2 * own.dot(centre) + centre @ centre
        # Sums of this many products err by less than a 1e-9th of their largest terms.
        radius = math.sqrt(max(away.max(), 0) + 1e-9 * (self.length[rows].max() + centre @ centre))
        self.bounds.append((self.items.dot(centre) + np.sqrt(self.item_length) * radius) * (1 + 1e-9))
        self.children.append(None)
        self.leaves.append(None)
        if len(rows) <= LEAF_DOCUMENTS:
            self.leaves[node] = rows, self.docs.take(rows)
        else:
            first, second = self._split(rows, own, away)
            self.children[node] = self._grow(first), self._grow(second)
        return node

    def search(self, item: int, weights: np.ndarray, best: Best) -> None:
        """Add the block's best documents for an item to those found before. ``weights`` is the item's dense vector."""
        waiting = [(-self.bounds[0][item], 0)]
        while waiting and -waiting[0][0] >= best.least:
            node = heapq.heappop(waiting)[1]
            if self.leaves[node] is None:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-self.bounds[child][item], child))
            else:
                rows, vectors = self.leaves[node]
                best.add(vectors.dot(weights), rows)


class Best:
    """The best documents of one item so far: highest score first, then lowest id."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.score, self.id = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids: np.ndarray = self.id

    def add(self, score: np.ndarray, rows: np.ndarray) -> None:
        good = score >= self.least
        if good.any():
            score, ids = np.r_[self.score, score[good]], np.r_[self.id, self.ids[rows[good]]]
            order = np.lexsort((ids, -score))[: self.top]
            self.score, self.id = score[order], ids[order]
            if len(order) == self.top:
                self.least = int(self.score[-1])


def _best_of_each_task(vectors: DataFrame, items: Sparse, weight: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """``item, id, score``: what each task finds best for each item. A task keeps its finds from block to block."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight = shared.value
        scale = np.sqrt(weight)
        scaled_items = Sparse(items.offsets, items.terms, scale[items.terms])
        best = [Best(top) for _ in range(len(items.offsets) - 1)]
        for batch in batches:
            ids = np.asarray(batch.column(0).fill_null(_UNKNOWN_ID))
            n, size = np.asarray(batch.column(1)), np.diff(np.asarray(batch.column(2).offsets))
            tf, terms = np.asarray(batch.column(3).flatten()), np.asarray(batch.column(2).flatten())
            damping = 100 - 50 + 50 * n * n_docs // n_terms
            tree = BallTree(Sparse(np.r_[0, np.cumsum(size)], terms, 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(damping, size))), scale, scaled_items)
            dense = np.zeros(len(weight), np.int64)
            for i, found in enumerate(best):
                own = items.terms[items.offsets[i] : items.offsets[i + 1]]
                dense[own] = weight[own]
                found.ids = ids
                tree.search(i, dense, found)
                dense[own] = 0
        item = np.repeat(np.arange(len(best)), [len(b.id) for b in best])
        ids, score = (np.concatenate([getattr(b, c) for b in best]) for c in ("id", "score"))
        yield pa.record_batch([pa.array(item), pa.array(ids, mask=ids == _UNKNOWN_ID), pa.array(score)], ["item", "id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(run, "item long, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, id, score``: each item's ``top`` documents that share a term with it, best first.

    Rare terms weigh most, and repeats in a document count less and less, even less in a long one.
    Equal scores go by ascending document id, which is a whole number, with null last. Every row is
    a document and every item row is ranked on its own, repeated ones too. Rows without terms, nulls
    included, match nothing. Items are read in passes of bounded size; each pass searches all documents.
    """
    spark = docs.sparkSession
    schema = f"item_id {items.schema[item_key].dataType.simpleString()}, rank int, id long, score long"
    ranked = spark.createDataFrame([], schema)
    rows = items.select(F.col(item_key).alias("id"), F.col(item_text).cast("string").alias("text")).toLocalIterator()
    while block := list(islice(rows, ITEMS_PER_PASS)):
        row, term = text_terms(pa.array([r["text"] for r in block], pa.string()))
        vocabulary, place = np.unique(term, return_inverse=True)
        if not len(vocabulary):
            continue
        vectors = stored(term_counts(docs, vocabulary, key, text), "ranked-terms")
        n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if n_docs:
            df = np.zeros(len(vocabulary), np.int64)
            for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
                df[r["term"]] = r["count"]
            weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(x) + 1))) for x in df], np.int64)
            own = np.unique(row * len(vocabulary) + place)
            offsets = np.searchsorted(own, np.arange(len(block) + 1) * len(vocabulary))
            vectors_of_items = Sparse(offsets, own % len(vocabulary), np.ones(len(own)))
            found = stored(_best_of_each_task(vectors, vectors_of_items, weight, n_docs, n_terms, top), "ranked-finds")
            rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
            names = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(block)], f"item long, item_id {items.schema[item_key].dataType.simpleString()}")
            best = found.withColumn("rank", rank).where(F.col("rank") <= top)
            ranked = ranked.union(best.join(names, "item").select("item_id", "rank", "id", "score"))
        discard(vectors)
    return ranked


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that are lexically closest to each benchmark item."""
    found = rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
