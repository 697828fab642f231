"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

Every vector is rotated at random and each coordinate keeps its sign alone. With the vector's
length and its agreement with its own code, the code estimates any inner product without bias, and
the error is bounded with high probability. A search scans the codes, and computes exact products
only for vectors whose upper bound reaches the best lower bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 20
#: Standard deviations that the bounds allow for; a product lies outside about once in 15,000 times.
DEVIATIONS = 4.0
GROUP_VECTORS = 16_384
_QUERIES_AT_ONCE = 256


@lru_cache(8)
def rotation(dimensions: int) -> np.ndarray:
    """The random rotation that all vectors of a length share."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, each vector's length and its agreement with its code."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]).astype(np.float32) @ rotation(vectors.shape[1])
    agreement = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, agreement


class Codes:
    """The codes of a group of vectors, with the vectors themselves for exact products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.bits, self.length, self.agreement = encode(vectors)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's ``k`` nearest in this group: positions of queries and vectors, and products."""
        n, d = self.vectors.shape
        size = np.linalg.norm(queries, axis=1)
        turned = queries.astype(np.float32) @ rotation(d)
        estimate = np.empty((len(queries), n), np.float32)
        for at in range(0, n, 4096):
            signs = np.unpackbits(self.bits[at : at + 4096], axis=1, count=d).astype(np.float32)
            estimate[:, at : at + 4096] = turned @ (2 * signs - 1).T
        estimate *= self.length / (self.agreement * np.sqrt(d))
        spread = np.sqrt(np.maximum(1 - self.agreement**2, 0) / max(d - 1, 1)) / self.agreement
        error = DEVIATIONS * spread * self.length + 1e-5 * self.length
        estimate[ids[:, None] == self.ids[None, :]] = -np.inf
        found = []
        for i, query in enumerate(queries):
            guess = estimate[i]
            # The exact products of the likeliest vectors set the bar that all others' upper bounds must reach.
            likely = np.argpartition(guess, n - 4 * k)[n - 4 * k :] if n > 4 * k else np.arange(n)
            likely = likely[guess[likely] > -np.inf]
            score = self._products(likely, query)
            bar = np.partition(score, len(score) - k)[len(score) - k] if len(score) >= k else -np.inf
            v = np.flatnonzero((guess + size[i] * error >= bar) & (guess > -np.inf))
            v = np.union1d(v, likely[score >= bar])
            score = self._products(v, query)
            best = np.lexsort((self.ids[v], -score))[:k]
            found.append((np.full(len(best), i), v[best], score[best]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _products(self, v: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact products, summed alike for every vector, so that copies tie."""
        return np.einsum("ij,j->i", self.vectors[v], query)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, dimensions)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEAREST, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows with the largest inner products for each query.

    ``is_query`` picks the queries out of ``vectors``; a query never finds rows of its own id. Ties
    go to the smaller id. Ids that are null, and vectors that are null, empty, all zero or hold a
    null or non-finite value take no part. Only vectors of one length are compared. The vectors are
    dealt into groups of bounded size; queries pass through every group in blocks, so memory stays
    the same however many there are.
    """
    finite = F.forall(vector, lambda x: F.coalesce((x == x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    usable = vectors.where(F.col(key).isNotNull() & finite).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("length"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    groups = max(1, -(-usable.count() // GROUP_VECTORS))
    own = usable.select("id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part"), F.lit(False).alias("asked"))
    asked = usable.where("asked").select("id", "vector", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"), "asked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, codes = None, [], None
        for batch in batches:
            length, part, ask = (np.asarray(batch.column(c)) for c in ("length", "part", "asked"))
            change = np.flatnonzero((length[1:] != length[:-1]) | (part[1:] != part[:-1]) | (ask[1:] != ask[:-1])) + 1
            for begin, end in zip([0, *change], [*change, len(batch)]):
                if begin == end:
                    continue
                if group != (length[begin], part[begin]):
                    group, parts, codes = (length[begin], part[begin]), [], None
                ids = np.asarray(batch.column("id").slice(begin, end - begin))
                matrix = _matrix(batch.column("vector").slice(begin, end - begin), int(length[begin]))
                if not ask[begin]:
                    parts.append((ids, matrix))
                    continue
                if not parts:  # queries alone
                    continue
                if codes is None:
                    codes = Codes(*(np.concatenate(x) for x in zip(*parts)))
                for at in range(0, len(ids), _QUERIES_AT_ONCE):
                    some = ids[at : at + _QUERIES_AT_ONCE]
                    q, v, score = codes.search(some, matrix[at : at + _QUERIES_AT_ONCE], k)
                    yield pa.record_batch([pa.array(some[q]), pa.array(codes.ids[v]), pa.array(score)], ["query_id", "id", "score"])

    dealt = own.union(asked).repartition("length", "part").sortWithinPartitions("length", "part", "asked")
    found = dealt.mapInArrow(run, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")
