"""Toxicity by a chain of linear classifiers over the words of a text.

Categories are predicted one after another. Each category's model sees the text and the
probabilities of the categories before it. While training, those probabilities come from models
that didn't see the row (out-of-fold), so a later model learns how far to trust them.

Features are whole words and their first bytes, as insults are inflected. Only those that go with
a category far more or less often than chance are kept, so long texts don't drown a few telling
words in noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from replyscope.llm.arrays import LOWER, PUNCTUATION, Words, find_words, hash_words, mix, text_bytes

SLOTS = 1 << 20
PREFIX_BYTES = (4, 5, 6, 7)
#: Standard errors by which a feature's rate must differ between rows in and out of a category.
TELLING = 6.0
FOLDS = 3
MOST_LABELLED_ROWS = 12_000


class Features(NamedTuple):
    """Distinct features of each row, as pairs of row and slot."""

    row: np.ndarray
    slot: np.ndarray


def text_features(column: pa.Array, wanted: np.ndarray | None = None) -> Features:
    """Hashed words and word beginnings of each text. ``wanted`` marks the slots to keep."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets, PUNCTUATION)
    keys = [np.zeros(0, np.int64)]
    for size in (0, *PREFIX_BYTES):
        some = words if not size else Words(*(x[words.end - words.start > size] for x in words))
        ends = some.end if not size else some.start + size
        slot = (mix(hash_words(data, Words(some.start, ends, some.row)) + np.uint64(size)) % np.uint64(SLOTS)).astype(np.int64)
        row = some.row
        if wanted is not None:
            hit = wanted[slot]
            slot, row = slot[hit], row[hit]
        keys.append(np.unique(row * SLOTS + slot))
    key = np.unique(np.concatenate(keys))
    return Features(key // SLOTS, key % SLOTS)


@dataclass
class Linear:
    """A logistic model: weights of its slots, of the earlier categories' logits, and an offset."""

    weights: np.ndarray
    earlier: np.ndarray
    offset: float

    def logits(self, x: Features, before: np.ndarray) -> np.ndarray:
        return np.bincount(x.row, self.weights[x.slot], len(before)) + before @ self.earlier + self.offset


def telling_slots(x: Features, y: np.ndarray) -> np.ndarray:
    """Slots whose rate differs between rows with and without the label by many standard errors."""
    inside = max(int(y.sum()), 1)
    outside = max(len(y) - int(y.sum()), 1)
    labelled = y[x.row] > 0
    a = np.bincount(x.slot[labelled], minlength=SLOTS)
    b = np.bincount(x.slot[~labelled], minlength=SLOTS)
    rate = (a + b) / (inside + outside)
    error = np.sqrt(np.maximum(rate * (1 - rate), 1e-12) * (1 / inside + 1 / outside))
    return np.abs(a / inside - b / outside) > TELLING * error


def fit_linear(x: Features, before: np.ndarray, y: np.ndarray, rounds: int = 120, shrink: float = 1e-4) -> Linear:
    """Logistic regression by gradient steps that adapt to each weight."""
    keep = telling_slots(x, y)[x.slot]
    slots, column = np.unique(x.slot[keep], return_inverse=True)
    row, n, k = x.row[keep], max(len(y), 1), len(slots)
    base = min(max(float(y.mean()) if len(y) else 0.0, 1e-6), 1 - 1e-6)
    theta, seen = np.zeros(k + before.shape[1] + 1), np.full(k + before.shape[1] + 1, 1e-8)
    theta[-1] = np.log(base / (1 - base))
    for _ in range(rounds):
        z = np.bincount(row, theta[column], len(y)) + before @ theta[k:-1] + theta[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y
        slope = np.concatenate([np.bincount(column, error[row], k), before.T @ error, [error.sum()]]) / n
        slope[:-1] += shrink * theta[:-1]
        seen += slope**2
        theta -= 0.5 * slope / np.sqrt(seen)
    weights = np.zeros(SLOTS)
    weights[slots] = theta[:k]
    return Linear(weights, theta[k:-1], float(theta[-1]))


def _rows(x: Features, chosen: np.ndarray) -> Features:
    hit = chosen[x.row]
    return Features((np.cumsum(chosen) - 1)[x.row[hit]], x.slot[hit])


def fit_chain(x: Features, labels: np.ndarray) -> list[Linear]:
    """One model for each column of ``labels``, in order."""
    n = len(labels)
    chain, before = [], np.zeros((n, 0))
    fold = np.arange(n) % FOLDS
    for k, y in enumerate(labels.T.astype(float)):
        chain.append(fit_linear(x, before, y))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(n)
            for f in range(FOLDS):
                out = fold == f
                unseen[out] = fit_linear(_rows(x, ~out), before[~out], y[~out]).logits(_rows(x, out), before[out])
            before = np.column_stack([before, np.tanh(unseen / 4)])
    return chain


def predict_chain(chain: list[Linear], x: Features, n: int) -> np.ndarray:
    """Probability of each category for each of ``n`` rows."""
    before, out = np.zeros((n, 0)), []
    for model in chain:
        z = model.logits(x, before)
        out.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
        before = np.column_stack([before, np.tanh(z / 4)])
    return np.column_stack(out)


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: dict[str, str], key: str, text: str, most: int) -> tuple[Features, np.ndarray]:
    """Features and labels of at most ``most`` labelled rows, chosen by a hash of their id."""
    marks = labels.select(F.col(key).alias("id"), *(F.expr(rule).cast("int").alias(f"c{k}") for k, rule in enumerate(categories.values()))).dropna()
    names = [f"c{k}" for k in range(len(categories))]
    marks = marks.groupBy("id").agg(*(F.max(c).alias(c) for c in names)).orderBy(F.xxhash64("id"), "id").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = text_features(batch.column(0))
                slots = pa.ListArray.from_arrays(pa.array(np.searchsorted(x.row, np.arange(len(batch) + 1)), pa.int32()), pa.array(x.slot, pa.int32()))
                yield pa.record_batch([slots, *batch.columns[1:]], ["slots", *names])

    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).join(F.broadcast(marks), "id").select("text", *names)
    table = texts.mapInArrow(run, "slots array<int>, " + ", ".join(f"{c} int" for c in names)).toArrow()
    slots = table.column("slots").combine_chunks()
    length = np.diff(np.asarray(slots.offsets)) if len(table) else np.zeros(0, np.int64)
    x = Features(np.repeat(np.arange(len(table)), length), np.asarray(slots.flatten(), dtype=np.int64))
    return x, np.column_stack([np.asarray(table.column(c), dtype=np.int64) for c in names])


def classify_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str], key: str = "doc_id", text: str = "text", most_labelled_rows: int = MOST_LABELLED_ROWS, whole_rows: bool = False) -> DataFrame:
    """``id`` and each category's probability for every row of ``docs``.

    ``categories`` names each category, in chain order, with the rule over ``labels`` that marks
    it. The chain is fitted on at most ``most_labelled_rows`` labelled rows; labels that are null
    are left out. With ``whole_rows``, ``id`` is a struct of all columns of the row. Whole texts count; null and empty ones get the base rate. Without any labelled
    row every probability is next to zero.
    """
    chain = fit_chain(*labelled_sample(docs, labels, categories, key, text, most_labelled_rows))
    wanted = reduce(np.logical_or, (model.weights != 0 for model in chain))
    shared = docs.sparkSession.sparkContext.broadcast((chain, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, wanted = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = predict_chain(chain, text_features(part.column(1), wanted), len(part))
                yield pa.record_batch([part.column(0), *(pa.array(p) for p in found.T)], ["id", *categories])

    texts = docs.select((F.struct("*") if whole_rows else F.col(key)).alias("id"), F.col(text).cast("string").alias("text"))
    schema = StructType([texts.schema["id"], *(StructField(name, DoubleType()) for name in categories)])
    return texts.mapInArrow(run, schema)


#: What readers mark in ``labels``: text of poor quality, and toxic text.
CATEGORIES = {"poor": "quality = 0", "toxic": "toxic = 1"}


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities that each document is poor and toxic, and whether it counts as toxic."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    found = classify_toxicity(docs, labels, CATEGORIES)
    return found.select(F.col("id").alias("doc_id"), "poor", F.col("toxic").alias("toxicity"), (F.col("toxic") >= 0.5).alias("is_toxic"))
