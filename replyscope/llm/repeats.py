"""Removal of long repeated passages, found by refining buckets of suffixes as a suffix array is built.

A suffix is first put in a bucket by its leading bytes. A bucket's identifier for twice the length
is made from two identifiers: the suffix's own and that of the suffix one length further on. So
each refinement reuses the last one, and the buckets of whole windows are reached in a few steps without
comparing text. Buckets of equal text have equal identifiers in every document, hence no task
needs another's text.

Only a few suffixes are shuffled. Among the shorter buckets in reach of a window, the
smallest identifier is the window's anchor. Neighbouring windows share anchors, and equal windows
have equal ones. Windows of an anchor that occurs once in the corpus can't repeat. Where a whole
run of windows repeats, one identifier proves it. At the edges of a repeated passage the run is
refined to its single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from replyscope.llm.arrays import mix, text_bytes
from replyscope.llm.storage import discard, stored

WINDOW = 400
_SHORT, _LONG = 16, 128
_BLOCK = 1 << 19
_PLACE = np.uint64((1 << 21) - 1)

_BYTES = np.random.default_rng(400).integers(1, 2**63, 256, dtype=np.uint64)


def _refined(near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Bucket identifiers of joined lengths, from those of a suffix and of a later offset."""
    out = near * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += far
    return out


def _anchor_part(window: int) -> int:
    """An anchor has this many bytes and 16 more. Those of short windows are short, so that enough neighbours still share one."""
    return _LONG if window >= WINDOW else 32


class Buckets:
    """Bucket identifiers of every suffix of a stretch of bytes."""

    def __init__(self, data: np.ndarray, window: int = WINDOW):
        ids, length, part = _BYTES[data], 1, _anchor_part(window)
        self.steps = [*range(_LONG, window - _LONG, _LONG), window - _LONG]
        while length < _LONG:
            if length == _SHORT:
                short = ids
            if length == part:
                near = ids
            ids = _refined(ids[:-length], ids[length:])
            length *= 2
        self.long = ids
        self.anchor = mix(_refined((ids if part == _LONG else near)[: len(data) - part - _SHORT + 1], short[part:]))

    def window(self, at: np.ndarray) -> np.ndarray:
        """Identifiers of the windows that start at the given places, refined by later offsets until they cover each window."""
        ids = self.long[at]
        for step in self.steps:
            ids = _refined(ids, self.long[at + step])
        return mix(ids)


def _stretches(offsets: np.ndarray, window: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into stretches of bounded length: first and last byte, then rows and first byte of each that hold windows.

    A longer text is cut between windows; the next stretch begins with the first window not yet seen.
    """
    rows = np.flatnonzero(np.diff(offsets) >= window)
    at = 0
    while at < len(rows):
        begin = offsets[rows[at]]
        upto = max(at + 1, int(np.searchsorted(offsets[rows + 1], begin + _BLOCK, side="right")))
        if upto == at + 1 and offsets[rows[at] + 1] - begin > _BLOCK:
            for cut in range(begin, offsets[rows[at] + 1] - window + 1, _BLOCK):
                yield cut, min(cut + _BLOCK + window - 1, offsets[rows[at] + 1]), rows[at : at + 1], np.array([cut])
        else:
            yield begin, offsets[rows[upto - 1] + 1], rows[at:upto], offsets[rows[at:upto]]
        at = upto


def window_runs(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """Runs of neighbouring windows with one anchor: row, first and last start in the text, anchor bucket, run identifier."""
    found, reach = [], window - _anchor_part(window) - _SHORT + 1
    for begin, end, rows, first in _stretches(offsets, window):
        buckets = Buckets(data[begin:end], window)
        place = np.arange(len(buckets.anchor), dtype=np.uint64)
        least = (buckets.anchor & ~_PLACE) | place
        width = 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < reach:
            least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
        count = np.minimum(offsets[rows + 1], end) - first - window + 1
        starts = np.arange(int(count.sum())) + np.repeat(first - begin - (np.cumsum(count) - count), count)
        anchor = (least[starts] & _PLACE).astype(np.int64)
        change = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        head, tail = np.r_[0, change], np.r_[change, len(anchor)] - 1
        low, high = starts[head], starts[tail]
        owner = np.repeat(rows, count)[head]
        run = mix(_refined(buckets.window(low), buckets.window(high)) + (high - low).astype(np.uint64))
        found.append((owner, low + begin - offsets[owner], high + begin - offsets[owner], buckets.anchor[anchor[head]], run))
    return [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2


def _identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``row, id, text``: rows get an identity of their own, as ids may repeat or be null."""
    return docs.select(F.xxhash64(F.col(key), F.col(text)).alias("row"), F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def _runs(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            row, low, high, bucket, run = window_runs(data, offsets, window)
            columns = [batch.column(0).take(pa.array(row)), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(bucket.view(np.int64)), pa.array(run.view(np.int64))]
            yield pa.record_batch(columns, ["row", "low", "high", "bucket", "run"])

    return texts.select("row", "text").mapInArrow(run, "row long, low long, high long, bucket long, run long")


def _refine_runs(runs: DataFrame) -> DataFrame:
    """Runs whose bucket is shared: ``row, low, high, repeated``. Those not known to repeat need a look at each window.

    Of equal runs in a bucket that also holds others, one stays open, so that the others' windows can meet its own.
    """
    shared = runs.groupBy("bucket").agg(F.count("*").alias("n"), F.min("run").alias("least"), F.max("run").alias("most")).where("n > 1")
    # Stored, so that the join shuffles both sides anew and Spark can split a bucket that very many runs share.
    shared = stored(shared.select("bucket", (F.col("least") == F.col("most")).alias("alike")), "repeat-shared")
    runs = runs.join(shared, "bucket")
    runs = stored(runs.select("row", "low", "high", "run", "alike"), "repeat-buckets")
    mixed = runs.where("NOT alike")
    kinds = mixed.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("row", "low")).alias("first")).where("n > 1")
    kinds = stored(kinds.select("run", "first"), "repeat-kinds")  # for the same reason
    mixed = mixed.join(kinds, "run", "left").withColumn("repeated", F.col("first").isNotNull())
    witness = mixed.where(F.struct("row", "low") == F.col("first")).withColumn("repeated", F.lit(False))
    places = ("row", "low", "high", "repeated")
    return runs.where("alike").withColumn("repeated", F.lit(True)).select(*places).union(mixed.select(*places)).union(witness.select(*places))


def _single_windows(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Start of every repeated window within open runs: ``row, low``.

    Windows that repeat within a batch are settled there, and one of them is sent on for all. So
    a window that a third of all documents share arrives once for each batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            if not len(batch):
                continue
            data, offsets = text_bytes(batch.column(1))
            spans = batch.column(2)
            owner = np.repeat(np.arange(len(batch)), np.diff(np.asarray(spans.offsets)))
            low, high = (np.asarray(c) for c in spans.flatten().flatten())
            rows, starts, ids = [], [], []
            for k in range(0, len(low), 1024):
                i, a, b = owner[k : k + 1024], low[k : k + 1024], high[k : k + 1024]
                size = b - a + window
                begin = np.cumsum(size) - size
                piece = data[np.arange(int(size.sum())) + np.repeat(offsets[i] + a - begin, size)]
                count = b - a + 1
                step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
                rows.append(np.repeat(i, count))
                starts.append(np.repeat(a, count) + step)
                ids.append(Buckets(piece, window).window(np.repeat(begin, count) + step))
            rows, starts, ids = map(np.concatenate, (rows, starts, ids))
            order = np.argsort(ids, kind="stable")
            same = ids[order[1:]] == ids[order[:-1]]
            repeated = np.zeros(len(ids), dtype=bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            settled = order[1:][same]
            ids[settled] = mix(ids[settled] + np.arange(len(settled), dtype=np.uint64))
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(ids.view(np.int64)), pa.array(repeated)], ["row", "low", "id", "repeated"])

    spans = runs.where("NOT repeated").groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    # The id comes along so that this shuffle of the texts is the one that the final cut needs, and is reused.
    windows = texts.join(spans, "row", "left").select("row", "text", "spans", "id").mapInArrow(run, "row long, low long, id long, repeated boolean")
    met = F.count("*").over(Window.partitionBy("id")) > 1
    return windows.withColumn("repeated", F.col("repeated") | met).where("repeated").select("row", "low")


def _merged(low: np.ndarray, high: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Byte ranges covered by windows that start from ``low`` to ``high``, joined where they touch."""
    order = np.argsort(low, kind="stable")
    low, reach = low[order], np.maximum.accumulate(high[order] + window)
    new = np.flatnonzero(np.r_[True, low[1:] > reach[:-1]])
    return list(zip(low[new].tolist(), reach[np.r_[new[1:] - 1, len(low) - 1]].tolist()))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", whole_characters: bool = False, window: int = WINDOW) -> DataFrame:
    """Cut every byte that lies in a string of ``window`` bytes, 128 at least, which also starts anywhere else in ``docs``.

    Returns ``id, kept, removed`` for every row: the remaining bytes joined, and the cut byte
    ranges ``(low, high)`` in order. All strings are judged on the input, so every copy is cut.
    Null texts count as empty. Repeated rows count as repeats of each other. Texts that are
    shorter than the window stay whole. With ``whole_characters``, what a cut leaves of a character
    goes too, so that ``kept`` is valid UTF-8. ``key`` may be a struct of all that is to be kept. Buckets are told apart by 64-bit identifiers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                kept, removed = [], []
                for content, spans in zip(part.column(1), part.column(2)):
                    content = content.as_buffer().to_pybytes()
                    ranges = []
                    if spans.is_valid:
                        low, high = (np.asarray(c) for c in spans.values.flatten())
                        ranges = _merged(low, high, window)
                        edges = [0, *(x for pair in ranges for x in pair), len(content)]
                        content = b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2]))
                        if whole_characters:
                            content = content.decode("utf-8", "ignore").encode()
                    kept.append(content)
                    removed.append([{"low": a, "high": b} for a, b in ranges])
                yield pa.record_batch([part.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))], ["id", "kept", "removed"])

    texts = _identified(docs, key, text)
    found = stored(_runs(texts, window), "repeat-runs")
    runs = stored(_refine_runs(found), "repeat-places")
    discard(found)
    starts = _single_windows(texts, runs, window).select("row", "low", F.col("low").alias("high"))
    spans = runs.where("repeated").select("row", "low", "high").union(starts).groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    places = ArrayType(StructType([StructField("low", LongType()), StructField("high", LongType())]))
    schema = StructType([texts.schema["id"], StructField("kept", BinaryType()), StructField("removed", places)])
    return texts.join(spans, "row", "left").select("id", "text", "spans").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is cut as repeated passages, and a digest of what remains."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["high"] - r["low"])
    return cut.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
