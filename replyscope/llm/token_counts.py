"""Token counts of documents of any length, by encoding overlapping chunks and splicing them.

A huge document is cut into chunks that many tasks encode. A chunk starts anywhere, so its first
tokens may be wrong. Each chunk therefore runs on into the next one, and the two are spliced at the
first place where both begin a word. A byte-level tokenizer looks ahead but never back when it
splits words. So from a place where both begin a word on, both see the same words and tokens. Where
two chunks share no such place, the document is encoded again with larger chunks and overlaps.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.byte_tokens import ByteEncoder, load_tokenizer, special_strings
from replyscope.llm.storage import discard, stored

CHUNK = 1 << 15
OVERLAP = 1 << 9
WIDER = 16
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

_CHARACTERS_AT_ONCE = 1_000_000
_MARKS = "array<struct<at: int, tokens: long>>"
_loaded: dict[tuple, object] = {}


def _once(make, tokenizer: str):
    """What ``make`` loads from a tokenizer file, once in each worker process."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    if (make, path) not in _loaded:
        _loaded[make, path] = make(path)
    return _loaded[make, path]


def _whole(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Counts of texts that are encoded in one piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _once(ByteEncoder, tokenizer)
        for batch in batches:
            counts, waiting, size = [], [], 0
            for text in batch.column(2):
                waiting.append(text.as_py())
                size += len(waiting[-1])
                if size > _CHARACTERS_AT_ONCE:
                    counts += [len(ids) // 4 for ids in encoder.encode(waiting)]
                    waiting, size = [], 0
            counts += [len(ids) // 4 for ids in encoder.encode(waiting)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "n_bytes", "text").mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long")


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Overlapping chunks of each text, spread evenly over the tasks: ``row, id, n_bytes, k, last, part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(3)):
                text = text.as_py()
                starts = range(0, max(1, len(text) - overlap), chunk)
                for at in range(0, len(starts), 64):
                    some = starts[at : at + 64]
                    numbers = range(at, at + len(some))
                    owner = pa.array([i] * len(some))
                    columns = [pa.array(numbers, pa.int64()), pa.array([k == len(starts) - 1 for k in numbers]), pa.array([text[s : s + chunk + overlap] for s in some], pa.string())]
                    yield pa.record_batch([*(batch.column(c).take(owner) for c in range(3)), *columns], ["row", "id", "n_bytes", "k", "last", "part"])

    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.select("row", "id", "n_bytes", "text").mapInArrow(run, f"row long, id {id_type}, n_bytes long, k long, last boolean, part string")
    return found.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def word_marks(encoding, low: int, high: int, shift: int) -> list[dict[str, int]]:
    """Where words begin from ``low`` up to ``high``, less ``shift``, and how many tokens come before each."""
    places, words = encoding.offsets, encoding.word_ids
    first, upto = bisect_left(places, (low, 0)), bisect_left(places, (high, 0))
    return [{"at": places[i][0] - shift, "tokens": i} for i in range(first, upto) if i == 0 or words[i] != words[i - 1]]


def _seams(chunks: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """What each chunk knows of the seams at its two ends: ``row, id, n_bytes, seam, before, after``.

    Words that begin close to a chunk's end are left out: what follows could still change them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = _once(load_tokenizer, tokenizer)
        margin = 4 + max(map(len, special_strings(load)), default=0)
        for batch in batches:
            owner, seam, before, after = [], [], [], []
            for i, (k, last, part) in enumerate(zip(*(batch.column(c).to_pylist() for c in (3, 4, 5)))):
                encoding = load.encode(part, add_special_tokens=False)
                if k:
                    owner.append(i)
                    seam.append(k)
                    before.append(None)
                    after.append(word_marks(encoding, 0, overlap, 0))
                owner.append(i)
                seam.append(k + 1)
                before.append([{"at": 0, "tokens": len(encoding)}] if last else word_marks(encoding, chunk, chunk + overlap - margin, chunk))
                after.append([{"at": 0, "tokens": 0}] if last else None)
            marks = pa.list_(pa.struct([("at", pa.int32()), ("tokens", pa.int64())]))
            columns = [*(batch.column(c).take(pa.array(owner, pa.int64())) for c in range(3)), pa.array(seam, pa.int64()), pa.array(before, marks), pa.array(after, marks)]
            yield pa.record_batch(columns, ["row", "id", "n_bytes", "seam", "before", "after"])

    id_type = chunks.schema["id"].dataType.simpleString()
    return chunks.mapInArrow(run, f"row long, id {id_type}, n_bytes long, seam long, before {_MARKS}, after {_MARKS}")


def _spliced(seams: DataFrame) -> DataFrame:
    """Each text's count from its seams, null if one has no common word start.

    At a seam, the tokens before the splice count in the chunk before it, and not in the one after.
    """
    both = seams.groupBy("row", "id", "n_bytes", "seam").agg(F.count("before").alias("copies"), F.max("before").alias("before"), F.max("after").alias("after"))
    common = F.expr("get(filter(before, b -> exists(after, a -> a.at = b.at)), 0)")
    both = both.withColumn("splice", common).withColumn("gain", F.expr("splice.tokens - get(filter(after, a -> a.at = splice.at), 0).tokens"))
    whole = F.count("gain") == F.count("*")
    return both.groupBy("row", "id", "n_bytes").agg(F.max("copies").alias("copies"), F.when(whole, F.sum("gain")).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str = TOKENIZER, key: str = "doc_id", text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``id, n_bytes, n_tokens`` for every row: the text's length in UTF-8 and its tokens.

    ``tokenizer`` is the JSON file of a byte-level tokenizer: a name within the folder that
    ``TOKENIZER_DIR`` names on every worker, or a full path. No tokens are added; special strings in
    a text count as the tokenizer takes them. Null texts count as empty, with no tokens. Repeated
    rows, repeated ids and null ids each keep their own row. Other columns don't matter.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    found = _whole(texts.where(F.char_length("text") <= chunk), tokenizer)
    rest = texts.where(F.char_length("text") > chunk).withColumn("row", F.xxhash64("id", "text"))
    while True:
        seams = stored(_seams(_chunks(rest, chunk, overlap), tokenizer, chunk, overlap), "token-seams")
        counts = stored(_spliced(seams), "token-counts")
        discard(seams)
        done = counts.where("n_tokens IS NOT NULL")
        found = found.union(done.select("id", "n_bytes", "n_tokens", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("col"))
        open_rows = counts.where("n_tokens IS NULL").select("row")
        if open_rows.isEmpty():
            return found
        rest = rest.join(open_rows, "row", "left_semi")
        chunk, overlap = chunk * WIDER, overlap * WIDER


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's length in bytes and tokens, and whether it is over 512 tokens long."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
