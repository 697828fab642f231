"""Packs tokenised documents into training sequences with a grouping genetic algorithm.

A solution is a set of sequences, not a list of places: a child takes whole well-filled sequences
from one parent, loses the sequences of the other that hold the same pieces, and puts the pieces
left over where they fit best. Pieces are dealt into shards of bounded size. Several islands work
on each shard, and between epochs every island's best solution moves on to the next.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.storage import stored

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
SHARD_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
CHILDREN = 12

_MOST_WORDS = 500_000
_CHARACTERS_AT_ONCE = 1_000_000
#: Contractions, letters, single digits and punctuation of lower-case Latin-1 text.
_PARTS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^\t-\r \x85\xa00-9a-zªµºß-öø-ÿ²³¹¼½¾]+")


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, looked up by word.

    The tokenizer never joins words across white space. Many tokenizers also ignore case and split
    letters, digits and punctuation apart. Then Latin-1 text is looked up by those parts, which
    are far fewer than the words, and new parts need no further splitting. A full table is emptied.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks fill the cores already
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.by_word, self.by_part = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
        self.by_part.normalizer = normalizers.Sequence([])
        self.by_part.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.special = [t.content for t in self.by_word.get_added_tokens_decoder().values()]
        sample = "It's THEY'LL x'y ('Twas) Été, NAÏVE... 1234.5% µm² ¿Qué? a_b@c.d \xa0 «Ça» 3×4÷2 ½"
        self.latin = b"".join(self._latin([sample])) == array("I", self.by_word.encode(sample, add_special_tokens=False).ids).tobytes()

    def _look_up(self, split: list[list[str]], encoder, table: dict[str, bytes]) -> Iterator[bytes]:
        words = set().union(*split)
        if len(table) + len(words) > _MOST_WORDS:
            table.clear()
        new = [w for w in words if w not in table]
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            for word, found in zip(some, encoder.encode_batch_fast(some, add_special_tokens=False)):
                table[word] = array("I", found.ids).tobytes()
        for text in split:
            yield b"".join(map(table.__getitem__, text))

    def _latin(self, texts: list[str]) -> Iterator[bytes]:
        return self._look_up([_PARTS.findall(t.lower()) for t in texts], self.by_part, self.parts)

    def _any(self, texts: list[str]) -> Iterator[bytes]:
        return self._look_up([t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts], self.by_word, self.words)

    def _is_latin(self, text: str) -> bool:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return False
        return self.latin and not any(s in text for s in self.special)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        latin = [self._is_latin(t) for t in texts]
        found = {True: self._latin([t for t, x in zip(texts, latin) if x]), False: self._any([t for t, x in zip(texts, latin) if not x])}
        return (next(found[x]) for x in latin)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's token ids. Words not met before are encoded together for many texts."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size > _CHARACTERS_AT_ONCE:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)


_encoders: dict[str, Encoder] = {}


def token_bytes(texts: list[str], tokenizer_file: str) -> Iterator[bytes]:
    """Each text's token ids as little-endian 32-bit numbers."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file].encode(texts)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token ids and an end token, cut into pieces: ``id, piece, start, length, ids_crc32``.

    ``tokenizer`` is a file name within the folder that ``TOKENIZER_DIR`` names, or a full path.
    Null texts count as empty: a piece of the end token alone.
    """
    end = np.array([END_TOKEN], "<u4").tobytes()
    names = ["id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                rows = []
                for k, ids in enumerate(token_bytes([t or "" for t in part.column(1).to_pylist()], path)):
                    ids += end
                    for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                        content = ids[first : first + 4 * capacity]
                        rows.append((k, piece, first // 4, len(content) // 4, zlib.crc32(content)))
                owner, *columns = zip(*rows)
                yield pa.record_batch([part.column(0).take(pa.array(owner)), pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

    id_type = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, piece int, start long, length long, ids_crc32 long")


class Packer:
    """The genetic algorithm for one shard: ``sizes`` into groups of at most ``capacity``."""

    def __init__(self, sizes: list[int], capacity: int, seed: int):
        self.sizes, self.capacity, self.random = sizes, capacity, random.Random(seed)
        self.least = -(-sum(sizes) // capacity)

    def best_fit(self, groups: list[list[int]], items: list[int]) -> list[list[int]]:
        """Put each item where it leaves the least room, or in a new group."""
        sizes = self.sizes
        by_room: dict[int, list[int]] = {}
        rooms = 0  # bit r is set if a group has r places left
        for g, members in enumerate(groups):
            room = self.capacity - sum(sizes[i] for i in members)
            by_room.setdefault(room, []).append(g)
            rooms |= 1 << room
        for i in items:
            fitting = rooms >> sizes[i]
            if fitting:
                room = (fitting & -fitting).bit_length() - 1 + sizes[i]
                g = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                groups[g].append(i)
            else:
                room, g = self.capacity, len(groups)
                groups.append([i])
            room -= sizes[i]
            by_room.setdefault(room, []).append(g)
            rooms |= 1 << room
        return groups

    def descending(self, items: list[int], noise: float = 0.0) -> list[int]:
        jitter = self.random.random
        return sorted(items, key=lambda i: (-self.sizes[i] * (1 + noise * jitter()), i))

    def fitness(self, groups: list[list[int]]) -> tuple[int, float]:
        """Fewer groups are better, then groups that are full rather than all half full."""
        return -len(groups), sum((sum(self.sizes[i] for i in g) / self.capacity) ** 2 for g in groups)

    def cross(self, taker: list[list[int]], giver: list[list[int]]) -> list[list[int]]:
        filled = sorted(giver, key=lambda g: -sum(self.sizes[i] for i in g))
        injected = self.random.sample(filled[: max(1, len(filled) // 2)], max(1, len(filled) // 8))
        inside = {i for g in injected for i in g}
        kept, displaced = [list(g) for g in injected], []
        for g in taker:
            if inside.isdisjoint(g):
                kept.append(list(g))
            else:
                displaced += [i for i in g if i not in inside]
        kept.sort(key=lambda g: sum(self.sizes[i] for i in g))
        for g in kept[: max(1, len(kept) // 50)]:
            displaced += g
        return self.best_fit(kept[max(1, len(kept) // 50) :], self.descending(displaced))

    def evolve(self, elites: list[list[list[int]]]) -> list[list[int]]:
        """The best solution found, starting from ``elites``. Stops early at the fewest groups possible."""
        everything = list(range(len(self.sizes)))
        people = list(elites)
        while len(people) < POPULATION and not any(len(p) == self.least for p in people):
            people.append(self.best_fit([], self.descending(everything, 0.0 if not people else 0.1)))
        people.sort(key=self.fitness, reverse=True)
        for _ in range(CHILDREN):
            if len(people[0]) <= self.least:
                break
            taker, giver = self.random.sample(people, 2)
            people = sorted([*people, self.cross(taker, giver)], key=self.fitness, reverse=True)[:POPULATION]
        return people[0]


def _groups(places: list[int]) -> list[list[int]]:
    groups: list[list[int]] = [[] for _ in range(max(places, default=-1) + 1)]
    for i, g in enumerate(places):
        groups[g].append(i)
    return groups


def _evolved(shards: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Let every island (``shard, island, sizes, elites``) evolve; gives ``shard, island, groups, places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packer = Packer(row["sizes"], capacity, hash((row["shard"], row["island"], epoch)))
                best = packer.evolve([_groups(places) for places in row["elites"]])
                places = np.zeros(len(row["sizes"]), np.int32)
                for g, members in enumerate(best):
                    places[members] = g
                yield pa.RecordBatch.from_pylist([{"shard": row["shard"], "island": row["island"], "groups": len(best), "places": places.tolist()}], pa.schema([("shard", pa.int64()), ("island", pa.int32()), ("groups", pa.int32()), ("places", pa.list_(pa.int32()))]))

    return shards.repartition("shard", "island").mapInArrow(run, "shard long, island int, groups int, places array<int>")


def pack_pieces(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row so that each sequence holds at most ``capacity`` tokens.

    Offsets follow each other without gaps from 0. Rows that fill a sequence get one of their own.
    No row may be longer than ``capacity``. Other columns pass through; an empty table stays empty.
    """
    columns = pieces.columns
    rows = pieces.select(F.struct(*columns).alias("row"), F.col(length).cast("int").alias("size"))
    rest = rows.where(F.col("size") < capacity)
    shards = max(1, -(-rest.count() // SHARD_PIECES))
    dealt = rest.groupBy(F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard")).agg(F.sort_array(F.collect_list(F.struct("size", "row"))).alias("items"))
    dealt = stored(dealt, "packing-shards")
    sizes = dealt.select("shard", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("items.size").alias("sizes"))
    plans = _evolved(sizes.withColumn("elites", F.array().cast("array<array<int>>")), capacity, 0)
    for epoch in range(1, EPOCHS):
        plans = stored(plans, "packing-epoch")
        staying = plans.select("shard", "island", "places")
        moving = plans.select("shard", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), "places")
        elites = staying.union(moving).groupBy("shard", "island").agg(F.collect_list("places").alias("elites"))
        plans = _evolved(sizes.join(elites, ["shard", "island"]), capacity, epoch)
    best = plans.groupBy("shard").agg(F.min(F.struct("groups", "island", "places")).alias("best"))

    placed = dealt.join(best, "shard").select("shard", F.explode(F.arrays_zip(F.col("items"), F.col("best.places").alias("place"))).alias("x"))
    placed = placed.select("shard", "x.place", "x.items.size", "x.items.row").groupBy("shard", "place").agg(F.sort_array(F.collect_list(F.struct("size", "row")), asc=False).alias("members"))
    placed = placed.select((F.shiftleft("shard", 32) + F.col("place")).alias("sequence_id"), F.posexplode("members").alias("at", "m"), F.col("members.size").alias("all"))
    offset = F.aggregate(F.slice("all", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda total, size: total + size)
    whole = rows.where(F.col("size") == capacity).select((-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "row")
    return placed.select("sequence_id", offset.alias("offset"), "m.row").union(whole).select(*(F.col("row")[c].alias(c) for c in columns), "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise documents and pack their pieces: ``id, piece, start, length, ids_crc32, sequence_id, offset``."""
    return pack_pieces(stored(token_pieces(docs, tokenizer, key, text), "packing-pieces"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
