"""Turns pasted chat transcripts into turns with roles, by a hidden Markov model over lines.

A hidden state is a role that begins or goes on speaking. It shows in a line's speaker marker
("User:", "[bot]"), its length, how it ends and whether a blank line comes before. Counts from
labelled transcripts give the model; the Viterbi algorithm then finds the likeliest states of a
whole transcript, so that a missing or unknown marker is made up for by the lines around it.

Long transcripts are cut into blocks. Each block first reports its best score for every state
before it and at its end; those scores chain into the best states at the cuts, and the blocks are
then solved alone. The result is that of one pass over the whole transcript.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replyscope.llm.storage import stored

BLOCK_LINES = 1 << 16
MARKERS = 4096
_MARKER = r"^[^\p{L}\p{N}]{0,8}(\p{L}[\p{L} ]{0,19})[^\p{L}\p{N}\s]*[:>\]|]+\s*"
#: Number of values of each line feature: marker, length, ending, start.
_VALUES = (MARKERS, 16, 4, 3)


UNKNOWN_ROLE = "unknown"


class RoleModel(NamedTuple):
    """Log probabilities; state ``2 * r`` begins role ``r`` and ``2 * r + 1`` goes on with it."""

    roles: list[str]
    start: np.ndarray
    after: np.ndarray
    shows: list[np.ndarray]

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(table[:, features[:, k]].T for k, table in enumerate(self.shows))


def line_features(text: Column) -> Column:
    """What a line shows, as an array of small numbers."""
    marker = F.lower(F.regexp_extract(text, _MARKER, 1))
    ending = F.when(text.rlike(r"\?\s*$"), 1).when(text.rlike(r"[.!]\s*$"), 2).when(text.rlike(r":\s*$"), 3).otherwise(0)
    start = F.when(F.trim(text) == "", 0).when(text.rlike(r"^\s*[-*\d#`]"), 1).otherwise(2)
    length = F.least(F.floor(F.log2(F.length(text) + 1)), F.lit(15))
    return F.array(F.when(marker == "", 0).otherwise(1 + F.pmod(F.xxhash64(marker), F.lit(MARKERS - 1))).cast("int"), length.cast("int"), ending, start)


def learn_roles(lines: DataFrame, conversation: str = "conv_id", line: str = "line", text: str = "text", role: str = "role", begins: str = "begins") -> RoleModel:
    """Count states and what they show in labelled lines. Lines without a role are left out. Without labelled lines every turn has the role ``unknown``."""
    rows = lines.where(F.col(role).isNotNull()).select(F.col(conversation).alias("c"), F.col(line).alias("l"), F.col(role).alias("role"), F.coalesce(F.col(begins), F.lit(False)).alias("begins"), line_features(F.coalesce(F.col(text), F.lit(""))).alias("f"))
    roles = sorted(r["role"] for r in rows.select("role").distinct().collect()) or [UNKNOWN_ROLE]
    place = {name: k for k, name in enumerate(roles)}
    shows = [np.full((2 * len(roles), n), 0.5 / n**0.5) for n in _VALUES]
    for r in rows.select("role", "begins", F.posexplode("f").alias("k", "value")).groupBy("role", "begins", "k", "value").count().collect():
        shows[r["k"]][2 * place[r["role"]] + (not r["begins"]), r["value"]] += r["count"]
    before = F.lag(F.struct("role", "begins")).over(Window.partitionBy("c").orderBy("l"))
    after, start = np.full((2 * len(roles), 2 * len(roles)), 0.1), np.full(2 * len(roles), 0.1)
    after[:, 1::2] = 1e-6
    start[1::2] = 1e-6
    for k in range(len(roles)):
        after[2 * k : 2 * k + 2, 2 * k + 1] = 0.1
    for r in rows.withColumn("before", before).groupBy("role", "begins", "before").count().collect():
        state = 2 * place[r["role"]] + (not r["begins"])
        if r["before"] is None:
            start[state] += r["count"]
        else:
            after[2 * place[r["before"]["role"]] + (not r["before"]["begins"]), state] += r["count"]
    return RoleModel(roles, np.log(start / start.sum()), np.log(after / after.sum(axis=1, keepdims=True)), [np.log(t / t.sum(axis=1, keepdims=True)) for t in shows])


def block_scores(model: RoleModel, features: np.ndarray, first: bool) -> np.ndarray:
    """Best score of a block for each state before it (row) and at its end. Nothing comes before a first block."""
    shown = model.emissions(features)
    score = (np.tile(model.start, (len(model.start), 1)) if first else model.after) + shown[0]
    for e in shown[1:]:
        score = (score[:, :, None] + model.after[None]).max(axis=1) + e
    return score


def best_states(model: RoleModel, features: np.ndarray, before: int | None, last: int | None) -> np.ndarray:
    """The likeliest states of a block, given the state before it and at its end."""
    shown = model.emissions(features)
    score = (model.start if before is None else model.after[before]) + shown[0]
    back = np.zeros(shown.shape, np.int64)
    for t in range(1, len(shown)):
        step = score[:, None] + model.after
        back[t] = step.argmax(axis=0)
        score = step.max(axis=0) + shown[t]
    states = np.empty(len(shown), np.int64)
    states[-1] = score.argmax() if last is None else last
    for t in range(len(shown) - 1, 0, -1):
        states[t - 1] = back[t, states[t]]
    return states


def _chain(tables: list[np.ndarray]) -> list[int]:
    """Best state at the end of each block."""
    score, back = tables[0][0], []
    for table in tables[1:]:
        step = score[:, None] + table
        back.append(step.argmax(axis=0))
        score = step.max(axis=0)
    ends = [int(score.argmax())]
    for choice in reversed(back):
        ends.append(int(choice[ends[-1]]))
    return ends[::-1]


def parse_transcripts(lines: DataFrame, model: RoleModel, conversation: str = "conv_id", line: str = "line", text: str = "text", block_lines: int = BLOCK_LINES) -> DataFrame:
    """``id, turn, role, text, rendered`` for each turn of every transcript.

    Turns count from 0. ``text`` joins a turn's lines without the speaker marker; ``rendered`` is
    its canonical form. Null texts are blank lines and null line numbers come first. Equal line
    numbers are ordered by their text.
    """
    number = F.coalesce(F.col(line).cast("long"), F.lit(0).cast("long"))
    rows = lines.select(F.col(conversation).alias("id"), number.alias("line"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("id", F.floor(F.col("line") / block_lines).alias("block"), F.struct("line", "text", line_features(F.col("text")).alias("f")).alias("x"))
    blocks = stored(rows.groupBy("id", "block").agg(F.sort_array(F.collect_list("x")).alias("lines")), "transcript-blocks")
    first = F.row_number().over(Window.partitionBy("id").orderBy("block")) == 1
    id_type = rows.schema["id"].dataType.simpleString()

    def features(cell: pa.Scalar) -> np.ndarray:
        return np.asarray(cell.values.flatten(), dtype=np.int64).reshape(-1, len(_VALUES))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [block_scores(model, features(f), start.as_py()).ravel().tolist() for f, start in zip(batch.column(2), batch.column(3))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(tables, pa.list_(pa.float64()))], ["id", "block", "table"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.start)
        for batch in batches:
            ends = [_chain([np.reshape(t, (size, size)) for t in tables]) for tables in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(ends, pa.list_(pa.int32()))], ["id", "blocks", "ends"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = [best_states(model, features(f), before.as_py(), last.as_py()).tolist() for f, before, last in zip(*batch.columns[2:])]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(states, pa.list_(pa.int32()))], ["id", "block", "states"])

    many = blocks.select("id", "block", F.col("lines.f").alias("f"), first.alias("first"))
    tables = many.mapInArrow(score, f"id {id_type}, block long, table array<double>").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("block", "table"))).alias("all"))
    ends = tables.select("id", F.col("all.block").alias("blocks"), F.col("all.table").alias("tables")).mapInArrow(join, f"id {id_type}, blocks array<long>, ends array<int>")
    ends = ends.select("id", F.posexplode(F.arrays_zip("blocks", "ends")).alias("k", "e"), "ends").select(F.col("id").alias("of"), F.col("e.blocks").alias("at"), F.when(F.col("k") > 0, F.get("ends", F.col("k") - 1)).alias("before"), F.col("e.ends").alias("last"))
    same = blocks.id.eqNullSafe(ends["of"]) & (blocks.block == ends["at"])
    states = blocks.join(ends, same).select("id", "block", F.col("lines.f").alias("f"), "before", "last").mapInArrow(solve, f"id {id_type}, block long, states array<int>")
    states = stored(states, "transcript-states").select(F.col("id").alias("of"), F.col("block").alias("at"), "states")

    begun = F.size(F.filter("states", lambda s: s % 2 == 0))
    earlier = F.coalesce(F.sum(begun).over(Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    solved = states.withColumn("earlier", earlier)
    said = blocks.join(solved, blocks.id.eqNullSafe(solved["of"]) & (blocks.block == solved["at"]))
    said = said.select("id", "earlier", "block", F.posexplode(F.arrays_zip("lines", "states")).alias("k", "x"))
    nth = F.sum((F.col("x.states") % 2 == 0).cast("int")).over(Window.partitionBy("id", "block").orderBy("k"))
    said = said.withColumn("turn", F.greatest(F.col("earlier") + nth - 1, F.lit(0)))
    clean = F.when(F.col("x.states") % 2 == 0, F.regexp_replace("x.lines.text", _MARKER, "")).otherwise(F.col("x.lines.text"))
    names = F.array(*(F.lit(name) for name in model.roles))
    turns = said.groupBy("id", "turn").agg(F.sort_array(F.collect_list(F.struct("block", "k", clean.alias("text"), F.col("x.states").alias("state")))).alias("all"))
    role = F.get(names, F.floor(F.col("all")[0]["state"] / 2).cast("int"))
    turns = turns.select("id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.regexp_replace(F.array_join("all.text", "\n"), r"^\s+|\s+$", "").alias("text"))
    return turns.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>")))
