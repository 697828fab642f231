"""The score log as parts that are merged when it is read.

Nothing rewrites the log. An ingest run adds a part with its new rows. A decision run adds a part
with the rows that it changed, each beside the identity of the row it replaces. A version lists the
parts that make up the log after a run, so an earlier version stays readable. Now and then a run
merges all parts into one, which keeps their number and the work of a read bounded.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replyscope.functions import id_num
from replyscope.operators.quality import act_on_invariants, invariant_counts, invariant_report
from replyscope.schemas import LOG_COLS, LOG_SCHEMA

#: Parts are merged when a version has more of them, or when over a quarter of its rows are changes.
MOST_PARTS = 32

_REPLACES = ["replaces", "replaces_too"]
CHANGES_SCHEMA = T.StructType([*LOG_SCHEMA.fields, *(T.StructField(c, T.LongType()) for c in _REPLACES)])
_PARTS_SCHEMA = "place int, folder string, changes boolean, n_rows long, lowest_id decimal(20,0), highest_id decimal(20,0)"


def row_identity() -> list[Column]:
    """Two 64-bit hashes of all columns, nulls included. Rows that are equal in all columns have the same."""
    cells = [x for c in LOG_COLS for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*order).alias(name) for order, name in zip((cells, cells[::-1]), _REPLACES)]


def merge_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Each distinct row once, with changed rows in place of those they replace.

    A changed row may be changed again. It must never return to an earlier state, as that state's identity is gone.
    """
    everything = rows.select(*LOG_COLS).unionByName(changes.select(*LOG_COLS)).dropDuplicates()
    replaced = changes.select(*_REPLACES)
    return everything.select("*", *row_identity()).join(replaced, _REPLACES, "left_anti").select(*LOG_COLS)


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct rows, with those that were changed in their new state. ``changes`` must come from these very rows."""
    new = changes.select(*_REPLACES, F.struct(*LOG_COLS).alias("row"))
    old = rows.select(F.struct(*LOG_COLS).alias("old"), *row_identity())
    return old.join(new, _REPLACES, "left").select(F.coalesce("row", "old").alias("row")).select("row.*")


@dataclass(frozen=True)
class Part:
    """A folder of new or changed rows. The range of its post ids is unknown for a log that came from elsewhere."""

    folder: str
    changes: bool = False
    n_rows: int | None = None
    lowest_id: Decimal | None = None
    highest_id: Decimal | None = None

    def may_hold(self, lowest: Decimal, highest: Decimal) -> bool:
        if self.n_rows is None:
            return True
        return self.lowest_id is not None and self.lowest_id <= highest and lowest <= self.highest_id


def write_part(df: DataFrame, folder: str, changes: bool = False, check: bool = True, mode: str = "error") -> Part:
    """Write rows as a part. Its size, id range and broken state rules are observed during the write."""
    seen = Observation()
    sid = id_num("status_id")
    counts = [F.count(F.lit(1)).alias("n_rows"), F.min(sid).alias("lowest_id"), F.max(sid).alias("highest_id"), *invariant_counts()]
    df.observe(seen, *counts).write.mode(mode).parquet(folder)
    found = seen.get
    if check:
        act_on_invariants(invariant_report(found), warn_only=(3,), fail=False)
    return Part(folder, changes, found["n_rows"], found["lowest_id"], found["highest_id"])


@dataclass(frozen=True)
class LogVersion:
    """The log after one run."""

    spark: SparkSession = field(repr=False, compare=False)
    parts: tuple[Part, ...] = ()

    @staticmethod
    def landed(spark: SparkSession, path: str) -> LogVersion:
        """A log that lies in one Parquet table."""
        return LogVersion(spark, (Part(path),))

    @staticmethod
    def load(spark: SparkSession, path: str) -> LogVersion:
        """The version that a run saved."""
        rows = spark.read.schema(_PARTS_SCHEMA).parquet(path).orderBy("place").collect()
        return LogVersion(spark, tuple(Part(*row[1:]) for row in rows))

    def save(self, path: str, mode: str = "error") -> None:
        rows = [(i, p.folder, p.changes, p.n_rows, p.lowest_id, p.highest_id) for i, p in enumerate(self.parts)]
        self.spark.createDataFrame(rows, _PARTS_SCHEMA).coalesce(1).write.mode(mode).parquet(path)

    def with_part(self, part: Part) -> LogVersion:
        """This version and a further part; an empty one adds nothing."""
        return self if part.n_rows == 0 else LogVersion(self.spark, (*self.parts, part))

    def _scan(self, parts: list[Part], schema: T.StructType) -> DataFrame:
        """One scan of all given parts, so that plans don't grow with their number."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(p.folder for p in parts))

    def added(self, lowest_id: Decimal | None = None, highest_id: Decimal | None = None) -> DataFrame:
        """Rows as they were first added, repeats kept. With an id range, parts that can't hold such a post are not read."""
        parts = [p for p in self.parts if not p.changes]
        if lowest_id is not None:
            parts = [p for p in parts if p.may_hold(lowest_id, highest_id)]
        return self._scan(parts, LOG_SCHEMA)

    def read(self) -> DataFrame:
        """The log as it stands: every distinct row, in its latest state."""
        changes = [p for p in self.parts if p.changes]
        if not changes:
            return self.added().dropDuplicates()
        return merge_changes(self.added(), self._scan(changes, CHANGES_SCHEMA))

    def compacted(self, folder: str, mode: str = "error") -> LogVersion:
        """This version, with all parts merged into a new one if there are many or much has changed. The old parts stay."""
        sizes = [(p.changes, p.n_rows or 0) for p in self.parts]
        changed = sum(n for changes, n in sizes if changes)
        known = all(p.n_rows is not None for p in self.parts)
        if len(self.parts) <= MOST_PARTS and not (known and 4 * changed > sum(n for _, n in sizes)):
            return self
        return LogVersion(self.spark, (write_part(self.read(), folder, check=False, mode=mode),))
