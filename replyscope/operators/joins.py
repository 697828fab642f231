"""Joins whose keys are unevenly spread, or mostly without a partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 20
_HEAVY_SHARE = 1000


def drop_partnerless(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Remove most rows whose key is not in ``keys`` where they are, before any shuffle.

    Keys are hashed to about a million slots, as in a Bloom filter with one hash, and a row stays if its
    slot is taken. So what every task receives has at most that many numbers, whatever the size of
    ``keys``. Rows with a partner always stay; a join still has to remove the others.
    """
    slot = F.pmod(F.xxhash64(on), F.lit(_SLOTS)).cast("int").alias("_slot")
    taken = keys.filter(F.col(on).isNotNull()).select(slot).distinct()
    return rows.filter(F.col(on).isNotNull()).select("*", slot).join(F.broadcast(taken), "_slot", "left_semi").drop("_slot")


def heavy_keys(rows: DataFrame, on: str) -> DataFrame:
    """Keys that hold over a thousandth of all rows with a key; there are fewer than a thousand of them."""
    counts = rows.filter(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total")).withColumn("_one", F.lit(1))
    shares = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return shares.filter(F.col("_n") * F.lit(_HEAVY_SHARE) > F.col("_total")).select(on)


def split_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner", heavy: DataFrame | None = None,
               pieces: int = 16) -> DataFrame:
    """Join (inner or left) with the rows of a key on the left dealt over ``pieces`` parts, which each meet all of its rows on the right.

    With ``heavy``, from ``heavy_keys``, only those keys are split. Without it all are, which suits a
    right side that is far smaller than the left one.
    """
    piece = F.pmod(F.xxhash64(*left.columns), F.lit(pieces)).cast("int")
    every = F.sequence(F.lit(0), F.lit(pieces - 1))
    if heavy is not None:
        marks = F.broadcast(heavy.select(on, F.lit(True).alias("_heavy")))
        left, right = left.join(marks, on, "left"), right.join(marks, on, "left")
        piece = F.when(F.col("_heavy"), piece).otherwise(0)
        every = F.when(F.col("_heavy"), every).otherwise(F.array(F.lit(0)))
    left, right = left.withColumn("_piece", piece), right.withColumn("_piece", F.explode(every))
    return left.drop("_heavy").join(right.drop("_heavy"), [on, "_piece"], how).drop("_piece")
