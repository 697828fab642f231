"""Per-group selection that holds up when one group holds a third of all rows.

* ``best_row``: one row per group through ``max(struct(...))``, a plain
  aggregate with map-side partial aggregation, so a hot group is reduced
  on every mapper before the shuffle instead of landing whole in one task.
* ``top_k``: ``row_number() <= k``; Spark plans it with a partial
  ``WindowGroupLimit`` before the shuffle, so each mapper ships at most k
  rows per group (for k up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
* ``rank_within``: a full per-group rank without a per-group window: a
  range-partitioned sort splits a hot group over many tasks, each task
  ranks its slice, and per-slice row counts (one small row per task and
  group) supply the offsets.  The slice assignment is stored once, since
  the range bounds are sampled and may differ if recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replyscope.workspace import materialize


def _key(key) -> Column:
    """An ordering key given as a column name, a Column, or a function returning one."""
    if callable(key):
        return key()
    return F.col(key) if isinstance(key, str) else key


def _orderable(df: DataFrame, key) -> Column:
    return _key(key)


def _negated(df: DataFrame, key: Column, name: str) -> Column:
    """A key whose natural order is reversed, for 'smallest wins' inside a max."""
    dtype = df.select(key.alias(name)).schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(key.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(key)
    if isinstance(dtype, T.BooleanType):
        return -key.cast("int")
    return -key


def best_row(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[tuple[Column | str, str]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``by`` group: the first row in ``order``, a list of
    ``(key, "desc" | "asc")``.  Null keys lose.  Rows equal in every key and
    kept column collapse to one, and remaining ties go to the largest kept
    values, so the result is deterministic.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c not in by])
    fields = []
    for i, (key, direction) in enumerate(order):
        k = _orderable(df, key)
        if direction == "asc":
            k = _negated(df, k, f"_k{i}")
        fields.append(k.alias(f"_k{i}"))
    fields.append(F.struct(*[F.col(c) for c in keep]).alias("_row"))
    best = df.groupBy(*by).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*by, *[F.col("_best._row")[c].alias(c) for c in keep])


def _sort_cols(order: Sequence[tuple[Column | str, str]]) -> list[Column]:
    cols = []
    for key, direction in order:
        k = _key(key)
        cols.append({
            "desc": k.desc_nulls_last,
            "asc": k.asc_nulls_last,
            "desc_nulls_first": k.desc_nulls_first,
            "asc_nulls_first": k.asc_nulls_first,
        }[direction]())
    return cols


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[tuple[Column | str, str]],
    k: int,
    position: str | None = None,
    salts: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``; optionally their 1-based position.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark limits
    each group on the mappers before the shuffle.  Above it, a first pass
    keeps the ``k`` best rows of each group within each of ``salts``
    hash slices, so a hot group is spread over many tasks, and a second
    pass keeps the ``k`` best of at most ``k * salts`` rows per group.
    """
    name = position or "_pos"
    sort_cols = _sort_cols(order)
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if k > threshold and salts > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
        first = Window.partitionBy(*by, "_salt").orderBy(*sort_cols)
        df = df.withColumn("_salt", salt).withColumn("_p1", F.row_number().over(first)).filter(
            F.col("_p1") <= k).drop("_salt", "_p1")
    w = Window.partitionBy(*by).orderBy(*sort_cols)
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if position else out.drop(name)


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[tuple[Column | str, str]],
    rank_col: str = "rank",
    num_slices: int | None = None,
    rank_type: str = "int",
    weight: str | None = None,
) -> DataFrame:
    """Every row with its 1-based position inside its group in ``order``.

    With ``weight``, a row stands for that many equal ones and gets the
    position of the last of them.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _sort_cols(order)
    sliced = materialize(
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in by], *sort_cols).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "ranked_slices",
    )
    in_slice = Window.partitionBy("_slice", *by).orderBy(*sort_cols)
    position = F.sum(weight).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) if weight else F.row_number().over(in_slice)
    local = sliced.withColumn("_local", position)
    sizes = local.groupBy("_slice", *by).agg(F.max("_local").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_slice", *by, "_offset")
    joined = local.join(offsets, on=["_slice", *by], how="inner")
    return joined.withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast(rank_type)).drop(
        "_slice", "_local", "_offset"
    )
