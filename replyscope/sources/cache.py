"""The timeline cache: each account's latest fetched timeline, in hashed buckets of accounts.

Accounts share a fixed number of buckets, so the number of files follows the size of the cache and not
the number of accounts. A write puts the buckets of its accounts into a folder of its own. An index,
written last, says where each bucket lies: readers see a write whole or not at all, and tables that
were read before stay valid.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replyscope.schemas import TIMELINE_COLS, TIMELINE_SCHEMA
from replyscope.workspace import exists, materialize

_INDEX = "write long, buckets int, bucket int, folder string"
_ROWS_A_BUCKET = 2_000_000


def buckets_for(n_rows: int) -> int:
    """A number of buckets for a new cache, so that replacing one account rewrites few other rows."""
    return min(max(n_rows // _ROWS_A_BUCKET, 16), 8192)


def _bucket(user: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(user), buckets).cast("int")


def _index(spark: SparkSession, path: str) -> DataFrame:
    """One row for each bucket: where it was written last."""
    if not exists(spark, f"{path}/index"):
        return spark.createDataFrame([], _INDEX)
    last = F.max(F.struct("write", "buckets", "folder")).alias("last")
    return spark.read.schema(_INDEX).parquet(f"{path}/index").groupBy("bucket").agg(last).select("bucket", "last.*")


def _read(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    folders = [f"{path}/{r['folder']}/bucket={r['bucket']}" for r in index.collect()]
    return spark.read.schema(TIMELINE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], TIMELINE_SCHEMA)


def write_timeline_cache(timeline: DataFrame, path: str, buckets: int = 64) -> None:
    """Store each account's timeline in place of its earlier one; accounts without rows in ``timeline`` keep theirs.

    ``buckets`` counts for a new cache only. Rows are spread by bucket, account and post, so a very large
    account is written by several tasks, and a read of one account skips most of its bucket. Folders of
    earlier writes stay until their owner removes them. One write at a time.
    """
    spark, index = timeline.sparkSession, _index(timeline.sparkSession, path)
    last = index.agg(F.max("write").alias("write"), F.max("buckets").alias("buckets")).first()
    write, buckets = (0, buckets) if last["write"] is None else (last["write"] + 1, last["buckets"])
    rows = timeline.select(*TIMELINE_COLS)
    if write:
        rows = materialize(rows, "timelines")
        users = rows.select("user").distinct()
        touched = users.select(_bucket(F.col("user"), F.lit(buckets)).alias("bucket")).distinct()
        earlier = _read(spark, path, index.join(touched, "bucket", "left_semi"))
        rows = rows.unionByName(earlier.join(users, "user", "left_anti"))
    folder, order = f"write-{uuid.uuid4().hex[:12]}", ["bucket", "user", "status_id"]
    rows = rows.withColumn("bucket", _bucket(F.col("user"), F.lit(buckets)))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(f"{path}/{folder}")
    written = spark.read.schema(T.StructType([*TIMELINE_SCHEMA, T.StructField("bucket", T.IntegerType())])).parquet(f"{path}/{folder}")
    entries = written.select("bucket").distinct().select(F.lit(write).cast("long").alias("write"), F.lit(buckets).alias("buckets"), "bucket", F.lit(folder).alias("folder"))
    entries.coalesce(1).write.mode("append").parquet(f"{path}/index")


def read_timeline_cache(spark: SparkSession, path: str, users: Sequence[str] | None = None) -> DataFrame:
    """The cached timelines of all accounts, or of the given ones, for which only their buckets are read."""
    index = _index(spark, path)
    if users is None:
        return _read(spark, path, index)
    wanted = spark.createDataFrame([(u,) for u in users], "user string")
    places = index.join(wanted, F.col("bucket") == _bucket(F.col("user"), F.col("buckets")), "left_semi")
    return _read(spark, path, places).where(F.col("user").isin(list(users)))
