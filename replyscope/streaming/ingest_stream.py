"""Score landed posts as they arrive, once each, holding back immature or unreadable ones.

Each micro-batch (``foreachBatch``) joins the arriving observations with
the backlog left by the previous batch, scores the posts that are mature at
the batch's clock (the latest landing time seen so far) and have a readable
reply count, and writes

* ``scored/batch_id=N``: the newly scored rows, in pending state;
* ``backlog/batch_id=N``: observations of posts still waiting;
* ``clock/batch_id=N``: the batch's clock;
* ``arrived/batch_id=N``: the batch as it arrived, read once from the stream.

Outputs are keyed by batch id and overwritten on replay, and batch N reads
only the outputs of batches before N, so a restart from the checkpoint
gives the same result.  A batch parses every page and reads the ids scored
so far, besides the backlog of unscored posts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.config import Params
from replyscope.operators.scoring import init_log_state, stored_ratio, to_log_schema
from replyscope.operators.timeline import consolidate_posts, is_original
from replyscope.schemas import BATCHED_LOG_SCHEMA, LOG_SCHEMA, RAW_TIMELINE_SCHEMA, TIMELINE_COLS
from replyscope.sources.pages import latest_readable_counts


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


@dataclass
class IngestStream:
    """State and per-batch logic of the streaming ingest."""

    out_dir: str
    pages: DataFrame
    log: DataFrame
    accounts: DataFrame
    params: Params

    @property
    def scored_dir(self) -> str:
        return f"{self.out_dir}/scored"

    def _part(self, name: str, batch_id: int) -> str:
        return f"{self.out_dir}/{name}/batch_id={batch_id}"

    def _previous(self, spark: SparkSession, name: str, batch_id: int, schema) -> DataFrame:
        path = self._part(name, batch_id - 1)
        if batch_id > 0 and _exists(spark, path):
            return spark.read.schema(schema).parquet(path)
        return spark.createDataFrame([], schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(self._part("arrived", batch_id))
        batch = spark.read.schema(RAW_TIMELINE_SCHEMA).parquet(self._part("arrived", batch_id))
        clock_schema = "now timestamp"
        prev_clock = self._previous(spark, "clock", batch_id, clock_schema)
        now = batch.select("fetched_at").unionByName(prev_clock.select(F.col("now").alias("fetched_at"))).agg(
            F.max("fetched_at").alias("now"))
        now.write.mode("overwrite").parquet(self._part("clock", batch_id))
        clock = spark.read.parquet(self._part("clock", batch_id)).withColumn("_one", F.lit(1))

        tracked = self.accounts.filter(F.col("toscrape") == 1).select(F.col("user").alias("screen_name")).distinct()
        arriving = batch.filter(is_original()).join(tracked, "screen_name", "left_semi").join(
            self.log.select("status_id"), "status_id", "left_anti")
        pool = self._previous(spark, "backlog", batch_id, RAW_TIMELINE_SCHEMA).unionByName(
            arriving.select(*RAW_TIMELINE_SCHEMA.fieldNames()))
        if batch_id > 0 and _exists(spark, self.scored_dir):
            done = spark.read.schema(BATCHED_LOG_SCHEMA).parquet(self.scored_dir).filter(
                F.col("batch_id") < batch_id).select("status_id")
            pool = pool.join(done, "status_id", "left_anti")
        pool.write.mode("overwrite").parquet(f"{self.out_dir}/pool/batch_id={batch_id}")
        pool = spark.read.schema(RAW_TIMELINE_SCHEMA).parquet(f"{self.out_dir}/pool/batch_id={batch_id}")

        lag = F.expr(f"INTERVAL {int(self.params.lag_hours * 3600)} SECONDS")
        ready = pool.withColumn("_one", F.lit(1)).join(F.broadcast(clock), "_one", "inner").filter(
            F.col("created_at") <= F.col("now") - lag).drop("_one", "now")
        posts = consolidate_posts(ready, zero_counts=True)
        scored = posts.join(latest_readable_counts(self.pages), "status_id", "inner").withColumn("ratio", stored_ratio())
        timed = scored.select(*TIMELINE_COLS, "reply_count", "ratio").withColumn("_one", F.lit(1)).join(
            F.broadcast(clock), "_one", "inner").drop("_one")
        rows = to_log_schema(init_log_state(timed, self.params, run_time=F.col("now")))
        rows.write.mode("overwrite").parquet(self._part("scored", batch_id))
        new_ids = spark.read.schema(LOG_SCHEMA).parquet(self._part("scored", batch_id)).select("status_id")
        pool.join(new_ids, "status_id", "left_anti").write.mode("overwrite").parquet(self._part("backlog", batch_id))

    def result(self, spark: SparkSession) -> DataFrame:
        """All rows scored so far, in log columns."""
        if not _exists(spark, self.scored_dir):
            return spark.createDataFrame([], LOG_SCHEMA)
        return spark.read.schema(BATCHED_LOG_SCHEMA).parquet(self.scored_dir).select(
            *LOG_SCHEMA.fieldNames())


def run_ingest_stream(spark: SparkSession, source_dir: str, stream: IngestStream, checkpoint: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Read landed timeline files as a stream in landing order and process every available batch."""
    source = (
        spark.readStream.schema(RAW_TIMELINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    query = (
        source.writeStream.foreachBatch(stream.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.result(spark)
