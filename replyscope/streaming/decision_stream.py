"""Carry the log across stream batches and announce at most one post per account per batch.

Each micro-batch adds the arriving scored rows to the log left by the previous
batch and runs one decision cycle over the accounts that got new rows.  It writes
those accounts' rows and what it changed, never the whole log (see
``replyscope.sources.log_store``).  The outputs of batch N are written under
``batch_id=N`` and read only by later batches, so a replayed batch rewrites them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.config import UTC, Params
from replyscope.plans.decide import decide
from replyscope.schemas import LOG_COLS, LOG_SCHEMA
from replyscope.sources.log_store import LogVersion, write_part
from replyscope.streaming.ingest_stream import _exists


@dataclass
class DecisionStream:
    out_dir: str
    accounts: DataFrame
    account_info: DataFrame
    receipts: DataFrame | None
    params: Params
    initial_log: LogVersion | None = None

    def _part(self, name: str, batch_id: int) -> str:
        return f"{self.out_dir}/{name}/batch_id={batch_id}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = self.initial_log or LogVersion(spark)
        if batch_id > 0 and _exists(spark, self._part("log", batch_id - 1)):
            log = LogVersion.load(spark, self._part("log", batch_id - 1))
        arrived = write_part(batch.select(*LOG_COLS), self._part("arrived", batch_id), check=False, mode="overwrite")
        log = log.with_part(arrived)

        # The run time is the latest run stamp seen, so a later batch can announce again after the cooldown.
        latest = log.added().agg(F.unix_micros(F.max("timestamp_scrape"))).first()[0]
        params = self.params if latest is None else self.params.with_(now=datetime.fromtimestamp(latest / 1e6, UTC))

        def store(df: DataFrame, name: str) -> DataFrame:
            path = self._part(name, batch_id)
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        users = spark.read.schema(LOG_SCHEMA).parquet(arrived.folder).select("user").distinct()
        touched = store(log.read().join(users, "user", "left_semi").select(*LOG_COLS), "touched")
        d = decide(touched, self.accounts, self.account_info, self.receipts, params, materialize=store)
        changes = write_part(d.changes, self._part("changes", batch_id), changes=True, mode="overwrite")
        d.outbox.write.mode("overwrite").parquet(self._part("outbox", batch_id))
        log = log.with_part(changes).compacted(self._part("merged", batch_id), mode="overwrite")
        log.save(self._part("log", batch_id), mode="overwrite")

    def latest_log(self, spark: SparkSession) -> DataFrame:
        root = f"{self.out_dir}/log"
        if not _exists(spark, root):
            return spark.createDataFrame([], LOG_SCHEMA)
        last = spark.read.parquet(root).agg(F.max("batch_id")).first()[0]
        return LogVersion(spark).read() if last is None else LogVersion.load(spark, self._part("log", last)).read()

    def outbox(self, spark: SparkSession) -> DataFrame:
        root = f"{self.out_dir}/outbox"
        return spark.read.parquet(root)


def run_decision_stream(spark: SparkSession, source_dir: str, stream: DecisionStream, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Process every available file of scored rows as a stream of decision cycles."""
    source = (
        spark.readStream.schema(LOG_SCHEMA)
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
    return stream.latest_log(spark)
