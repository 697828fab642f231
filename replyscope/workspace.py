"""Where jobs write the tables they produce.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``; when that is unset it goes under the warehouse
folder (``spark.sql.warehouse.dir``).  Every run writes to a fresh folder of
its own, so nothing is ever deleted or overwritten across runs.  What lasts
from run to run lies in a folder that belongs to the data it was made from.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write, read from the session."""
    conf = spark.sparkContext.getConf()
    root = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/replyscope"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job."""
    return f"{output_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, label: str, data_dir: str) -> str:
    """The folder that all runs over one data folder share."""
    return f"{output_root(spark)}/{label}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark can read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def materialize(df, label: str = "stage"):
    """Cut lineage: store ``df`` once so every later use sees the same rows.

    Uses a reliable ``checkpoint()`` when the session has a checkpoint
    folder, otherwise writes Parquet under the output root; both survive
    the loss of executors.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


_RUNS = "run_micros long, folder string, again long"


@dataclass
class RunRecord:
    """Which runs of a job over a data folder have finished, and where each wrote its tables.

    A run is recorded last, so one that stopped halfway doesn't count. Each run writes to a fresh
    folder; one for the same run time as an earlier one takes its place.
    """

    spark: SparkSession
    label: str
    data_dir: str

    @property
    def path(self) -> str:
        return lasting_dir(self.spark, f"{self.label}-runs", self.data_dir)

    def finished(self) -> dict[int, str]:
        """Folder of the last finished run for each run time, earliest time first."""
        return {at: folder for at, (_, folder) in self._latest().items()}

    def before(self, now: datetime) -> str | None:
        """Folder of the last finished run for the latest time before ``now``, if there is one."""
        return next((folder for at, folder in reversed(self.finished().items()) if at < run_micros(now)), None)

    def _latest(self) -> dict[int, tuple[int, str]]:
        """How often each run time was run again, and the folder of its last run."""
        if not exists(self.spark, self.path):
            return {}
        rows = self.spark.read.schema(_RUNS).parquet(self.path)
        last = F.max(F.struct(F.coalesce("again", F.lit(0)).alias("again"), "folder")).alias("last")
        return dict(sorted((r["run_micros"], tuple(r["last"])) for r in rows.groupBy("run_micros").agg(last).collect()))

    def record(self, now: datetime, folder: str) -> None:
        at = run_micros(now)
        row = [(at, folder, self._latest().get(at, (-1, ""))[0] + 1)]
        self.spark.createDataFrame(row, _RUNS).coalesce(1).write.mode("append").parquet(self.path)


def run_micros(now: datetime) -> int:
    """A run time as microseconds since 1970."""
    return round(now.timestamp() * 1_000_000)
