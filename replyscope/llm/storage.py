"""Tables that an operator stores between its steps, in the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from replyscope.workspace import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back: later steps don't repeat its work and survive lost executors."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(table: DataFrame) -> None:
    """Delete the folder of a table that ``stored`` made in this process and that no later step reads."""
    folder = _folders.pop(table)
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
