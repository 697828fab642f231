"""Prepares a training corpus from raw documents, stage by stage.

Toxic documents go, one document of each group of near copies stays, passages that repeat across
documents are cut, documents that hold a benchmark item go, and the rest is packed into training
sequences. Each stage is written as Parquet and read again, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.decontaminate import find_items
from replyscope.llm.packing import pack_documents
from replyscope.llm.repeats import remove_repeats
from replyscope.llm.simhash import simhash_groups
from replyscope.llm.storage import stored
from replyscope.llm.toxicity import CATEGORIES, classify_toxicity


#: Nearly every passage of more than fifty words is longer than this.
PASSAGE_BYTES = 240


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't count as toxic."""
    found = classify_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), CATEGORIES, whole_rows=True)
    return found.where("toxic < 0.5").select("id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id. Null ids are the smallest.

    Rows count, not ids: of different texts under one id each is judged by itself, and of rows that are equal in all columns one stays.
    """
    row = F.struct("doc_id", F.xxhash64(*docs.columns).alias("row"))
    first = simhash_groups(docs.withColumn("doc_id", row)).where("id = component_id").groupBy("id").count()
    first = stored(first.select("id.row", F.col("id.doc_id").alias("first_id"), "count"), "corpus-firsts")
    found = docs.withColumn("row", row["row"]).join(first, "row").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    once, repeated = found.where("count = 1"), found.where("count > 1").dropDuplicates(["doc_id", "row"])
    return once.union(repeated).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the passages that it shares with others or repeats itself."""
    rest = F.struct(*(c for c in docs.columns if c != "text"))
    cut = remove_repeats(docs.select(rest.alias("rest"), "text"), key="rest", whole_characters=True, window=PASSAGE_BYTES)
    cut = cut.select("id.*", F.col("kept").cast("string").alias("text"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Documents without an id stay."""
    found = find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document goes in the training sequences."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
