"""Finds licence notices in documents: MinHash over overlapping windows, then exact shingles.

Notices are sorted into size classes. For each class a document's five-word shingles are cut into
windows of twice the class's largest notice, each half overlapping the next, so every notice lies
in one window. The number of MinHash values is set so that a window which holds enough of a notice
agrees with it on at least one value almost surely. Notices retrieved that way are then checked by
the share of their shingles that the window holds.

Everything is a DataFrame expression. Documents that share no shingle at all with any notice can't
hold one, and are set aside before their windows are hashed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.storage import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS_RATE = 1e-4

#: Notices in common use, by licence identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
}


def shingles(text: Column) -> Column:
    """Hashes of every run of five words; case and punctuation don't count. Shorter texts have none."""
    words = F.filter(F.split(F.lower(text), r"[\x00-/:-@\[-`{-\x7f]+"), lambda w: w != "")

    def hashed(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(F.size(w) >= SHINGLE_WORDS, runs).otherwise(F.array().cast("array<bigint>"))

    return F.element_at(F.transform(F.array(words), hashed), 1)


def band_count(largest: int, containment: float = CONTAINMENT, miss_rate: float = MISS_RATE) -> int:
    """Bands of one MinHash value each that a class needs, so that a notice is missed at most at the given rate."""
    smallest = largest // 2 + 1
    shared = math.ceil(containment * smallest)
    similarity = shared / (2 * largest + smallest - shared)
    return math.ceil(math.log(miss_rate) / math.log(1 - similarity))


def _bands(window: Column, bands: int) -> Column:
    """The least shingle of a window in each of several random orders."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda k: F.array_min(F.transform(window, lambda x: F.xxhash64(x, k))))


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = CONTAINMENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, license, containment, first_word`` for every notice that a document holds.

    ``containment`` is the largest share of the notice's distinct shingles within one window, and
    ``first_word`` counts the words before that window. Whole texts are searched. Null texts, and
    texts or notices of fewer than five words, match nothing. Rows that repeat an id are reported
    once. ``notices`` is a table of bounded size that every task holds.
    """
    spark = docs.sparkSession
    rows = spark.createDataFrame(list((NOTICES if notices is None else notices).items()), "license string, notice string")
    known = rows.select("license", F.array_distinct(shingles(F.col("notice"))).alias("own")).where(F.size("own") > 0)
    known = known.withColumn("largest", F.expr("CAST(pow(2, ceil(log2(size(own)))) AS INT)"))
    sizes = sorted(row["largest"] for row in known.select("largest").distinct().collect())
    every = F.array(*(F.lit(x) for x in sorted({x for row in known.collect() for x in row["own"]}))).cast("array<bigint>")
    # explode keeps the filter above the shingles, so that they are made once.
    held = docs.select(F.col(key).alias("id"), F.explode(F.array(shingles(F.col(text).cast("string")))).alias("all"))
    held = stored(held.where(F.arrays_overlap("all", every)), "license-candidates")

    found = None
    for largest in sizes:
        bands = band_count(largest, containment)
        own = known.where(F.col("largest") == largest).select("license", "own", F.posexplode(_bands(F.col("own"), bands)).alias("band", "value"))
        at = F.sequence(F.lit(0), F.size("all") - 1, F.lit(largest))
        windows = held.select("id", F.explode(F.transform(at, lambda i: F.struct(i.alias("first_word"), F.slice("all", i + 1, F.lit(2 * largest)).alias("window")))).alias("w")).select("id", "w.*")
        windows = windows.select("id", "first_word", "window", F.posexplode(_bands(F.col("window"), bands)).alias("band", "value"))
        share = F.size(F.array_intersect("own", "window")) / F.size("own")
        met = windows.join(F.broadcast(own), ["band", "value"]).select("id", "license", "first_word", share.alias("containment"))
        found = met if found is None else found.union(met)
    if found is None:
        return held.select("id", F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("first_word")).where(F.lit(False))
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("place"))).alias("best")
    best = found.where(F.col("containment") >= containment).groupBy("id", "license").agg(best)
    return best.select("id", "license", "best.containment", (-F.col("best.place")).alias("first_word"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices that each document holds."""
    return find_notices(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
