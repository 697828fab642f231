"""Small tables built by the tests; all texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    rows = [(first + i, t, "en", "src0", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(n: int, seed: int, vocabulary: int = 5000) -> str:
    """Invented words drawn evenly, so that two seeds share no run of words."""
    import random

    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary):x}q" for _ in range(n))
