"""Data-quality reports and the checks that act on them.

Each report is a DataFrame; ``enforce_*`` wrappers raise or warn when a
report shows a violation.  Reports are single aggregates, never row dumps.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replyscope.functions import is_blank

_logger = logging.getLogger(__name__)


class CheckFailed(ValueError):
    """A data-quality check found a violation."""


def schema_report(spark: SparkSession, tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per (kind, required column): whether the table has that column."""
    rows = [
        (kind, col, col in df.columns)
        for kind, (df, required) in tables.items()
        for col in required
    ]
    schema = T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("present", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def require_columns(df: DataFrame, required: Sequence[str], kind: str) -> None:
    """Fail when a required column is absent; extra columns pass."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise CheckFailed(f"{kind} table lacks required columns: {', '.join(missing)}")


INVARIANT_RULES = {
    1: "considered is 0 or 1",
    2: "posted is 0 or 1",
    3: "status_id_post is empty",
    4: "posted implies considered",
    5: "considered implies a timestamp_post",
    6: "posted implies a text_post",
    7: "not posted implies no text_post",
}


def invariant_counts() -> list[Column]:
    """How many rows break each of the seven decision-state rules, as aggregates ``r1`` to ``r7``."""
    considered, posted = F.col("considered"), F.col("posted")
    text_post, sid_post = F.col("text_post"), F.col("status_id_post")
    broken = {
        1: considered.isNull() | ~considered.isin(0, 1),
        2: posted.isNull() | ~posted.isin(0, 1),
        3: sid_post.isNotNull() & (sid_post != ""),
        4: (posted == 1) & (considered == 0),
        5: (considered == 1) & F.col("timestamp_post").isNull(),
        6: (posted == 1) & text_post.isNotNull() & (text_post == ""),
        7: (posted == 0) & text_post.isNotNull() & (text_post != ""),
    }
    return [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{k}") for k, cond in broken.items()]


def invariant_report(counts: dict[str, int]) -> list[dict]:
    """Counts ``r1`` to ``r7``, observed while rows were written, as the report of each rule."""
    return [{"rule": k, "n": counts[f"r{k}"], "ok": counts[f"r{k}"] == 0} for k in INVARIANT_RULES]


def log_invariants(log: DataFrame) -> DataFrame:
    """Rows breaking each of the seven decision-state rules, in one pass."""
    stacked = log.agg(*invariant_counts()).select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("rule"), F.col(f"r{k}").alias("n")) for k in INVARIANT_RULES]))
    )
    return stacked.select(F.col("rule").cast("int"), F.col("n").cast("long"), (F.col("n") == 0).alias("ok"))


def enforce_log_invariants(log: DataFrame, warn_only: Sequence[int] = (3,), fail: bool = True) -> list[dict]:
    """Raise (or warn) on broken rules; rules in ``warn_only`` only warn."""
    report = [r.asDict() for r in log_invariants(log).collect()]
    act_on_invariants(report, warn_only, fail)
    return report


def act_on_invariants(report: list[dict], warn_only: Sequence[int] = (3,), fail: bool = True) -> None:
    """Raise for the first broken rule outside ``warn_only`` when ``fail``; warn for the others."""
    for r in report:
        if r["ok"]:
            continue
        msg = f"{r['n']} log rows break rule {r['rule']} ({INVARIANT_RULES[r['rule']]})"
        if fail and r["rule"] not in warn_only:
            raise CheckFailed(msg)
        _logger.warning(msg)


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values on more than one row, with their row count; null is a value.

    An empty key checks that the whole table has at most one row.
    """
    if not key:
        return df.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def enforce_unique_key(df: DataFrame, key: Sequence[str], what: str = "table") -> None:
    if duplicate_keys(df, key).limit(1).count() > 0:
        raise CheckFailed(f"{what} has repeated values of key ({', '.join(key) or 'whole table'})")


def row_count_comparison(first: DataFrame, second: DataFrame) -> DataFrame:
    """Row counts of two tables, whether they are equal and whether the first is not larger."""
    both = (
        first.select(F.lit(1).alias("a"), F.lit(0).alias("b"))
        .unionByName(second.select(F.lit(0).alias("a"), F.lit(1).alias("b")))
        .agg(F.count_if(F.col("a") == 1).alias("n_first"), F.count_if(F.col("b") == 1).alias("n_second"))
    )
    return both.select(
        "n_first", "n_second",
        (F.col("n_first") == F.col("n_second")).alias("equal"),
        (F.col("n_first") <= F.col("n_second")).alias("not_more"),
    )


def enforce_row_counts(first: DataFrame, second: DataFrame, equal: bool = True, what: str = "") -> None:
    r = row_count_comparison(first, second).first()
    if (equal and not r["equal"]) or (not equal and not r["not_more"]):
        relation = "equal to" if equal else "at most"
        raise CheckFailed(f"{what} row count {r['n_first']} is not {relation} {r['n_second']}")


__all__ = [
    "CheckFailed", "duplicate_keys", "enforce_log_invariants", "enforce_row_counts",
    "enforce_unique_key", "invariant_counts", "invariant_report", "is_blank", "log_invariants", "require_columns", "row_count_comparison",
    "schema_report",
]
