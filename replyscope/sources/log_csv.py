"""The score log and the dimensions as header CSV files.

Ids in the log are written with an ``x`` prefix, so spreadsheet tools keep
all their digits; nulls are empty fields; times are ISO UTC seconds.  CSV
is written as a dataset of part files, each with its header, so writing
stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replyscope.functions import utc_text
from replyscope.operators.quality import require_columns
from replyscope.schemas import ACCOUNTS_SCHEMA, LOG_COLS, REQUIRED_COLUMNS

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
PREFIXED_IDS = ("user_id", "status_id")
ID_FIELDS = ("user_id", "status_id", "status_id_post")

_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "FAILFAST"}


def log_as_text(log: DataFrame) -> DataFrame:
    """Each log field as the text written for it; null stays null."""
    out = []
    for f in log.schema.fields:
        c = F.col(f.name)
        if f.name in PREFIXED_IDS:
            c = F.concat(F.lit("x"), c)
        elif isinstance(f.dataType, T.TimestampType):
            c = utc_text(c, ISO_SECONDS)
        elif isinstance(f.dataType, T.DoubleType):
            c = (
                F.when(c == float("inf"), F.lit("Inf"))
                .when(c == float("-inf"), F.lit("-Inf"))
                .when(F.isnan(c), F.lit("NaN"))
                .otherwise(c.cast("string"))
            )
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return log.select(*out)


def write_log_csv(log: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a log as header CSV; ``mode`` is ``overwrite`` or ``append``."""
    log_as_text(log).write.mode(mode).options(**_WRITE).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read header CSV as text fields only, with no type parsing or trimming."""
    reader = spark.read.options(**_READ)
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)


def read_log_csv(spark: SparkSession, path: str, optional: bool = False) -> DataFrame:
    """Read a log CSV into the typed log.

    Strips the ``x`` id prefix, checks the fifteen required columns (extra
    ones pass), and coerces by column name.  A missing file is an error, or
    an empty typed log when ``optional``.
    """
    from replyscope.operators.scoring import empty_log

    try:
        raw = spark.read.options(**_READ).csv(path)
    except Exception as err:  # AnalysisException for a missing path
        if optional and "PATH_NOT_FOUND" in str(err):
            return empty_log(spark)
        raise
    require_columns(raw, REQUIRED_COLUMNS["log"], "log")
    return coerce_log_text(raw)


def coerce_log_text(raw: DataFrame) -> DataFrame:
    """Typed log from text fields, by column name (see ``normalize_types``)."""
    cols = []
    for name in raw.columns:
        c = F.col(name)
        if name in ID_FIELDS:
            c = F.regexp_replace(c, "^x", "")
        if name == "created_at" or name.startswith("timestamp"):
            c = F.try_to_timestamp(F.nullif(c, F.lit("")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
        elif "_id" in name or "user" in name or name.startswith("text_"):
            c = F.coalesce(c, F.lit(""))
        elif "count" in name:
            c = F.coalesce(c.try_cast("long"), F.lit(0).cast("long"))
        elif name in ("considered", "posted"):
            c = F.coalesce(c.try_cast("int"), F.lit(0))
        elif name == "ratio":
            d = (
                F.when(c == "Inf", F.lit(float("inf")))
                .when(c == "-Inf", F.lit(float("-inf")))
                .otherwise(c.try_cast("double"))
            )
            c = F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d)
        elif name == "text":
            c = F.when(c != "", c)
        cols.append(c.alias(name))
    typed = raw.select(*cols)
    return typed.select(*LOG_COLS, *[c for c in typed.columns if c not in LOG_COLS])


def write_dimension_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a dimension as header CSV with nulls as empty fields and no prefixes."""
    df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).write.mode(mode).options(
        **_WRITE
    ).csv(path)


def read_dimension_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a ``user``, ``user_info`` or ``tone`` dimension: strings exactly as written, empty
    fields null, switches and counts as numbers, no null filled. Known columns come first."""
    raw = spark.read.options(**_READ).csv(path)
    required = REQUIRED_COLUMNS[kind]
    require_columns(raw, required, kind)
    cols = []
    for name in raw.columns:
        c = F.when(F.col(name) != "", F.col(name))
        if name in ("toscrape", "topost"):
            c = c.try_cast("int")
        elif name.endswith("_count"):
            c = c.try_cast("long")
        cols.append(c.alias(name))
    order = [f.name for f in ACCOUNTS_SCHEMA.fields] if kind == "user" else required
    known = [name for name in order if name in raw.columns]
    return raw.select(*cols).select(*known, *[c for c in raw.columns if c not in known])


def read_accounts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the account dimension."""
    return read_dimension_csv(spark, path, "user")
