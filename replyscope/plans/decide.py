"""The decision cycle: choose, describe and record one announcement per account.

The per-account plan (winner, message, delivery result) is one row per
account.  Joined to the eligible rows, it gives the rows that change; the
rest of the log stays as it is (see ``replyscope.sources.log_store``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.config import NOT_POSTED, Params
from replyscope.operators.decisions import (
    action_outbox,
    compose_message,
    eligible_rows,
    gated_accounts,
    message_kind,
    pick_winner,
)
from replyscope.operators.snapshots import last_post
from replyscope.schemas import LOG_COLS
from replyscope.sources.log_store import CHANGES_SCHEMA, LogVersion, apply_changes, row_identity, write_part


@dataclass
class Decision:
    """What a cycle decides: changed rows of ``before``, each account's message and the actions to deliver."""

    before: DataFrame
    changes: DataFrame
    messages: DataFrame
    outbox: DataFrame

    @property
    def log(self) -> DataFrame:
        """The whole log after the cycle."""
        return apply_changes(self.before, self.changes)


def _keep(df: DataFrame, name: str) -> DataFrame:
    return df


def account_plan(rows: DataFrame, eligible: DataFrame, receipts: DataFrame | None, params: Params,
                 as_written: bool = False, materialize=_keep) -> DataFrame:
    """One row per account with eligible rows: winner columns, message and whether it may be delivered
    (not too long, no failed delivery).

    ``materialize(df, name)`` may store the message kinds, so that each later step plans and runs a small query.
    """
    winners = pick_winner(eligible.select(*LOG_COLS))
    kinds = materialize(message_kind(rows, winners, params, as_written), "message_kinds")
    messages = compose_message(kinds, params)
    if receipts is not None:
        failed = receipts.filter(F.col("status_id_post") == NOT_POSTED).select("status_id").distinct()
        messages = messages.join(failed.withColumn("_failed", F.lit(True)), "status_id", "left")
    else:
        messages = messages.withColumn("_failed", F.lit(None).cast("boolean"))
    w_cols = [c for c in LOG_COLS if c not in ("user", "status_id", "ratio")]
    return messages.join(
        winners.select("user", *[F.col(c).alias(f"_w_{c}") for c in w_cols]), "user", "inner"
    ).withColumn("deliver", ~F.col("too_long") & F.col("_failed").isNull()).drop("_failed")


def changed_rows(eligible: DataFrame, plan: DataFrame, params: Params) -> DataFrame:
    """The eligible rows of accounts with a deliverable message, in their new state and beside the identity of the old one."""
    w_cols = [c for c in LOG_COLS if c != "user"]
    p = plan.filter(F.col("deliver")).select(
        "user", F.col("text_post").alias("_message"),
        F.col("status_id").alias("_w_status_id"), F.col("ratio").alias("_w_ratio"),
        *[F.col(f"_w_{c}") for c in w_cols if c not in ("status_id", "ratio")])
    rows = eligible.select(*LOG_COLS, *row_identity()).join(p, "user", "inner")
    wins = F.lit(True)
    for c in w_cols:
        wins = wins & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    state = {
        "considered": F.lit(1),
        "posted": F.when(wins, F.lit(1)).otherwise(F.lit(0)),
        "text_post": F.when(wins, F.col("_message")).otherwise(F.lit("")),
        "timestamp_post": F.lit(params.now),
    }
    return rows.select(*[state[c].alias(c) if c in state else F.col(c) for c in CHANGES_SCHEMA.fieldNames()])


def decide(log: DataFrame, accounts: DataFrame, account_info: DataFrame, receipts: DataFrame | None,
           params: Params, as_written: bool = False, materialize=_keep) -> Decision:
    """One decision cycle over the log (rows equal in all columns count once).

    The winner becomes announced with its message, the account's other
    eligible rows are passed over, all at ``now``.  An account whose
    winner failed delivery (a receipt of ``-42``) or whose message is over
    280 characters keeps its rows unchanged.  With ``params.post`` false
    (a dry run) nothing changes.  ``materialize(df, name)`` may store the
    eligible rows and the small per-account plan so that they are computed once.
    """
    rows = log.dropDuplicates()
    pending, gate = gated_accounts(rows, accounts, account_info, params)
    eligible = materialize(eligible_rows(pending, gate, params), "eligible")
    plan = materialize(account_plan(rows, eligible, receipts, params, as_written, materialize), "account_plan")
    messages = plan.select("user", "status_id", "ratio", "kind", "text_post", "too_long")
    outbox = action_outbox(plan.filter(F.col("deliver")).select("user", "status_id", "text_post", "too_long"), params)
    changes = changed_rows(eligible, plan, params)
    if not params.post:
        changes, outbox = changes.filter(F.lit(False)), outbox.filter(F.lit(False))
    return Decision(rows, changes, messages, outbox)


@dataclass
class DecisionOutputs:
    log: LogVersion
    changes_path: str
    last_post_path: str
    outbox_path: str


def run_decision(log: LogVersion, accounts: DataFrame, account_info: DataFrame, receipts: DataFrame | None,
                 params: Params, out_dir: str) -> DecisionOutputs:
    """Run one cycle and write the changed rows, the last-post snapshot and the outbox.

    Only rows of accounts that decide are written; the log itself is read, never copied. The changed
    rows are checked against the seven state rules during the write.
    """
    spark = log.spark

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    d = decide(log.read(), accounts, account_info, receipts, params, materialize=store)
    new_log = log.with_part(write_part(d.changes, f"{out_dir}/changes", changes=True))
    last_post(new_log.read()).write.mode("overwrite").parquet(f"{out_dir}/last_post")
    d.outbox.write.mode("overwrite").partitionBy("action").parquet(f"{out_dir}/outbox")
    return DecisionOutputs(new_log, f"{out_dir}/changes", f"{out_dir}/last_post", f"{out_dir}/outbox")
