"""What the account changelog says over time: periods of each account, accounts in each state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.adjacent import with_adjacent
from eventloom.operators.aggregates import running_total
from eventloom.operators.buckets import DEFAULT_ROWS_PER_BUCKET, SeqBuckets, plan_seq_buckets
from eventloom.plans.accounts import changelog
from eventloom.sinks.writers import published
from eventloom.sources.feeds import read_feed


def _state_moves(changes: DataFrame, buckets: SeqBuckets) -> DataFrame:
    """Changes that move an account to another state: (seq, key, arrived, state, before).

    ``state`` is null where the account is deleted, ``before`` where it had no
    state.  Changes that repeat the state, or delete nothing, are left out.
    """
    table = changelog(changes, "state", "arrived").withColumn("state", F.when(~F.col("deleted"), F.col("state"))).drop("deleted")
    known = with_adjacent(table, ["key"], ["seq"], ["state"], "_before", buckets)
    moves = known.withColumn("before", F.col("_before.state")).drop("_before")
    return moves.where(~F.col("state").eqNullSafe(F.col("before")))


def accounts_per_state(changes: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number of accounts in a state after each change of that number: (seq, state, accounts).

    An account that moves takes one from the state it leaves and adds one to
    the state it enters, so a move gives two rows; a new or deleted account
    gives one and a repeated state none.
    """
    buckets = plan_seq_buckets(changes, rows_per_bucket=rows_per_bucket)
    left = F.struct(F.col("before").alias("state"), F.lit(-1).alias("step"))
    entered = F.struct("state", F.lit(1).alias("step"))
    steps = _state_moves(changes, buckets).select("seq", F.inline(F.array(left, entered))).where("state is not null")
    counted = running_total(steps, ["state"], ["seq"], "accounts", F.col("step"), buckets)
    return counted.select("seq", "state", "accounts")


def account_state_history(changes: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Which state each account had, from when to when.

    One row per unbroken period: (key, state, from_seq, to_seq, valid_from,
    valid_to).  A period starts with the change that began it and ends before
    the one that ended it; a current state has no end.
    """
    buckets = plan_seq_buckets(changes, rows_per_bucket=rows_per_bucket)
    periods = with_adjacent(_state_moves(changes, buckets), ["key"], ["seq"], ["seq", "arrived"], "end", buckets, step=1)
    return periods.where("state is not null").select(
        "key", "state", F.col("seq").alias("from_seq"), F.col("end.seq").alias("to_seq"),
        F.col("arrived").alias("valid_from"), F.col("end.arrived").alias("valid_to"))


def run_accounts_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(accounts_per_state(read_feed(spark, base_dir, "account_changes")), "accounts_per_state")


def run_account_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_state_history(read_feed(spark, base_dir, "account_changes"))
