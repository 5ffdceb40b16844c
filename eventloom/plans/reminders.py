"""Reminders for users who left the checkout, from two streams.

Both feeds are worked through in common order.  What has arrived tells the
time: a checkout falls due once both feeds have records that arrived later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.functions.json import field_text, with_json_doc
from eventloom.operators.adjacent import with_adjacent
from eventloom.operators.buckets import plan_seq_buckets
from eventloom.plans.funnels import CHECKOUT, PAYING
from eventloom.sources.feeds import stream_of
from eventloom.streaming.in_step import read_in_step, start_in_step
from eventloom.workspace import new_job_dir

WAIT_US = 30 * 60 * 1_000_000
_RESULT = "seq long, key string, opened timestamp, due timestamp"


def _marked(feed: DataFrame, name: str, wanted: str) -> DataFrame:
    """All records as (seq, key, at, counts): arrival in microseconds, and whether field ``name`` is ``wanted``."""
    counts = F.col("key").isNotNull() & F.col("doc").isNotNull() & (field_text("doc", name) == wanted)
    return with_json_doc(feed).select("seq", "key", F.unix_micros("arrived").alias("at"), F.coalesce(counts, F.lit(False)).alias("counts"))


def _left(records: DataFrame, since: int | None, now: int, wait_us: int) -> DataFrame:
    """Reminders for the checkouts that fell due from ``since`` until before ``now``.

    A checkout is settled by the user's next checkout or payment.  Of records
    that arrive at the same instant, payments count as later.
    """
    open_from = F.lit(True) if since is None else F.col("at") >= since - wait_us
    steps = records.where(F.col("counts") & open_from).select("key", "at", "from_table", "seq")
    followed = with_adjacent(steps, ["key"], ["at", "from_table", "seq"], ["at"], "next", plan_seq_buckets(steps, "at"), step=1)
    due = F.col("at") + wait_us
    unsettled = followed.where(~F.col("from_table") & (due < now) & (F.col("next").isNull() | (F.col("next.at") > due)))
    return unsettled.select("seq", "key", F.timestamp_micros("at").alias("opened"), F.timestamp_micros(due).alias("due"))


def start_reminders(views: DataFrame, changes: DataFrame, folder: str, wait_us: int = WAIT_US, available_now: bool = True) -> StreamingQuery:
    """Remind users who opened the checkout and for ``wait_us`` neither paid nor opened it again.

    Both feeds may come in any micro-batches, each in ``seq`` order.  Reminders
    and progress are kept in ``folder``; a job started again on it resumes.
    Records are kept until the checkouts of their time are due.
    """
    views.sparkSession.createDataFrame([], _RESULT).write.mode("ignore").parquet(f"{folder}/out/batch_id=-1")

    def remind(records: DataFrame, earlier: DataFrame, batch_id: int) -> Column | None:
        since = earlier.agg(F.max("at")).first()[0]
        now = records.agg(F.max("at")).first()[0]
        now = since if now is None else now
        if now is None:
            return None
        _left(records.union(earlier), since, now, wait_us).write.mode("overwrite").parquet(f"{folder}/out/batch_id={batch_id}")
        return F.col("at") >= now - wait_us

    return start_in_step(_marked(views, "page", CHECKOUT), _marked(changes, "state", PAYING), remind, folder, available_now)


def read_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """All reminders so far: (seq, key, opened, due)."""
    last, _, _ = read_in_step(spark, folder)
    return spark.read.parquet(f"{folder}/out").where(F.col("batch_id") <= last).drop("batch_id")


def run_checkout_reminders_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_job_dir(spark, "checkout_reminders_stream")
    start_reminders(stream_of(spark, base_dir, "page_views"), stream_of(spark, base_dir, "account_changes"), folder).awaitTermination()
    return read_reminders(spark, folder)
