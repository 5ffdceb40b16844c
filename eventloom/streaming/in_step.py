"""Two streams that share one arrival clock, worked through in common ``seq`` order.

The feeds may be delivered in any micro-batches, each in ``seq`` order.  A
record is released once both feeds have passed its ``seq``.  Every record is
written once; what is kept from batch to batch is only how far the feeds have
come and which batches still hold records that are needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.streaming.keyed_table import read_batches
from eventloom.streaming.runner import start_batches
from eventloom.workspace import remove_own_folder

# Largest seq of either feed, seq up to which records were released, oldest batch with records still needed.
_PROGRESS = "events_at long, table_at long, passed long, oldest long"


def _arrived(spark: SparkSession, folder: str, oldest: int, last: int) -> DataFrame:
    return read_batches(spark, f"{folder}/arrived", range(oldest, last + 1))


def start_in_step(events: DataFrame, table: DataFrame, process: Callable[[DataFrame, DataFrame, int], Column | None],
                  folder: str, available_now: bool = True) -> StreamingQuery:
    """Hand the records of both feeds to ``process`` in common order.

    Both streams have the same columns, ``seq`` among them; the records get a
    column ``from_table``.  ``process(records, earlier, batch_id)`` receives
    those released now and those released before that are still kept, and
    returns the condition under which records are kept for later batches (none
    if it returns None).
    """
    both = events.withColumn("from_table", F.lit(False)).unionByName(table.withColumn("from_table", F.lit(True)))
    spark = both.sparkSession
    spark.createDataFrame([], both.schema).write.mode("ignore").parquet(f"{folder}/arrived/batch_id=-1")
    spark.createDataFrame([(None, None, None, 0)], _PROGRESS).write.mode("ignore").parquet(f"{folder}/progress/batch_id=-1")
    written: set[int] = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.parquet(f"{folder}/progress/batch_id={batch_id - 1}").first()
        batch.write.mode("overwrite").parquet(f"{folder}/arrived/batch_id={batch_id}")
        written.add(batch_id)
        rows = _arrived(spark, folder, before.oldest, batch_id)
        new = rows.where(F.col("batch_id") == batch_id)
        tops = new.agg(F.max(F.when(~F.col("from_table"), F.col("seq"))), F.max(F.when(F.col("from_table"), F.col("seq")))).first()
        events_at, table_at = (max((x for x in pair if x is not None), default=None) for pair in zip(tops, before))
        passed = None if None in (events_at, table_at) else min(events_at, table_at)

        released, ready = (F.lit(False) if at is None else F.col("seq") <= at for at in (before.passed, passed))
        keep = process(rows.where(ready & ~released).drop("batch_id"), rows.where(released).drop("batch_id"), batch_id)
        needed = ~ready if keep is None else ~ready | keep
        oldest = rows.where(needed).agg(F.min("batch_id")).first()[0]
        progress = (events_at, table_at, passed, batch_id + 1 if oldest is None else oldest)
        spark.createDataFrame([progress], _PROGRESS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/progress/batch_id={batch_id}")
        for old in [b for b in written if b < before.oldest]:
            remove_own_folder(spark, f"{folder}/arrived/batch_id={old}")
            written.remove(old)

    return start_batches(both, write, f"{folder}/checkpoint", available_now)


def read_in_step(spark: SparkSession, folder: str) -> tuple[int, DataFrame, DataFrame]:
    """The last complete batch, the records that still wait for the other feed, and those kept from before."""
    last = spark.read.parquet(f"{folder}/progress").orderBy(F.desc("batch_id")).first()
    rows = _arrived(spark, folder, last.oldest, last.batch_id).drop("batch_id")
    released = F.lit(False) if last.passed is None else F.col("seq") <= last.passed
    return last.batch_id, rows.where(~released), rows.where(released)
