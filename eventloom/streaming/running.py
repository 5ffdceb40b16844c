"""Per-record running aggregates on a stream.

A streaming ``groupBy().count()`` emits one row per key and micro-batch, not
one per record.  Here every micro-batch runs the batch operator, which spreads
a hot key over many tasks; each key's closing total is stored and enters the
next batch as one more row in front of the key's records.  The output equals
the batch job's as long as records arrive in ``seq`` order across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, LongType, StructField, StructType

from eventloom.operators.aggregates import running_total
from eventloom.operators.buckets import plan_seq_buckets
from eventloom.streaming.keyed_table import KeyedTable
from eventloom.streaming.runner import start_batches


class ContinuedTotal:
    """Running count or sum ``out`` per ``group`` that goes on from batch to batch."""

    def __init__(self, spark: SparkSession, path: str, group: str, kind: DataType, out: str):
        self.group, self.out = group, out
        schema = StructType([StructField(group, kind), StructField(out, LongType()), StructField("as_of", LongType())])
        self.closing = KeyedTable(path, [group], "as_of").create(spark, schema)

    def extend(self, rows: DataFrame, order: Sequence[str], batch_id: int, amount: Column | None = None) -> DataFrame:
        """Add the total up to each row.  ``order`` is unique in a group and starts with a whole number."""
        group, first = self.group, order[0]
        buckets = plan_seq_buckets(rows, first)
        entering = self.closing.read(rows.sparkSession, before=batch_id).join(rows.select(group).distinct(), group, "left_semi") \
            .select(group, F.lit(buckets.lo - 1).cast("long").alias(first), F.col(self.out).alias("_amount"))
        step = (F.lit(1) if amount is None else amount).cast("long")
        both = rows.withColumn("_amount", step).unionByName(entering, allowMissingColumns=True)
        totals = running_total(both, [group], order, self.out, F.col("_amount"), buckets, first)
        return totals.where(F.col(first) >= buckets.lo).drop("_amount")

    def close(self, last: DataFrame, batch_id: int) -> None:
        """Store the last total of each group of a batch."""
        self.closing.write(last.select(self.group, self.out, F.lit(batch_id).cast("long").alias("as_of")), batch_id)


def start_running_totals(rows: DataFrame, group: str, out: str, folder: str, amount: str | None = None,
                         order: Sequence[str] = ("seq",), available_now: bool = True) -> StreamingQuery:
    """Write ``(*order, group, out)`` for each record: the group's running count or 64-bit sum.

    ``rows`` is a stream of the ``order`` columns, the column ``group`` (never
    null) and, for a sum, the integer column ``amount``.  Output and progress
    are kept in ``folder``; a job started again on the same folder resumes.
    """
    totals = ContinuedTotal(rows.sparkSession, f"{folder}/closing", group, rows.schema[group].dataType, out)
    schema = StructType([*(rows.schema[c] for c in (*order, group)), StructField(out, LongType())])
    rows.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/out/batch_id=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*order, group, *([amount] if amount else [])).checkpoint()
        path = f"{folder}/out/batch_id={batch_id}"
        totals.extend(new, order, batch_id, F.col(amount) if amount else None).select(*order, group, out) \
            .write.mode("overwrite").parquet(path)
        written = batch.sparkSession.read.schema(schema).parquet(path)
        totals.close(written.groupBy(group).agg(F.max_by(out, F.struct(*order)).alias(out)), batch_id)

    return start_batches(rows, write, f"{folder}/checkpoint", available_now)


def read_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All totals written so far."""
    return spark.read.parquet(f"{folder}/out").drop("batch_id")
