"""The record before or after each record of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.operators.buckets import SeqBuckets


def with_adjacent(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], out: str,
                  buckets: SeqBuckets, step: int = -1) -> DataFrame:
    """Add ``out``: the ``columns`` of the key's record before this one (``step`` -1) or after it (1), as a struct.

    The first (last) record of a key gets null.  ``order`` must be unique
    within a key, and ``buckets`` must cut its leading column.  Neighbours are
    found inside ``(key, bucket)`` partitions; only the outermost record of
    each bucket is handed to the next one, so a hot key is spread over many
    tasks.
    """
    rows = df.withColumn("_bucket", buckets.of(order[0])).checkpoint()
    record = F.struct(*columns)
    beside = lambda c: F.lag(c, -step)  # a negative distance looks ahead
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = rows.repartition(*keys, "_bucket").withColumn("_local", beside(record).over(inside))
    outermost = F.max_by if step < 0 else F.min_by
    edges = rows.groupBy(*keys, "_bucket").agg(outermost(record, F.struct(*order)).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    entering = edges.select(*keys, "_bucket", beside(F.col("_edge")).over(across).alias("_entering"))
    found: Column = F.coalesce("_local", "_entering")
    return local.join(entering, [*keys, "_bucket"]).select(*df.columns, found.alias(out))
