"""Per-key aggregates: final values and per-record running values.

Final aggregates (count, sum, first/last seen) are plain ``groupBy`` plans,
which combine partially on the map side, so a hot key costs no more than any
other.  Running aggregates emit the key's new value after every record.  A
window over the whole key would put a hot key into one task; with
``SeqBuckets`` the rows are partitioned by ``(key, bucket)`` instead:

1. the narrow rows are written once to the checkpoint folder; one shuffle by
   ``(key, bucket)`` feeds a running window inside each bucket, and a
   map-side-combined aggregate gives the per-bucket totals;
2. each key's bucket totals (at most one row per bucket) are prefix-summed in
   bucket order into an offset;
3. the offset is joined back to the rows of its bucket and added.

The result equals the single window exactly, because buckets follow ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.operators.buckets import SeqBuckets

_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)
_BEFORE_HERE = (Window.unboundedPreceding, -1)


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str,
    amount: Column | None = None,
    buckets: SeqBuckets | None = None,
    seq: str = "seq",
) -> DataFrame:
    """Add ``out``: the running count (``amount`` None) or 64-bit running sum.

    For every row, ``out`` aggregates the rows of the same ``keys`` whose
    ``order`` is not greater than this row's.  ``keys`` must not be null (skip
    such rows first).  ``order`` must be unique within a key, and ``seq``, the
    bucketing column, must be its leading column.
    """
    step = F.lit(1).cast("long") if amount is None else amount.cast("long")
    rows = df.withColumn("_step", step)
    if buckets is None:
        w = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(*_UP_TO_HERE)
        return rows.withColumn(out, F.sum("_step").over(w)).drop("_step")

    # The narrow rows feed two branches; writing them once to the checkpoint
    # folder keeps the upstream work (such as JSON parsing) from running twice
    # and cuts the lineage.
    rows = rows.select(*dict.fromkeys([*df.columns, "_step"])) \
        .withColumn("_bucket", buckets.of(seq)).checkpoint()
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order)).rowsBetween(*_UP_TO_HERE)
    local = rows.repartition(*keys, "_bucket").withColumn("_local", F.sum("_step").over(inside))
    totals = rows.groupBy(*keys, "_bucket").agg(F.sum("_step").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*_BEFORE_HERE)
    offsets = totals.select(
        *keys, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, [*keys, "_bucket"])
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_step", "_bucket", "_local", "_offset")
    )


def final_counts(df: DataFrame, keys: Sequence[str | Column], out: str = "count") -> DataFrame:
    """One row per key with its number of records."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def reduce_by_key(df: DataFrame, keys: Sequence[str | Column], *aggregates: Column) -> DataFrame:
    """One row per key with the given aggregate columns (for example a 64-bit sum).

    Rows with a null key or value should be removed first where the caller's
    rules skip them; Spark keeps a null group.
    """
    return df.groupBy(*keys).agg(*aggregates)


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    item: Column,
    out: str,
    buckets: SeqBuckets | None = None,
    seq: str = "seq",
) -> DataFrame:
    """One row per key with the list of ``item`` ordered by ``order``, repeats kept.

    ``item`` must be an orderable type (not a variant).  With buckets, each
    ``(key, bucket)`` list is sorted in its own task and the key's row only
    concatenates already sorted pieces in bucket order.
    """
    entry = F.struct(*_cols(order), item.alias("_item"))
    if buckets is None:
        lists = df.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
        return lists.select(*keys, F.col("_entries._item").alias(out))
    pieces = (
        df.withColumn("_bucket", buckets.of(seq))
        .groupBy(*keys, "_bucket")
        .agg(F.sort_array(F.collect_list(entry)).alias("_piece"))
    )
    lists = pieces.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_bucket", F.col("_piece._item").alias("_items"))))
        .alias("_pieces")
    )
    return lists.select(*keys, F.flatten(F.col("_pieces._items")).alias(out))


def running_list(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    item: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the key's list of ``item`` up to and including this row.

    The output is quadratic in the group size by definition, so this is meant
    for small groups (such as the pairs around one event).
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(*_UP_TO_HERE)
    return df.withColumn(out, F.collect_list(item).over(w))
