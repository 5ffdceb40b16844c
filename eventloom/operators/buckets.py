"""Arrival-order buckets that spread one hot key over many tasks.

Running aggregates, ordered lists and as-of lookups need a key's rows in
arrival order.  Partitioning by key alone puts a hot key (one user, site or
word may hold a third of a feed) into a single task.  These operators instead
cut the ``seq`` axis into ranges and partition by ``(key, bucket)``; the small
per-bucket summaries are then combined per key in bucket order.  The ranges
end at approximate quantiles of the rows, so a burst of arrivals or a stray
``seq`` far from the others leaves them equally full.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per bucket the number of buckets aims at.  A few million narrow rows sort
# comfortably inside one task.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# The borders of all buckets travel with the plan.  Beyond this number buckets
# hold more rows; only a key's rows within its bucket have to be sorted together.
MAX_BUCKETS = 4096


@dataclass(frozen=True)
class SeqBuckets:
    """Ranges of ``seq`` that start at ``lo`` and at each of the ascending ``borders``."""

    lo: int
    borders: tuple[int, ...] = ()

    def of(self, seq: Column | str) -> Column:
        """Bucket number of ``seq``; never decreases as ``seq`` grows."""
        seq = F.col(seq) if isinstance(seq, str) else seq
        if not self.borders:
            return F.lit(0)
        borders = F.split(F.lit(",".join(map(str, self.borders))), ",").cast("array<bigint>")
        # Binary search for the number of borders at or before seq: the largest step comes first.
        steps = [1 << i for i in reversed(range(len(self.borders).bit_length()))]
        return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda found, step:
                           found + F.when(F.get(borders, found + step - 1) <= seq, step).otherwise(0))


def plan_seq_buckets(
    feed: DataFrame, seq: str = "seq", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> SeqBuckets:
    """Choose bucket ranges from the ``seq`` column of the rows to be processed.

    Runs small aggregates of this one column and brings back at most
    ``MAX_BUCKETS`` numbers.
    """
    lo, n = feed.agg(F.min(seq), F.count(F.lit(1))).first()
    if lo is None:
        return SeqBuckets(0)
    buckets = min(MAX_BUCKETS, math.ceil(n / max(1, rows_per_bucket)))
    if buckets == 1:
        return SeqBuckets(int(lo))
    shares = [i / buckets for i in range(1, buckets)]
    borders = feed.agg(F.percentile_approx(seq, shares, 10 * buckets)).first()[0]
    return SeqBuckets(int(lo), tuple(sorted({int(b) for b in borders if b > lo})))


def plan_joint_buckets(
    feeds: list[DataFrame], seq: str = "seq", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> SeqBuckets:
    """Bucket ranges over several feeds that share one arrival clock."""
    union = feeds[0].select(seq)
    for other in feeds[1:]:
        union = union.unionByName(other.select(seq))
    return plan_seq_buckets(union, seq, rows_per_bucket)
