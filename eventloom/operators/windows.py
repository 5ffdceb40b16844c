"""Tumbling time windows and window-store lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling_aggregate(
    df: DataFrame,
    keys: Sequence[str | Column],
    time: str,
    size: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate per key and clock-aligned window ``[start, start + size)``.

    Rows with a null time are left out.  Empty windows have no row.  The window
    start comes out as ``window_start``.
    """
    timed = df.where(F.col(time).isNotNull())
    out = timed.groupBy(*keys, F.window(time, size).alias("_w")).agg(*aggregates)
    names = [c for c in out.columns if c != "_w"]
    key_names = names[: len(keys)]
    return out.select(*key_names, F.col("_w.start").alias("window_start"), *names[len(keys):])


def tumbling_count(df: DataFrame, keys: Sequence[str | Column], time: str, size: str,
                   out: str = "count") -> DataFrame:
    """Count records per key and window (see ``tumbling_aggregate``)."""
    return tumbling_aggregate(df, keys, time, size, [F.count(F.lit(1)).alias(out)])


def fetch_windows(
    counts: DataFrame,
    key_column: str,
    key_value: str,
    start: datetime | str,
    end: datetime | str,
    columns: Sequence[str] = ("window_start", "count"),
) -> DataFrame:
    """One key's windows whose start lies in ``[start, end]`` (both inclusive)."""
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    return counts.where(
        (F.col(key_column) == F.lit(key_value)) & F.col("window_start").between(lo, hi)
    ).select(*columns)
