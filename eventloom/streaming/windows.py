"""Windowed counts on a stream, kept in a queryable window store.

The streaming aggregate runs in update mode: each micro-batch yields the
windows whose counts changed, which go to a ``KeyedTable``: a replayed batch
overwrites its own rows, so the store never double counts, and windows can be
fetched while the job is still running.  With ``lateness`` set, a watermark bounds the
state: windows older than the watermark are final and late rows for them are
dropped.  Without it every record counts, at the price of keeping one state
row per key and window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.streaming.keyed_table import KeyedTable
from eventloom.streaming.runner import start_batches


def windowed_count_stream(timed: DataFrame, keys: Sequence[str], time: str, size: str = "1 hour",
                          lateness: str | None = "1 day", out: str = "count") -> DataFrame:
    """Streaming counts per key and window ``[start, start + size)``."""
    rows = timed.where(F.col(time).isNotNull())
    if lateness:
        rows = rows.withWatermark(time, lateness)
    counts = rows.groupBy(*keys, F.window(time, size).alias("_w")).agg(F.count(F.lit(1)).alias(out))
    return counts.select(*keys, F.col("_w.start").alias("window_start"), out)


def start_window_store(counts: DataFrame, store: str, checkpoint: str, available_now: bool = True,
                       name: str | None = None) -> StreamingQuery:
    """Write the changing window counts into ``store`` batch by batch.

    ``counts`` comes from ``windowed_count_stream``: its keys, ``window_start``
    and the count in the last column.  With ``name``, the session can query the
    counts as a table of that name, which shows the latest batch.
    """
    *keys, out = counts.columns
    spark = counts.sparkSession
    table = KeyedTable(store, keys, out).create(spark, counts.schema)

    def show() -> None:
        if name:
            table.read(spark).select(*keys, out).createOrReplaceTempView(name)

    def write(changes: DataFrame, batch_id: int) -> None:
        table.write(changes, batch_id)
        show()

    show()
    return start_batches(counts, write, checkpoint, available_now, mode="update")


def read_window_store(spark: SparkSession, store: str, keys: Sequence[str],
                      out: str = "count") -> DataFrame:
    """Current count per key and window; a window's count only ever grows."""
    return KeyedTable(store, [*keys, "window_start"], out).read(spark).select(*keys, "window_start", out)


def counted_in_table(timed: DataFrame, keys: Sequence[str], time: str, name: str, folder: str) -> DataFrame:
    """Count a stream per key and hour into the table ``name`` until its end; return the table.

    Every record counts, however late.  The counts can be queried by ``name``
    while the job runs, and stay in ``folder``, where a later run resumes.
    """
    counts = windowed_count_stream(timed, keys, time, lateness=None)
    start_window_store(counts, f"{folder}/store", f"{folder}/checkpoint", name=name).awaitTermination()
    return timed.sparkSession.table(name)
