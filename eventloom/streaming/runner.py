"""Starting stream queries against file sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_append(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file commits.

    With ``available_now`` the query processes what is there and stops;
    otherwise it runs on a ``processing_time`` trigger until stopped.
    """
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(out_path)


def start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch and its number to ``write``, which overwrites what an earlier try of the batch left."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_append(stream: DataFrame, out_path: str, checkpoint: str,
               partition_by: Sequence[str] = ()) -> None:
    """Process everything available into ``out_path`` and wait for the end."""
    start_append(stream, out_path, checkpoint, partition_by).awaitTermination()
