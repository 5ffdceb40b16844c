"""Raw log records, as a Kafka topic delivers and takes them.

Keys and values are bytes.  Every topic has several partitions; ``offset``
numbers the records of one partition, and there is no order across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import configure

LOG_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def read_log_stream(spark: SparkSession, path: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The records of ``topic`` from a log kept as Parquet files, as a stream."""
    reader = configure(spark).readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).where(F.col("topic") == topic)


def as_text(log: DataFrame) -> DataFrame:
    """Log records with their keys and values read as UTF-8 text."""
    return log.withColumns({c: F.col(c).cast("string") for c in ("key", "value")})


def long_to_bytes(number: Column) -> Column:
    """A 64-bit integer as 8 bytes, highest first."""
    return F.unhex(F.lpad(F.hex(number.cast("long")), 16, "0"))


def bytes_to_long(number: Column) -> Column:
    """The 64-bit integer of ``long_to_bytes``; null unless there are 8 bytes."""
    high, low = (F.conv(F.hex(F.substring(number, at, 4)), 16, 10).cast("long") for at in (1, 5))
    return F.when(F.octet_length(number) == 8, F.shiftleft(high, 32).bitwiseOR(low))
