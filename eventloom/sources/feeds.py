"""Keyed-record feeds.

A feed is a table of records as a log delivers them: ``seq`` (arrival
position, unique, larger is later), ``key`` (nullable text), ``value`` (the
payload as delivered) and ``arrived`` (arrival time).  Feeds are Parquet
datasets named ``<name>.parquet`` below a base folder; other formats (for
example a Kafka topic with the same columns) can be read with ``spark.read``
and passed to the jobs directly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventloom.session import configure

MAX_FILES = 1_000  # read by one micro-batch
FEED_COLUMNS = ("seq", "key", "value", "arrived")


def feed_path(base_dir: str, name: str) -> str:
    """Location of feed ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a feed as a batch DataFrame with the standard feed columns."""
    configure(spark)
    return spark.read.parquet(feed_path(base_dir, name)).select(*FEED_COLUMNS)


def feed_schema(spark: SparkSession, path: str) -> StructType:
    """Schema of a feed, taken from its files (no data is scanned)."""
    return spark.read.parquet(path).select(*FEED_COLUMNS).schema


def read_feed_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a feed as a stream: a folder of files (oldest first) or one file.

    Each file must hold a later range of ``seq`` than the files before it, so
    that micro-batches arrive in ``seq`` order.
    """
    configure(spark)
    reader = spark.readStream.format("parquet").schema(schema or feed_schema(spark, path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        # A stream source watches a folder; narrow it to the one file.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder).select(*FEED_COLUMNS)
    return reader.load(path).select(*FEED_COLUMNS)


def stream_of(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Feed ``name`` below ``base_dir`` as a stream; a long backlog takes several micro-batches."""
    return read_feed_stream(spark, feed_path(base_dir, name), max_files_per_trigger=MAX_FILES)
