"""Appending records to a log with partitions and offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from eventloom.sources.log import LOG_SCHEMA
from eventloom.streaming.running import ContinuedTotal

PARTITIONS = 12


class LogWriter:
    """The log of ``topic`` below ``folder``, written batch by batch.

    Records of one key share a partition.  Offsets go on from batch to batch
    without gaps, and a repeated batch gives its records the same ones again.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: str, partitions: int = PARTITIONS):
        self.path, self.topic, self.partitions = f"{folder}/log", topic, partitions
        self.offsets = ContinuedTotal(spark, f"{folder}/offsets", "_partition", IntegerType(), "_number")
        spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{self.path}/batch_id=-1")

    def append(self, records: DataFrame, order: Sequence[str], batch_id: int) -> DataFrame:
        """Write ``timestamp``, ``key`` and ``value`` of one batch in the given order; return the written log records."""
        spark = records.sparkSession
        placed = records.withColumn("_partition", F.pmod(F.crc32(F.coalesce("key", F.lit(b""))), F.lit(self.partitions)).cast("int"))
        numbered = self.offsets.extend(placed, order, batch_id)
        log = numbered.select(F.lit(self.topic).alias("topic"), F.col("_partition").alias("partition"),
                              (F.col("_number") - 1).alias("offset"), "timestamp", "key", "value")
        log.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        written = spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/batch_id={batch_id}")
        self.offsets.close(written.groupBy(F.col("partition").alias("_partition")).agg((F.max("offset") + 1).alias("_number")), batch_id)
        return written


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """All log records that were appended below ``folder``."""
    return spark.read.parquet(f"{folder}/log").drop("batch_id")
