"""Reading corpus tables and keeping intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import setting
from eventloom.workspace import new_job_dir, remove_own_folder


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` below ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and return it read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.  The shuffle files of the write are deleted at its end, so
    that the steps of a long job do not pile them up.
    """
    path = new_job_dir(df.sparkSession, name)
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path, compression="zstd")
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def forget(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` has just written and that nothing needs any more."""
    for table in tables:
        remove_own_folder(table.sparkSession, table.stored_at)


def sifted(rows: DataFrame, wanted: DataFrame, *columns: str) -> DataFrame:
    """The rows whose ``columns`` occur in ``wanted``, and perhaps some others.

    Ahead of an exact join or grouping this keeps most other rows, with their
    texts, out of the shuffle.  Every executor gets a bitmap of 4 MB at most,
    however many rows are wanted.
    """
    place = F.xxhash64(*columns).bitwiseAND(F.lit((1 << 25) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    bitmap = wanted.groupBy(F.shiftright(place, 6).alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    found = rows.join(F.broadcast(bitmap), F.shiftright(place, 6) == F.col("_slot")).where(F.col("_bits").bitwiseAND(bit) != 0)
    return found.drop("_slot", "_bits")


def bound_batches(spark: SparkSession) -> None:
    """Let Python functions get their rows in batches of few bytes, unless the session has a limit of its own.

    By default a batch is limited by its number of rows, so that its memory, on
    both sides, grows with the length of the texts.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, "4m")


def shuffle_width(spark: SparkSession) -> int:
    """Number of partitions that shuffles of this session use."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
