"""Batch writers for job results.

Outputs are Parquet folders (or any ``format`` Spark can write).  A Kafka
topic works the same way through ``format("kafka")`` with ``key``/``value``
columns, where that connector is installed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.workspace import new_job_dir


def write_feed(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write records to an output feed; null keys are kept."""
    df.write.mode(mode).format(fmt).save(path)


def write_routed(df: DataFrame, path: str, route: str, mode: str = "overwrite",
                 fmt: str = "parquet") -> None:
    """One write with a folder per destination (``<route>=<name>/``).

    Every record lands in exactly one folder, the one its ``route`` names.
    """
    df.write.mode(mode).format(fmt).partitionBy(route).save(path)


def keyed_json(df: DataFrame, key: str, fields: Sequence[str], value: str = "value") -> DataFrame:
    """Records as ``key`` and a JSON object of ``fields`` (null fields as JSON null); other columns stay."""
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    others = [c for c in df.columns if c not in (key, *fields)]
    return df.select(*others, F.col(key).alias("key"), body.alias(value))


def published(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write a job's result to a new output feed ``name`` and return the feed read back.

    With ``by``, every value of that column has a folder of its own: one write
    serves several outputs, and each record lands in exactly one of them.
    """
    path = new_job_dir(df.sparkSession, name)
    write_routed(df, path, by) if by else write_feed(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def published_json(df: DataFrame, name: str, fields: Sequence[str], key: str = "key") -> DataFrame:
    """Write each row's ``fields`` as a JSON object under its ``key``; return the rows read back from the feed."""
    feed = published(keyed_json(df, key, fields), name)
    body = df.select(*fields).schema
    row = feed.withColumn("_row", F.from_json("value", body))
    source = {key: F.col("key"), **{f: F.col(f"_row.{f}") for f in fields}}
    return row.select(*[source.get(c, F.col(c)).alias(c) for c in df.columns])
