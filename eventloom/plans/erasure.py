"""Erasing what the feeds hold about deleted accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.sinks.writers import published
from eventloom.sources.feeds import FEED_COLUMNS, read_feed


def without_deleted_accounts(feeds: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """The records of ``feeds`` that stay, each with the name of its ``feed``.

    A null value in ``changes`` deletes the account of its key.  Everything
    that arrived about an account before its last delete goes; the delete
    itself, later records and records without a key stay as they are.
    """
    deletes = changes.where("key is not null and value is null").groupBy("key").agg(F.max("seq").alias("deleted_at"))
    records = reduce(DataFrame.union, (feed.select(F.lit(name).alias("feed"), *FEED_COLUMNS) for name, feed in feeds.items()))
    return records.join(deletes, "key", "left").where("deleted_at is null or seq >= deleted_at").select("feed", *FEED_COLUMNS)


def run_erase_deleted_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write both cleaned feeds, each to a folder of its own, and return them read back."""
    feeds = {name: read_feed(spark, base_dir, name) for name in ("page_views", "account_changes")}
    return published(without_deleted_accounts(feeds, feeds["account_changes"]), "erase_deleted_accounts", by="feed")
