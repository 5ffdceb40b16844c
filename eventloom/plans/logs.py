"""Jobs that read a log and publish to a log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from eventloom.functions.json import valid_json_rows
from eventloom.operators.records import rekey
from eventloom.plans.articles import site
from eventloom.sources.log import as_text, bytes_to_long, long_to_bytes
from eventloom.streaming.log import LogWriter
from eventloom.streaming.runner import start_batches
from eventloom.streaming.running import ContinuedTotal

ARTICLES = "Articles"
ARTICLE_COUNTS = "ArticleCounts"


def start_article_counts(articles_log: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Count the articles of a log per site and publish each new count to the log ``ArticleCounts``.

    ``articles_log`` is a stream of log records whose values are articles in
    JSON; other values are skipped.  Each article publishes one record: the
    site as key and the site's count so far, as a 64-bit integer, as value.
    Partitions of the input may interleave in any way; inside a batch they are
    taken in order of their offsets.
    """
    spark, order = articles_log.sparkSession, ("offset", "partition")
    counts = ContinuedTotal(spark, f"{folder}/counts", "site", StringType(), "count")
    log = LogWriter(spark, folder, ARTICLE_COUNTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        sites = valid_json_rows(as_text(batch)).select(*order, "timestamp", site().alias("site")).checkpoint()
        records = rekey(counts.extend(sites, order, batch_id), F.col("site").cast("binary"), long_to_bytes(F.col("count")))
        written = log.append(records.drop("site", "count"), order, batch_id)
        last = written.groupBy(F.col("key").cast("string").alias("site")).agg(F.max(bytes_to_long(F.col("value"))).alias("count"))
        counts.close(last, batch_id)

    return start_batches(articles_log, write, f"{folder}/checkpoint", available_now)
