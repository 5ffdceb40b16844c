"""Visits: runs of a user's page views without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.operators.buckets import DEFAULT_ROWS_PER_BUCKET, plan_seq_buckets
from eventloom.plans.accounts import timed
from eventloom.sources.feeds import read_feed

GAP_MS = 30 * 60 * 1000


def _number_visits(rows: DataFrame, keys: list[str], start: str, end: Column, order: list[str], gap_ms: int) -> DataFrame:
    """Add ``visit``: rises by one with each row that starts over ``gap_ms`` after the end of the row before it."""
    by_time = Window.partitionBy(*keys).orderBy(*order)
    pause = F.try_subtract(F.col(start), F.lag(end).over(by_time))  # null for the first row, and if beyond 64 bits
    return rows.withColumn("_new", F.coalesce(pause > gap_ms, F.lit(True)).cast("int")) \
        .withColumn("visit", F.sum("_new").over(by_time)).drop("_new")


def visit_sessions(views: DataFrame, gap_ms: int = GAP_MS, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per visit: (key, visit_start, visit_end, views, entry_page, exit_page).

    Views follow each other by timestamp, then ``seq``, whenever they arrived;
    one more than ``gap_ms`` after the view before it starts a new visit.

    Visits are built inside stretches of time and then merged at their borders.
    Visits of one user are ``gap_ms`` apart at least, so the time covered bounds
    their number however many views there are.
    """
    timed_views = timed(views, "page")
    buckets = plan_seq_buckets(timed_views, "ts", rows_per_bucket)
    stretches = timed_views.withColumn("_bucket", buckets.of("ts"))
    numbered = _number_visits(stretches, ["key", "_bucket"], "ts", F.col("ts"), ["ts", "seq"], gap_ms)
    at = F.struct("ts", "seq")
    parts = numbered.groupBy("key", "_bucket", "visit").agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count(F.lit(1)).alias("views"),
        F.min_by("page", at).alias("entry_page"), F.max_by("page", at).alias("exit_page"))
    merged = _number_visits(parts.drop("visit"), ["key"], "visit_start", F.col("visit_end"), ["_bucket", "visit_start"], gap_ms)
    place = F.struct("_bucket", "visit_start")
    return merged.groupBy("key", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("views").alias("views"),
        F.min_by("entry_page", place).alias("entry_page"), F.max_by("exit_page", place).alias("exit_page")).drop("visit")


def run_visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return visit_sessions(read_feed(spark, base_dir, "page_views"))
