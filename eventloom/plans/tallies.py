"""Jobs over small keyed feeds: colour names, prices and names to greet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import greeting
from eventloom.operators.aggregates import reduce_by_key, running_total
from eventloom.operators.buckets import DEFAULT_ROWS_PER_BUCKET, plan_seq_buckets
from eventloom.operators.records import map_values
from eventloom.operators.windows import tumbling_aggregate
from eventloom.sinks.writers import published
from eventloom.sources.feeds import read_feed


def greet(names: DataFrame) -> DataFrame:
    """'Hello, <name>!' under the record's own key; a null name stays null."""
    return map_values(names, greeting("value")).select("seq", "key", "value")


def key_counts(colors: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running count per record key (null keys skipped, '' is a key)."""
    buckets = plan_seq_buckets(colors, rows_per_bucket=rows_per_bucket)
    kept = colors.where(F.col("key").isNotNull()).select("seq", "key")
    return running_total(kept, ["key"], ["seq"], "count", buckets=buckets).select("seq", "key", "count")


def value_counts(colors: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running count per value, regrouped by value (null values skipped)."""
    buckets = plan_seq_buckets(colors, rows_per_bucket=rows_per_bucket)
    kept = colors.where(F.col("value").isNotNull()).select("seq", "value")
    return running_total(kept, ["value"], ["seq"], "count", buckets=buckets).select("seq", "value", "count")


def price_per_site(prices: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running 64-bit price total per provider key."""
    buckets = plan_seq_buckets(prices, rows_per_bucket=rows_per_bucket)
    kept = prices.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select("seq", "key", "value")
    totals = running_total(kept, ["key"], ["seq"], "total", amount=F.col("value"), buckets=buckets)
    return totals.select("seq", "key", "total")


def price_totals_per_site(prices: DataFrame) -> DataFrame:
    """Final 64-bit price total and record count per provider key."""
    kept = prices.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return reduce_by_key(kept, ["key"], F.sum(F.col("value").cast("long")).alias("total"),
                         F.count(F.lit(1)).alias("n"))


def price_per_site_hourly(prices: DataFrame) -> DataFrame:
    """64-bit price total and number of prices per provider key and UTC hour of arrival."""
    kept = prices.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return tumbling_aggregate(kept, ["key"], "arrived", "1 hour",
                              [F.sum(F.col("value").cast("long")).alias("total"), F.count(F.lit(1)).alias("n")])


def run_greet(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(greet(read_feed(spark, base_dir, "name_feed")), "greet")


def run_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_counts(read_feed(spark, base_dir, "color_feed"))


def run_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_counts(read_feed(spark, base_dir, "color_feed"))


def run_price_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_per_site(read_feed(spark, base_dir, "price_feed"))


def run_price_totals_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_totals_per_site(read_feed(spark, base_dir, "price_feed"))


def run_price_per_site_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_per_site_hourly(read_feed(spark, base_dir, "price_feed"))


# SQL statements (DuckDB dialect) over tables ``name_feed``, ``color_feed`` and
# ``price_feed``, stating what the jobs above return.
GREET_SQL = "SELECT seq, key, 'Hello, ' || value || '!' AS value FROM name_feed"

KEY_COUNTS_SQL = """
SELECT seq, key, count(*) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count
FROM color_feed WHERE key IS NOT NULL
"""

VALUE_COUNTS_SQL = """
SELECT seq, value, count(*) OVER (PARTITION BY value ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count
FROM color_feed WHERE value IS NOT NULL
"""

PRICE_PER_SITE_SQL = """
SELECT seq, key, sum(value::BIGINT) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS total
FROM price_feed WHERE key IS NOT NULL AND value IS NOT NULL
"""

PRICE_TOTALS_PER_SITE_SQL = """
SELECT key, sum(value::BIGINT)::BIGINT AS total, count(*) AS n
FROM price_feed WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

PRICE_PER_SITE_HOURLY_SQL = """
SELECT key, date_trunc('hour', arrived) AS window_start, sum(value::BIGINT)::BIGINT AS total, count(*) AS n
FROM price_feed WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""
