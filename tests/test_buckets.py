"""Buckets stay equally full whatever the arrival positions look like."""

import bisect

import pytest
from pyspark.sql import functions as F

from eventloom.operators.buckets import SeqBuckets, plan_seq_buckets


@pytest.mark.parametrize("expression", [
    "id",
    "if(id = 0, -1000000000000, id)",  # one stray position
    "if(id < 900, id, id * 1000000)",  # a burst
    "id * id * id",
])
def test_no_bucket_holds_most_rows(spark, expression):
    feed = spark.range(1000).select(F.expr(expression).cast("long").alias("seq"))
    buckets = plan_seq_buckets(feed, rows_per_bucket=50)
    sizes = [r["count"] for r in feed.groupBy(buckets.of("seq").alias("b")).count().collect()]
    assert len(sizes) == 20 and max(sizes) <= 110


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 8, 100])
def test_bucket_is_the_number_of_borders_passed(spark, n):
    borders = tuple(range(10, 10 + 3 * n, 3))
    found = spark.range(0, 330).select("id", SeqBuckets(0, borders).of("id").alias("b")).collect()
    assert all(r["b"] == bisect.bisect_right(borders, r["id"]) for r in found)


def test_buckets_of_nothing_and_of_equal_positions(spark):
    assert plan_seq_buckets(spark.range(0).toDF("seq")) == SeqBuckets(0)
    same = spark.range(100).select(F.lit(5).cast("long").alias("seq"))
    assert plan_seq_buckets(same, rows_per_bucket=10) == SeqBuckets(5)
