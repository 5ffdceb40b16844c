"""Reports over the click feed for the people who run the sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.json import field_int, field_text
from eventloom.plans.clicks import ARTICLE, CLASSIFIED_AD, object_type, provider, published_time, valid_clicks
from eventloom.sources.feeds import read_feed


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """The events with a readable time, each once: (provider, day, reader, type, price).

    Records with the same text are deliveries of one event.  Equal texts have
    equal fields, so fields and a digest of the text are compared, not texts.
    """
    events = valid_clicks(clicks).select(
        provider().alias("provider"), F.to_date(published_time()).alias("day"),
        field_text("doc", "actor", "@id").alias("reader"), object_type().alias("type"),
        field_int("doc", "object", "price").alias("price"), F.unhex(F.sha2("value", 256)).alias("digest"))
    return events.where("day is not null").distinct().drop("digest")


def provider_daily_report(clicks: DataFrame) -> DataFrame:
    """Per provider and UTC day of publication: clicks, readers, articles, ads and ad_value.

    ``readers`` is exact.  Events are summed per reader first, so neither a
    large provider nor a busy reader gathers in one task.
    """
    is_ad = F.col("type") == CLASSIFIED_AD
    readers = distinct_clicks(clicks).groupBy("provider", "day", "reader").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("type") == ARTICLE).alias("articles"),
        F.count_if(is_ad).alias("ads"), F.sum(F.when(is_ad, F.col("price")).otherwise(0)).alias("ad_value"))
    return readers.groupBy("provider", "day").agg(
        F.sum("clicks").alias("clicks"), F.count_if(F.col("reader") != "").alias("readers"),
        *(F.sum(c).alias(c) for c in ("articles", "ads", "ad_value")))


def run_provider_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return provider_daily_report(read_feed(spark, base_dir, "click_feed"))
