"""Who reads which provider: weekly retention and audiences in common.

A reader is the actor of a click event.  Events without a provider or a reader
are left out, and only distinct facts count, so repeated deliveries change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions.json import field_text
from eventloom.plans.clicks import provider, published_time, valid_clicks
from eventloom.sources.feeds import read_feed


def _readings(clicks: DataFrame) -> DataFrame:
    """(provider, reader, event_time) of every valid event that names both."""
    events = valid_clicks(clicks).select(provider().alias("provider"), field_text("doc", "actor", "@id").alias("reader"),
                                         published_time().alias("event_time"))
    return events.where((F.col("provider") != "") & (F.col("reader") != ""))


def reader_retention(clicks: DataFrame) -> DataFrame:
    """Of the readers first seen at a provider in a week, how many are there in each later week.

    One row per (provider, cohort, weeks_later) with any: ``readers`` of that
    week and ``cohort_size``.  Weeks start on Monday, 00:00 UTC.  The weeks of a
    reader are gathered as a set, which time bounds, however busy the reader is.
    """
    week = F.to_date(F.date_trunc("week", "event_time"))
    weeks = _readings(clicks).where("event_time is not null").groupBy("provider", "reader").agg(F.collect_set(week).alias("weeks"))
    present = weeks.select("provider", F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "cohort") / 7).cast("int")
    counted = present.groupBy("provider", "cohort", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("readers"))
    # Every reader of a cohort is there in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("readers"))).over(Window.partitionBy("provider", "cohort"))
    return counted.withColumn("cohort_size", size)


def provider_audience_overlap(clicks: DataFrame) -> DataFrame:
    """Readers that two providers share: (provider_a, provider_b, readers_a, readers_b, shared).

    Readers with the same set of providers are counted together before pairs
    are formed, so the work grows with the number of different sets, not with
    the number of readers.
    """
    sets = _readings(clicks).groupBy("reader").agg(F.sort_array(F.collect_set("provider")).alias("providers")) \
        .groupBy("providers").agg(F.count(F.lit(1)).alias("readers")).checkpoint()
    sizes = sets.select(F.explode("providers").alias("provider"), "readers").groupBy("provider").agg(F.sum("readers").alias("readers"))
    first = sets.where(F.size("providers") > 1).select("providers", "readers", F.posexplode("providers").alias("at", "provider_a"))
    pairs = first.select("provider_a", F.explode(F.slice("providers", F.col("at") + 2, F.size("providers"))).alias("provider_b"), "readers")
    shared = pairs.groupBy("provider_a", "provider_b").agg(F.sum("readers").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("provider").alias(f"provider_{side}"), F.col("readers").alias(f"readers_{side}")), f"provider_{side}")
    return shared.select("provider_a", "provider_b", "readers_a", "readers_b", "shared")


def run_reader_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return reader_retention(read_feed(spark, base_dir, "click_feed"))


def run_provider_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return provider_audience_overlap(read_feed(spark, base_dir, "click_feed"))
