"""Daily health of the JSON feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions.json import field_long, field_text, iso_instant, with_json_doc
from eventloom.sources.feeds import read_feed

DAY_US = 24 * 60 * 60 * 1_000_000
_COARSE_US = 1_000_000


def _event_micros(own_time: str) -> Column:
    """Event time in epoch microseconds from an ISO-8601 ``published`` or a ``timestamp`` in epoch milliseconds."""
    if own_time == "published":
        return F.unix_micros(iso_instant(field_text("doc", "published")))
    return F.try_multiply(field_long("doc", "timestamp"), F.lit(1000).cast("long"))


def _reached(counts: DataFrame, step: str, percent: int) -> DataFrame:
    """Per feed and day the smallest ``step`` up to which ``percent`` hundredths of all ``total`` records lie.

    ``counts`` has ``n`` records for every step and ``before`` of smaller ones
    elsewhere.
    """
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("feed", "day").orderBy(step))
    enough = counts.withColumn("up_to", up_to).where(100 * F.col("up_to") >= percent * F.col("total"))
    return enough.groupBy("feed", "day").agg(F.min_by(F.struct(step, (F.col("up_to") - F.col("n")).alias("before"), "total"), step).alias("r")) \
        .select("feed", "day", "r.*")


def _delay_percentile(records: DataFrame, percent: int) -> DataFrame:
    """Exact percentile of ``delay`` per feed and day, as ``delay_p<percent>``.

    Counting by second finds the second that holds it, and counting the delays
    within that second the value itself, so no day's delays are gathered.
    """
    delays = records.where("delay is not null").withColumn("second", F.floor(F.col("delay") / _COARSE_US))
    seconds = delays.groupBy("feed", "day", "second").agg(F.count(F.lit(1)).alias("n"))
    totals = seconds.groupBy("feed", "day").agg(F.sum("n").alias("total")).withColumn("before", F.lit(0).cast("long"))
    holding = _reached(seconds.join(totals, ["feed", "day"]), "second", percent)
    within = delays.join(holding, ["feed", "day", "second"]).groupBy("feed", "day", "delay", "before", "total").agg(F.count(F.lit(1)).alias("n"))
    return _reached(within, "delay", percent).select("feed", "day", F.col("delay").alias(f"delay_p{percent}"))


def feed_health(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per feed and UTC day of arrival.

    ``feeds`` gives each feed with the field that holds its event time
    (``published`` or ``timestamp``).  Counts the day's ``records``, those with
    ``no_key``, those ``malformed``, those ``repeated`` (key and value arrived
    before, on any day), those ``timed`` and those over a day ``late``;
    ``delay_p99`` is the delay in microseconds that 99 % of the timed records do
    not exceed.  A time beyond 64-bit microseconds is none.
    """
    def judged(name: str, feed: DataFrame, own_time: str) -> DataFrame:
        return with_json_doc(feed).select(
            F.lit(name).alias("feed"), "seq", "key", F.to_date("arrived").alias("day"), F.unhex(F.sha2("value", 256)).alias("digest"),
            (F.col("value").isNotNull() & F.col("doc").isNull()).alias("malformed"),
            F.try_subtract(F.unix_micros("arrived"), _event_micros(own_time)).alias("delay"))

    records = reduce(DataFrame.union, (judged(name, *feed) for name, feed in feeds.items())).checkpoint()
    days = records.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.coalesce("key", F.lit("")) == "").alias("no_key"),
        F.count_if("malformed").alias("malformed"), F.count("delay").alias("timed"), F.count_if(F.col("delay") > DAY_US).alias("late"))
    # All but the first delivery are repeats.
    new = records.groupBy("feed", "key", "digest").agg(F.min_by("day", "seq").alias("day")).groupBy("feed", "day").agg(F.count(F.lit(1)).alias("new"))
    repeated = F.col("records") - F.coalesce("new", F.lit(0))
    return days.join(new, ["feed", "day"], "left").join(_delay_percentile(records, 99), ["feed", "day"], "left") \
        .select("feed", "day", "records", "no_key", "malformed", repeated.alias("repeated"), "timed", "late", "delay_p99")


def run_feed_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    own_times = {"click_feed": "published", "article_feed": "published", "page_views": "timestamp", "account_changes": "timestamp"}
    return feed_health({name: (read_feed(spark, base_dir, name), own_time) for name, own_time in own_times.items()})
