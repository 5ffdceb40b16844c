"""How far users get on the way to a paid account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.json import epoch_millis_instant
from eventloom.plans.accounts import timed
from eventloom.sources.feeds import read_feed

PRICING = "/pricing"
CHECKOUT = "/checkout"
PAYING = "paying"
_PARTS = 32  # tasks that share the records of one busy user


def _first_from(reached: DataFrame, steps: DataFrame, since: str, name: str) -> DataFrame:
    """Add ``name``: the time of the user's earliest step at or after ``since``; null without one.

    ``reached`` has one row per user.  It is repeated for every part of the
    steps, so those of one user are compared in many tasks.
    """
    parts = reached.select("key", since, F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    later = steps.withColumn("part", F.pmod("seq", F.lit(_PARTS)).cast("int")).join(parts, ["key", "part"]).where(F.col("ts") >= F.col(since))
    return reached.join(later.groupBy("key").agg(F.min("ts").alias(name)), "key", "left")


def upgrade_funnel(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Per UTC day: users who first opened the pricing page, and how many of them went on.

    ``checkouts`` counts those with a checkout at or after the opening and
    ``upgrades`` those who became paying at or after that checkout, each on any
    day.  Times are the events' own; arrival order does not matter.  A time
    outside the years 1 to 9999 is none.
    """
    on_calendar = epoch_millis_instant("ts").isNotNull()
    pages = timed(views, "page").where(on_calendar & F.col("page").isin(PRICING, CHECKOUT)).checkpoint()
    paying = timed(changes, "state").where(on_calendar & (F.col("state") == PAYING)).select("seq", "key", "ts")
    openings = pages.where(F.col("page") == PRICING).groupBy("key").agg(F.min("ts").alias("opening"))
    checkouts = _first_from(openings, pages.where(F.col("page") == CHECKOUT).select("seq", "key", "ts"), "opening", "checkout")
    users = _first_from(checkouts, paying, "checkout", "upgrade")
    return users.groupBy(F.to_date(epoch_millis_instant("opening")).alias("day")).agg(
        F.count(F.lit(1)).alias("openings"), F.count("checkout").alias("checkouts"), F.count("upgrade").alias("upgrades"))


def run_upgrade_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return upgrade_funnel(read_feed(spark, base_dir, "page_views"), read_feed(spark, base_dir, "account_changes"))
