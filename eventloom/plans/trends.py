"""Words whose use in article titles grows from one day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions.json import field_text, iso_instant
from eventloom.functions.text import words
from eventloom.plans.articles import valid_articles
from eventloom.sources.feeds import read_feed

TOP = 10
SMOOTHING = 10  # articles added to both days, so that rare words do not lead


def trending_title_words(articles: DataFrame, top: int = TOP, smoothing: int = SMOOTHING) -> DataFrame:
    """The ``top`` words of each day by growth: (day, rank, word, articles, before, growth).

    ``articles`` is the number of the day's articles with the word in the title
    and ``before`` that of the calendar day before.  Records with the same text
    are one article.
    """
    titles = valid_articles(articles).select(
        F.to_date(iso_instant(field_text("doc", "published"))).alias("day"), F.lower(field_text("doc", "title")).alias("title"),
        F.unhex(F.sha2("value", 256)).alias("digest")).where("day is not null").distinct()
    used = titles.select("day", F.explode(F.array_distinct(words("title"))).alias("word")).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    # Each count serves its own day and, as the count before, the next one.
    today = F.struct("day", F.col("n").alias("articles"), F.lit(0).cast("long").alias("before"))
    tomorrow = F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("articles"), F.col("n").alias("before"))
    both = used.select("word", F.inline(F.array(today, tomorrow))).groupBy("day", "word") \
        .agg(F.sum("articles").alias("articles"), F.sum("before").alias("before")).where("articles > 0")
    grown = both.withColumn("growth", (F.col("articles") + smoothing) / (F.col("before") + smoothing))
    best = Window.partitionBy("day").orderBy(F.desc("growth"), F.desc("articles"), "word")
    return grown.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top) \
        .select("day", "rank", "word", "articles", "before", "growth")


def run_trending_title_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending_title_words(read_feed(spark, base_dir, "article_feed"))
