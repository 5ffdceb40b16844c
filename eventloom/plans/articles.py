"""Jobs over the news article feed (``article_feed``).

Each value is a JSON object with ``site``, ``published`` (ISO-8601), ``title``
and ``url``.  Records that are not valid JSON are skipped.  Sites are compared
as exact text: case and spaces matter, a missing site is ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.json import (
    field,
    field_string,
    field_text,
    iso_instant,
    valid_json_rows,
)
from eventloom.operators.aggregates import running_total
from eventloom.operators.buckets import DEFAULT_ROWS_PER_BUCKET, plan_seq_buckets
from eventloom.operators.records import fan_out, route_label
from eventloom.operators.windows import fetch_windows, tumbling_count
from eventloom.sinks.writers import published, write_routed
from eventloom.sources.feeds import read_feed, stream_of
from eventloom.streaming.windows import counted_in_table
from eventloom.workspace import new_job_dir

ROUTED_SITES = ("nordbay", "harborline", "valleytimes")
CATCH_ALL = "other"
SITE = "nordbay"
ARTICLE_FIELDS = ("site", "published", "title", "url")


def valid_articles(articles: DataFrame) -> DataFrame:
    """Article records with a valid JSON value, plus the parsed ``doc``."""
    return valid_json_rows(articles)


def is_json_object(doc: str = "doc"):
    return F.startswith(F.schema_of_variant(field(doc)), F.lit("OBJECT"))


def site(doc: str = "doc"):
    return field_text(doc, "site")


def site_articles_fan_out(articles: DataFrame, site_name: str = SITE) -> DataFrame:
    """One site's articles for two outputs: '<site>-articles' as read and '<site>-titles', under the same keys."""
    chosen = valid_articles(articles).where(site() == site_name)
    return fan_out(chosen, {f"{site_name}-articles": F.col("value"), f"{site_name}-titles": field_text("doc", "title")})


def articles_with_titles(outputs: DataFrame, site_name: str = SITE) -> DataFrame:
    """Both outputs of ``site_articles_fan_out`` side by side: (seq, key, value, title)."""
    whole = outputs.where(F.col("output") == f"{site_name}-articles").drop("output")
    titles = outputs.where(F.col("output") == f"{site_name}-titles").select("seq", F.col("value").alias("title"))
    return whole.join(titles, "seq")


def route_by_site(articles: DataFrame, sites: Sequence[str] = ROUTED_SITES,
                  catch_all: str = CATCH_ALL) -> DataFrame:
    """Label every article with the first routed site equal to its site, else the catch-all."""
    valid = valid_articles(articles)
    label = route_label([(s, site() == s) for s in sites], default=catch_all)
    return valid.select("seq", "key", "value", label.alias("route"))


def articles_routed(articles: DataFrame, sites: Sequence[str] = ROUTED_SITES,
                    catch_all: str = CATCH_ALL) -> DataFrame:
    """Articles with their destination '<site>-articles' chosen per record."""
    routed = route_by_site(articles, sites, catch_all)
    return routed.select("seq", "key", "value", F.concat("route", F.lit("-articles")).alias("destination"))


def articles_per_site(articles: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running article count per site, one update after every article."""
    buckets = plan_seq_buckets(articles, rows_per_bucket=rows_per_bucket)
    sites = valid_articles(articles).select("seq", site().alias("site"))
    return running_total(sites, ["site"], ["seq"], "count", buckets=buckets).select("seq", "site", "count")


def timed_articles(articles: DataFrame) -> DataFrame:
    """Valid articles with ``site`` and their ``published`` event time."""
    return valid_articles(articles).select(
        "seq", site().alias("site"), iso_instant(field_text("doc", "published")).alias("event_time")
    )


def articles_per_hour(articles: DataFrame) -> DataFrame:
    """Articles per site and UTC hour of publication; unparsable times left out."""
    return tumbling_count(timed_articles(articles), ["site"], "event_time", "1 hour")


def fetch_site_hours(counts: DataFrame, site_name: str = SITE,
                     start: str = "2026-03-05T00:00:00Z", end: str = "2026-03-07T00:00:00Z") -> DataFrame:
    """One site's hourly counts with window start in ``[start, end]``."""
    return fetch_windows(counts.where(F.col("count") > 0), "site", site_name, start, end)


def export_articles_json(articles: DataFrame) -> DataFrame:
    """Valid JSON-object articles as keyed JSON with exactly the article fields.

    Each field is its string value, or JSON null when missing or not a string.
    """
    objs = valid_articles(articles).where(is_json_object())
    body = F.struct(*[field_string("doc", f).alias(f) for f in ARTICLE_FIELDS])
    return objs.select("seq", "key", F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def load_keyed_text_articles(keyed_values: DataFrame) -> DataFrame:
    """Keyed article texts (from ``key::json`` files) to rows of field texts.

    Values that are not valid JSON objects are skipped; repeated lines are kept.
    """
    objs = valid_articles(keyed_values).where(is_json_object())
    return objs.select("key", *[field_text("doc", f).alias(f) for f in ARTICLE_FIELDS])


def article_table(articles: DataFrame) -> DataFrame:
    """Typed article table: field texts and the parsed ``published`` time."""
    objs = valid_articles(articles).where(is_json_object())
    return objs.select(
        "seq", "key", site().alias("site"),
        field_text("doc", "title").alias("title"),
        field_text("doc", "url").alias("url"),
        iso_instant(field_text("doc", "published")).alias("published"),
    )


def run_site_articles_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one site's articles and titles from a single read; return both outputs read back."""
    outputs = site_articles_fan_out(read_feed(spark, base_dir, "article_feed"))
    return published(outputs, "site_articles_fan_out", by="output")


def run_site_articles_and_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return articles_with_titles(run_site_articles_fan_out(spark, base_dir))


def run_route_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(route_by_site(read_feed(spark, base_dir, "article_feed")), "route_by_site", by="route")


def run_write_articles_routed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every article into its destination folder in one write; return what was written."""
    folder = new_job_dir(spark, "write_articles_routed")
    write_routed(articles_routed(read_feed(spark, base_dir, "article_feed")), folder, "destination")
    written = spark.read.parquet(folder)
    return written.select("seq", "key", "value", F.col("destination").cast("string"))


def run_articles_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(articles_per_site(read_feed(spark, base_dir, "article_feed")), "articles_per_site")


def run_articles_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the hourly counts as the table ``articles_per_hour`` while the feed is read, and return it."""
    timed = timed_articles(stream_of(spark, base_dir, "article_feed"))
    return counted_in_table(timed, ["site"], "event_time", "articles_per_hour", new_job_dir(spark, "articles_per_hour"))


def run_export_articles_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(export_articles_json(read_feed(spark, base_dir, "article_feed")), "export_articles_json")
