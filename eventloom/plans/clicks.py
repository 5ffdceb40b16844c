"""Jobs over the tracker click feed (``click_feed``).

Each record's value is a JSON click event: ``@id``, ``@type``, ``actor.@id``,
``object.@type`` / ``name`` / ``price`` / ``url``, ``provider.@id`` and an
ISO-8601 ``published`` time.  Records whose text is not exactly one valid JSON
value are skipped by every job except ``ingest_click_events``, which fails.
"""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.json import (
    field_int,
    field_int_or_null,
    field_string,
    field_text,
    iso_instant,
    truncate_to_millis,
    valid_json_rows,
    with_json_doc,
)
from eventloom.operators.aggregates import final_counts, running_total
from eventloom.operators.buckets import DEFAULT_ROWS_PER_BUCKET, plan_seq_buckets
from eventloom.operators.records import branch
from eventloom.operators.windows import tumbling_aggregate, tumbling_count
from eventloom.sinks.writers import published, published_json
from eventloom.sources.feeds import read_feed, stream_of
from eventloom.streaming.windows import counted_in_table
from eventloom.workspace import new_job_dir

ARTICLE = "Article"
CLASSIFIED_AD = "ClassifiedAd"


def valid_clicks(clicks: DataFrame) -> DataFrame:
    """Click records with a valid JSON value, plus the parsed ``doc``."""
    return valid_json_rows(clicks)


def object_type(doc: str = "doc"):
    return field_text(doc, "object", "@type")


def provider(doc: str = "doc"):
    return field_text(doc, "provider", "@id")


def valid_json_events(clicks: DataFrame) -> DataFrame:
    """Records whose text is valid JSON, passed on unchanged with their keys."""
    return valid_clicks(clicks).select("seq", "key", "value")


def urls_visited(clicks: DataFrame) -> DataFrame:
    """``object.url`` text of every valid event ('' when missing)."""
    return valid_clicks(clicks).select("seq", "key", field_text("doc", "object", "url").alias("url"))


def article_events(clicks: DataFrame) -> DataFrame:
    """Events whose ``object.@type`` is exactly 'Article', unchanged."""
    return valid_clicks(clicks).where(object_type() == ARTICLE).select("seq", "key", "value")


def article_urls(clicks: DataFrame) -> DataFrame:
    """URLs of 'Article' events."""
    arts = valid_clicks(clicks).where(object_type() == ARTICLE)
    return arts.select("seq", "key", field_text("doc", "object", "url").alias("url"))


def _ads(clicks: DataFrame) -> DataFrame:
    return valid_clicks(clicks).where(object_type() == CLASSIFIED_AD)


def ad_prices(clicks: DataFrame) -> DataFrame:
    """Integer price of every 'ClassifiedAd' event (0 when unreadable)."""
    return _ads(clicks).select("seq", "key", field_int("doc", "object", "price").alias("price"))


def ad_summaries(clicks: DataFrame) -> DataFrame:
    """Ads reduced to a title (``object.name``) and an integer price."""
    return _ads(clicks).select(
        "seq", "key",
        field_text("doc", "object", "name").alias("title"),
        field_int("doc", "object", "price").alias("price"),
    )


def split_by_object_type(clicks: DataFrame) -> DataFrame:
    """Label events 'articles' or 'classified-ads'; all other types are dropped."""
    routes = [("articles", object_type() == ARTICLE), ("classified-ads", object_type() == CLASSIFIED_AD)]
    return branch(valid_clicks(clicks), routes, label="branch").select("seq", "key", "value", "branch")


def clicks_per_site(clicks: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running count of events per provider, one update per event."""
    buckets = plan_seq_buckets(clicks, rows_per_bucket=rows_per_bucket)
    sites = valid_clicks(clicks).select("seq", provider().alias("site"))
    return running_total(sites, ["site"], ["seq"], "count", buckets=buckets).select("seq", "site", "count")


def ad_value_per_site(clicks: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running 64-bit total of ad prices per provider, one update per ad."""
    buckets = plan_seq_buckets(clicks, rows_per_bucket=rows_per_bucket)
    ads = _ads(clicks).select(
        "seq", provider().alias("site"), field_int("doc", "object", "price").alias("price")
    )
    totals = running_total(ads, ["site"], ["seq"], "total", amount=F.col("price"), buckets=buckets)
    return totals.select("seq", "site", "total")


def clicks_per_site_totals(clicks: DataFrame) -> DataFrame:
    """Final number of events per provider."""
    return final_counts(valid_clicks(clicks).select(provider().alias("site")), ["site"])


def clicks_per_user(clicks: DataFrame) -> DataFrame:
    """Events per actor with the first and last arrival position.

    One actor sends a large share of all events; the aggregate combines on the
    map side, so that actor's rows never gather in one task.
    """
    actors = valid_clicks(clicks).select("seq", field_text("doc", "actor", "@id").alias("actor"))
    return actors.groupBy("actor").agg(
        F.count(F.lit(1)).alias("count"), F.min("seq").alias("first_seen"), F.max("seq").alias("last_seen")
    )


def published_time(doc: str = "doc"):
    """Event time of the ISO-8601 ``published`` field; null when unparsable."""
    return iso_instant(field_text(doc, "published"))


def timed_clicks(clicks: DataFrame) -> DataFrame:
    """Provider (as ``site``) and event time of every valid event."""
    return valid_clicks(clicks).select(provider().alias("site"), published_time().alias("event_time"))


def clicks_per_hour(clicks: DataFrame) -> DataFrame:
    """Events per provider and UTC hour of ``published``; unparsable times left out."""
    return tumbling_count(timed_clicks(clicks), ["site"], "event_time", "1 hour")


def ad_value_per_site_per_hour(clicks: DataFrame) -> DataFrame:
    """Number of ads and 64-bit price total per provider and UTC hour."""
    ads = _ads(clicks).select(
        provider().alias("site"), published_time().alias("event_time"),
        field_int("doc", "object", "price").alias("price"),
    )
    return tumbling_aggregate(
        ads, ["site"], "event_time", "1 hour",
        [F.count(F.lit(1)).alias("ads"), F.sum(F.col("price").cast("long")).alias("total")],
    )


def click_event_times(clicks: DataFrame) -> DataFrame:
    """Event time (ms precision) of every valid event and its arrival lag in ms."""
    timed = valid_clicks(clicks).select(
        "seq", "key", "arrived", truncate_to_millis(published_time()).alias("event_time")
    )
    lag = F.unix_millis("arrived") - F.unix_millis("event_time")
    return timed.select("seq", "key", "event_time", lag.alias("lag_ms"))


def _well_formed() -> Column:
    """True for null, empty and blank values and for valid JSON in ``doc``."""
    blank = F.col("value").isNull() | (F.trim(F.col("value"), F.lit(" \t\n\r")) == "")
    return blank | F.col("doc").isNotNull()


def well_formed_clicks(clicks: DataFrame) -> DataFrame:
    """The click feed without its malformed records."""
    return with_json_doc(clicks).where(_well_formed()).drop("doc")


def ingest_click_events(clicks: DataFrame) -> DataFrame:
    """Typed click events; any malformed record fails the whole run.

    Null, empty and blank values become rows of nulls.  Any other text that is
    not valid JSON raises an error naming the record's ``seq`` when the result
    is computed or only counted, so a write of this DataFrame aborts and leaves
    no output.
    """
    failure = F.raise_error(F.concat(F.lit("malformed JSON record at seq "), F.col("seq").cast("string"))).cast("boolean")
    typed = with_json_doc(clicks).where(F.when(_well_formed(), F.lit(True)).otherwise(failure))
    return typed.select(
        "seq", "key",
        field_string("doc", "@id").alias("event_id"),
        field_string("doc", "@type").alias("event_type"),
        field_string("doc", "actor", "@id").alias("actor"),
        field_string("doc", "object", "@type").alias("object_type"),
        field_string("doc", "object", "name").alias("name"),
        field_int_or_null("doc", "object", "price").alias("price"),
        field_string("doc", "object", "url").alias("url"),
        field_string("doc", "provider", "@id").alias("provider"),
        iso_instant(field_string("doc", "published")).alias("published"),
    )


def run_valid_json_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(valid_json_events(read_feed(spark, base_dir, "click_feed")), "valid_json_events")


def run_urls_visited(spark: SparkSession, base_dir: str) -> DataFrame:
    return urls_visited(read_feed(spark, base_dir, "click_feed"))


def run_article_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return article_events(read_feed(spark, base_dir, "click_feed"))


def run_article_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return article_urls(read_feed(spark, base_dir, "click_feed"))


def run_ad_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_prices(read_feed(spark, base_dir, "click_feed"))


def run_ad_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return published_json(ad_summaries(read_feed(spark, base_dir, "click_feed")), "ad_summaries", ["title", "price"])


def run_split_by_object_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(split_by_object_type(read_feed(spark, base_dir, "click_feed")), "split_by_object_type", by="branch")


def run_clicks_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks_per_site(read_feed(spark, base_dir, "click_feed"))


def run_ad_value_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_value_per_site(read_feed(spark, base_dir, "click_feed"))


def run_clicks_per_site_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks_per_site_totals(read_feed(spark, base_dir, "click_feed"))


def run_clicks_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks_per_user(read_feed(spark, base_dir, "click_feed"))


def run_clicks_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the hourly counts as the table ``clicks_per_hour`` while the feed is read, and return it."""
    timed = timed_clicks(stream_of(spark, base_dir, "click_feed"))
    return counted_in_table(timed, ["site"], "event_time", "clicks_per_hour", new_job_dir(spark, "clicks_per_hour"))


def run_ad_value_per_site_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return ad_value_per_site_per_hour(read_feed(spark, base_dir, "click_feed"))


def run_click_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_event_times(read_feed(spark, base_dir, "click_feed"))


def run_ingest_click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the whole feed; if a malformed record fails that run, ingest the clean feed."""
    clicks = read_feed(spark, base_dir, "click_feed")
    try:
        return published(ingest_click_events(clicks), "click_events")
    except PySparkException as error:
        if "malformed JSON record at seq" not in str(error):
            raise
        logging.getLogger(__name__).warning("the whole feed was not ingested: %s", str(error).splitlines()[0])
    return published(ingest_click_events(well_formed_clicks(clicks)), "click_events")
