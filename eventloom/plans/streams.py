"""Streaming jobs: the feeds read as streams, results written through checkpoints.

Functions named ``*_stream`` turn streaming feeds into a streaming result;
those named ``start_*`` start a job that keeps its output and progress in a
folder.  The ``run_*`` companions read the feeds below ``base_dir`` as
streams, process everything available, and return the written result as a
batch DataFrame.  Given the ``folder`` of an earlier run they resume it;
otherwise they take a new one below the session's checkpoint folder.  In
production the same functions run with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from eventloom.functions.json import field_text, valid_json_rows
from eventloom.plans import accounts, articles, clicks, text
from eventloom.sinks.writers import published
from eventloom.sources.feeds import stream_of
from eventloom.streaming.interval import interval_join_stream
from eventloom.streaming.keyed_table import KeyedTable
from eventloom.streaming.lookup import read_lookup, start_lookup
from eventloom.streaming.runner import run_append, start_batches
from eventloom.streaming.running import read_running_totals, start_running_totals
from eventloom.streaming.windows import read_window_store, start_window_store, windowed_count_stream
from eventloom.workspace import new_job_dir

ONE_DAY = "1 day"


# ---- stream definitions ----------------------------------------------------------------

def start_articles_per_site(articles_s: DataFrame, folder: str) -> StreamingQuery:
    """Running article count per site, one update per article."""
    sites = articles.valid_articles(articles_s).select("seq", articles.site().alias("site"))
    return start_running_totals(sites, "site", "count", folder)


def start_clicks_per_site(clicks_s: DataFrame, folder: str) -> StreamingQuery:
    """Running click count per provider, one update per click."""
    sites = clicks.valid_clicks(clicks_s).select("seq", clicks.provider().alias("site"))
    return start_running_totals(sites, "site", "count", folder)


def start_price_per_site(prices_s: DataFrame, folder: str) -> StreamingQuery:
    """Running 64-bit price total per provider key, one update per price."""
    kept = prices_s.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return start_running_totals(kept.select("seq", "key", "value"), "key", "total", folder, amount="value")


def start_word_counts(lines_s: DataFrame, folder: str) -> StreamingQuery:
    """Running count per lower-cased word, one update per word in the order of the lines."""
    return start_running_totals(text.lower_words(lines_s), "word", "count", folder, order=("seq", "pos"))


def clicks_per_hour_stream(clicks_s: DataFrame, lateness: str | None = ONE_DAY) -> DataFrame:
    """Changing hourly click counts per provider (watermarked by ``lateness``)."""
    return windowed_count_stream(clicks.timed_clicks(clicks_s), ["site"], "event_time", "1 hour", lateness)


def articles_per_hour_stream(articles_s: DataFrame, lateness: str | None = ONE_DAY) -> DataFrame:
    """Changing hourly article counts per site (watermarked by ``lateness``)."""
    timed = articles.timed_articles(articles_s).select("site", "event_time")
    return windowed_count_stream(timed, ["site"], "event_time", "1 hour", lateness)


def start_views_with_account_state(views_s: DataFrame, changes_s: DataFrame, folder: str) -> StreamingQuery:
    """Look up the account state current at each view's arrival."""
    return start_lookup(accounts.page_views(views_s), accounts.changelog(changes_s, "state"), "page", "state", folder)


def read_views_with_account_state(spark: SparkSession, folder: str) -> DataFrame:
    """Views with the account state they met, as '<page>-<state>'."""
    found = read_lookup(spark, folder, "page", "state")
    return found.select("seq", "key", F.concat_ws("-", "page", "state").alias("value"))


def start_last_page_before_closure(changes_s: DataFrame, views_s: DataFrame, folder: str,
                                   trigger_state: str = accounts.CLOSED) -> StreamingQuery:
    """On each closure, look up the user's last viewed page."""
    parsed = valid_json_rows(changes_s).where(F.col("key").isNotNull())
    triggers = parsed.where(field_text("doc", "state") == trigger_state) \
        .select("seq", "key", F.lit("").alias("trigger"))
    return start_lookup(triggers, accounts.changelog(views_s, "page"), "trigger", "page", folder)


def read_last_page_before_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Closures with the page that the user viewed last."""
    return read_lookup(spark, folder, "trigger", "page").select("seq", "key", "page")


def views_near_state_change_stream(views_s: DataFrame, changes_s: DataFrame,
                                   within_ms: int = accounts.NEAR_MS, lateness: str = ONE_DAY) -> DataFrame:
    """Pairs of view and state change of one user at most ``within_ms`` apart."""
    v = accounts.timed(views_s, "page").select(
        "key", F.col("seq").alias("page_seq"), F.col("ts").alias("pageTimestamp"), "page"
    )
    c = accounts.timed(changes_s, "state").select(
        "key", F.col("seq").alias("state_seq"), F.col("ts").alias("stateTimestamp"), "state"
    )
    pairs = interval_join_stream(v, c, "pageTimestamp", "stateTimestamp", within_ms, lateness)
    return pairs.select("key", "page_seq", "state_seq", "pageTimestamp", "stateTimestamp", "page", "state")


def _account_states(folder: str) -> KeyedTable:
    return KeyedTable(f"{folder}/table", ["key"], "seq")


def start_account_state_upserts(changes_s: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of account changes into the table in ``folder``."""
    table = _account_states(folder).create(changes_s.sparkSession, ACCOUNT_STATE_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.write(accounts.latest_changes(batch), batch_id)

    return start_batches(changes_s, merge, f"{folder}/checkpoint", available_now)


ACCOUNT_STATE_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("deleted", BooleanType()),
    StructField("state", StringType()),
    StructField("timestamp", LongType()),
    StructField("seq", LongType()),
])


def read_account_state(spark: SparkSession, folder: str) -> DataFrame:
    """The merged account states; deleted keys are left out."""
    return _account_states(folder).read(spark).where("not deleted").select("key", "state", "timestamp", "seq")


# ---- runners over a folder of feeds ------------------------------------------------------

def _append_and_read(spark: SparkSession, job: str, stream: DataFrame, folder: str | None, partition_by=()) -> DataFrame:
    folder = folder or new_job_dir(spark, job)
    run_append(stream, f"{folder}/out", f"{folder}/checkpoint", partition_by)
    return spark.read.parquet(f"{folder}/out")


def run_articles_per_site_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_job_dir(spark, "articles_per_site_stream")
    start_articles_per_site(stream_of(spark, base_dir, "article_feed"), folder).awaitTermination()
    return read_running_totals(spark, folder).select("seq", "site", "count")


def run_clicks_per_site_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_job_dir(spark, "clicks_per_site_stream")
    start_clicks_per_site(stream_of(spark, base_dir, "click_feed"), folder).awaitTermination()
    return read_running_totals(spark, folder).select("seq", "site", "count")


def run_price_per_site_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_job_dir(spark, "price_per_site_stream")
    start_price_per_site(stream_of(spark, base_dir, "price_feed"), folder).awaitTermination()
    return read_running_totals(spark, folder).select("seq", "key", "total")


def run_word_counts_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_job_dir(spark, "word_counts_stream")
    start_word_counts(stream_of(spark, base_dir, "text_lines"), folder).awaitTermination()
    return read_running_totals(spark, folder).select("seq", "pos", "word", "count")


def _hourly_store(spark: SparkSession, job: str, counts: DataFrame, folder: str | None) -> DataFrame:
    folder = folder or new_job_dir(spark, job)
    start_window_store(counts, f"{folder}/store", f"{folder}/checkpoint").awaitTermination()
    return read_window_store(spark, f"{folder}/store", ["site"])


def run_clicks_per_hour_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    counts = clicks_per_hour_stream(stream_of(spark, base_dir, "click_feed"))
    return _hourly_store(spark, "clicks_per_hour_stream", counts, folder)


def run_articles_per_hour_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    counts = articles_per_hour_stream(stream_of(spark, base_dir, "article_feed"))
    return _hourly_store(spark, "articles_per_hour_stream", counts, folder)


def run_fetch_site_hours(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Count articles per site and hour, and fetch one site's range from the store while the count goes on.

    The store is fed without a lateness bound, so every article counts.
    """
    folder = folder or new_job_dir(spark, "fetch_site_hours")
    counts = articles_per_hour_stream(stream_of(spark, base_dir, "article_feed"), lateness=None)
    counting = start_window_store(counts, f"{folder}/store", f"{folder}/checkpoint", available_now=False)
    try:
        counting.processAllAvailable()
        store = read_window_store(spark, f"{folder}/store", ["site"])
        return published(articles.fetch_site_hours(store), "fetched_site_hours")
    finally:
        counting.stop()


def run_views_with_account_state_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_job_dir(spark, "views_with_account_state_stream")
    start_views_with_account_state(stream_of(spark, base_dir, "page_views"), stream_of(spark, base_dir, "account_changes"),
                                   folder).awaitTermination()
    return read_views_with_account_state(spark, folder)


def run_last_page_before_closure_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_job_dir(spark, "last_page_before_closure_stream")
    start_last_page_before_closure(stream_of(spark, base_dir, "account_changes"), stream_of(spark, base_dir, "page_views"),
                                   folder).awaitTermination()
    return read_last_page_before_closure(spark, folder)


def run_views_near_state_change_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    stream = views_near_state_change_stream(stream_of(spark, base_dir, "page_views"),
                                            stream_of(spark, base_dir, "account_changes"))
    out = _append_and_read(spark, "views_near_state_change_stream", stream, folder)
    return out.select("key", "page_seq", "state_seq", "pageTimestamp", "stateTimestamp", "page", "state")


def run_route_by_site_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Routes go to one folder each (``route=<name>``); the union of all routes is returned."""
    routed = articles.route_by_site(stream_of(spark, base_dir, "article_feed"))
    out = _append_and_read(spark, "route_by_site_stream", routed, folder, partition_by=("route",))
    return out.select("seq", "key", "value", F.col("route").cast("string"))


def run_valid_json_events_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    valid = clicks.valid_json_events(stream_of(spark, base_dir, "click_feed"))
    return _append_and_read(spark, "valid_json_events_stream", valid, folder).select("seq", "key", "value")


def run_ingest_article_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    table = articles.article_table(stream_of(spark, base_dir, "article_feed"))
    out = _append_and_read(spark, "ingest_article_stream", table, folder)
    return out.select("seq", "key", "site", "title", "url", "published")


def run_upsert_account_state(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_job_dir(spark, "upsert_account_state")
    start_account_state_upserts(stream_of(spark, base_dir, "account_changes"), folder).awaitTermination()
    return read_account_state(spark, folder)
