"""Jobs over page views and account changes, both keyed by user id.

``page_views`` values are ``{"timestamp": <epoch ms>, "page": <path>}`` and
``account_changes`` values ``{"timestamp": <epoch ms>, "state": <state>}``.
The account feed is a changelog: per user the latest record is the current
state and a null value deletes it.  Keys are exact text; null keys never
match anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.json import (
    array_length, epoch_millis_instant, field_long, field_text, valid_json_rows, with_json_doc)
from eventloom.operators.aggregates import collect_in_order, running_list
from eventloom.operators.changelog import latest_by_key
from eventloom.operators.buckets import DEFAULT_ROWS_PER_BUCKET, plan_joint_buckets, plan_seq_buckets
from eventloom.operators.interval import interval_join
from eventloom.operators.lookup import lookup_as_of
from eventloom.operators.windows import tumbling_aggregate
from eventloom.sinks.writers import published, published_json
from eventloom.sources.feeds import read_feed

CLOSED = "closed"
NEAR_MS = 1000
LIST_FIELDS = ("state", "stateTimestamp", "pages")  # of a published view list


def _with_doc(feed: DataFrame) -> DataFrame:
    return with_json_doc(feed)


def page_views(views: DataFrame) -> DataFrame:
    """Views with a key and a valid JSON value: (seq, key, page)."""
    parsed = _with_doc(views).where(F.col("key").isNotNull() & F.col("doc").isNotNull())
    return parsed.select("seq", "key", field_text("doc", "page").alias("page"))


def changelog(feed: DataFrame, name: str, *others: str) -> DataFrame:
    """A keyed changelog: (seq, key, <name>, deleted) and ``others`` of the feed's columns.

    Records with a null key, or a non-null value that is not valid JSON, are
    skipped; a null value is a delete.
    """
    parsed = _with_doc(feed).where(
        F.col("key").isNotNull() & (F.col("value").isNull() | F.col("doc").isNotNull())
    )
    return parsed.select(
        "seq", "key", field_text("doc", name).alias(name), F.col("value").isNull().alias("deleted"), *others
    )


def timed(feed: DataFrame, name: str) -> DataFrame:
    """Records with a key, a valid JSON value and an integer timestamp."""
    parsed = _with_doc(feed).withColumn("ts", field_long("doc", "timestamp"))
    kept = parsed.where(F.col("key").isNotNull() & F.col("ts").isNotNull())
    return kept.select("seq", "key", "ts", field_text("doc", name).alias(name))


def views_with_state(views: DataFrame, changes: DataFrame,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each view with the user's account state as of its arrival: (seq, key, page, state)."""
    buckets = plan_joint_buckets([views, changes], rows_per_bucket=rows_per_bucket)
    table = changelog(changes, "state")
    return lookup_as_of(page_views(views), table, ["state"], F.col("deleted"), buckets=buckets)


def views_with_account_state(views: DataFrame, changes: DataFrame,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Views enriched as '<page>-<state>' under the user key; views without state dropped."""
    enriched = views_with_state(views, changes, rows_per_bucket)
    return enriched.select("seq", "key", F.concat_ws("-", "page", "state").alias("value"))


def views_per_account_state(views: DataFrame, changes: DataFrame,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number of views per account state held when the view arrived."""
    enriched = views_with_state(views, changes, rows_per_bucket)
    return enriched.groupBy("state").agg(F.count(F.lit(1)).alias("views"))


def last_page_before_closure(changes: DataFrame, views: DataFrame, trigger_state: str = CLOSED,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """On each account change to ``trigger_state``, the user's last viewed page."""
    buckets = plan_joint_buckets([views, changes], rows_per_bucket=rows_per_bucket)
    parsed = _with_doc(changes).where(F.col("key").isNotNull() & F.col("doc").isNotNull())
    triggers = parsed.where(field_text("doc", "state") == trigger_state).select("seq", "key")
    pages = changelog(views, "page")
    return lookup_as_of(triggers, pages, ["page"], F.col("deleted"), buckets=buckets)


def closures_by_last_page(changes: DataFrame, views: DataFrame,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """How many closures (and distinct users) followed each last viewed page."""
    last = last_page_before_closure(changes, views, rows_per_bucket=rows_per_bucket)
    return last.groupBy("page").agg(
        F.count(F.lit(1)).alias("closures"), F.countDistinct("key").alias("users")
    )


def views_near_state_change(views: DataFrame, changes: DataFrame, within_ms: int = NEAR_MS) -> DataFrame:
    """Every (view, change) pair of one user at most ``within_ms`` apart, ends included."""
    return near_pairs(timed(views, "page"), timed(changes, "state"), within_ms)


def near_pairs(views: DataFrame, changes: DataFrame, within_ms: int = NEAR_MS) -> DataFrame:
    """``views_near_state_change`` for records that ``timed`` has read."""
    v = views.select("key", F.col("seq").alias("page_seq"), F.col("ts").alias("pageTimestamp"), "page")
    c = changes.select("key", F.col("seq").alias("state_seq"), F.col("ts").alias("stateTimestamp"), "state")
    pairs = interval_join(v, c, "pageTimestamp", "stateTimestamp", within_ms)
    return pairs.select("key", "page_seq", "state_seq", "pageTimestamp", "stateTimestamp", "page", "state")


def listed_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs of ``views_near_state_change`` with the key of the list they belong to and the view it gains."""
    return pairs.select(
        F.greatest("page_seq", "state_seq").alias("hi"),
        F.least("page_seq", "state_seq").alias("lo"),
        F.concat_ws("-", "key", "state", F.col("stateTimestamp").cast("string")).alias("list_key"),
        "state", "stateTimestamp",
        F.struct(F.col("page").alias("id"), F.col("pageTimestamp").alias("timestamp")).alias("view"),
        "page_seq", "state_seq",
    )


def view_lists_near_state_change(views: DataFrame, changes: DataFrame, within_ms: int = NEAR_MS) -> DataFrame:
    """For every pair, the list key's growing list of views up to that pair."""
    listed = running_list(listed_pairs(views_near_state_change(views, changes, within_ms)), ["list_key"], ["hi", "lo"],
                          F.col("view"), "pages")
    return listed.select("hi", "lo", "list_key", "state", "stateTimestamp", "pages")


def view_lists_near_state_change_final(views: DataFrame, changes: DataFrame,
                                       within_ms: int = NEAR_MS) -> DataFrame:
    """Final list of views near each state change, in pair order."""
    listed = listed_pairs(views_near_state_change(views, changes, within_ms))
    entry = F.struct("hi", "lo", "view")
    lists = listed.groupBy("list_key", "state", "stateTimestamp").agg(
        F.sort_array(F.collect_list(entry)).alias("_entries")
    )
    return lists.select("list_key", "state", "stateTimestamp", F.col("_entries.view").alias("pages"))


def opening_pages_per_state(published_lists: DataFrame) -> DataFrame:
    """How many view lists of each state open with each page: (state, page, lists).

    ``published_lists`` holds ``key`` and ``value``, the JSON text that
    ``view_lists_near_state_change`` publishes after every new view.  Only the
    longest list of each key counts.
    """
    lists = valid_json_rows(published_lists).select(
        "key", array_length("doc", "pages").alias("n"), field_text("doc", "state").alias("state"),
        field_text("doc", "pages", 0, "id").alias("page"))
    last = lists.groupBy("key").agg(F.max_by(F.struct("state", "page"), "n").alias("last"))
    return last.groupBy("last.state", "last.page").agg(F.count(F.lit(1)).alias("lists"))


def state_change_view_counts(views: DataFrame, changes: DataFrame, within_ms: int = NEAR_MS) -> DataFrame:
    """Per state change: views within ``within_ms`` and the page of the earliest-arriving one."""
    pairs = views_near_state_change(views, changes, within_ms)
    return pairs.groupBy("state_seq", "key", "state", "stateTimestamp").agg(
        F.count(F.lit(1)).alias("views"), F.min_by("page", "page_seq").alias("first_page")
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per user the largest-seq change: (key, deleted, state, timestamp, seq).

    Records with a null key or a non-null value that is not valid JSON are
    skipped; a null value is a delete and is kept, so a merge can apply it.
    """
    parsed = _with_doc(changes).where(F.col("value").isNull() | F.col("doc").isNotNull())
    fields = parsed.select(
        "key", "seq", F.col("value").isNull().alias("deleted"),
        field_text("doc", "state").alias("state"), field_long("doc", "timestamp").alias("timestamp"),
    )
    return latest_by_key(fields, ["state", "timestamp"], F.col("deleted"), keep_deletes=True)


def current_account_state(changes: DataFrame) -> DataFrame:
    """Current state per user: the largest-seq record wins and a null value deletes."""
    return latest_changes(changes).where(~F.col("deleted")).select("key", "state", "timestamp", "seq")


def pages_per_user(views: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each user's pages in arrival order, repeats kept, with the list length."""
    buckets = plan_seq_buckets(views, rows_per_bucket=rows_per_bucket)
    lists = collect_in_order(page_views(views), ["key"], ["seq"], F.col("page"), "pages", buckets=buckets)
    return lists.select("key", "pages", F.size("pages").cast("long").alias("n"))


def _hourly_from_millis(feed: DataFrame, name: str) -> DataFrame:
    parsed = _with_doc(feed).withColumn("ts", field_long("doc", "timestamp")).where(F.col("ts").isNotNull())
    return parsed.select("key", field_text("doc", name).alias(name), epoch_millis_instant("ts").alias("t")).where("t is not null")


def state_changes_per_hour(changes: DataFrame) -> DataFrame:
    """Account changes per new state and UTC hour of their own timestamp (null keys count)."""
    return tumbling_aggregate(_hourly_from_millis(changes, "state"), ["state"], "t", "1 hour",
                              [F.count(F.lit(1)).alias("changes")])


def page_views_per_page_per_hour(views: DataFrame) -> DataFrame:
    """Views and distinct users per page and UTC hour of the view's timestamp."""
    return tumbling_aggregate(
        _hourly_from_millis(views, "page"), ["page"], "t", "1 hour",
        [F.count(F.lit(1)).alias("views"), F.countDistinct("key").alias("users")],
    )


def _feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, base_dir, "page_views"), read_feed(spark, base_dir, "account_changes")


def run_views_with_account_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(views_with_account_state(*_feeds(spark, base_dir)), "views_with_account_state")


def run_views_per_account_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return views_per_account_state(*_feeds(spark, base_dir))


def run_last_page_before_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    views, changes = _feeds(spark, base_dir)
    return published(last_page_before_closure(changes, views), "last_page_before_closure")


def run_closures_by_last_page(spark: SparkSession, base_dir: str) -> DataFrame:
    views, changes = _feeds(spark, base_dir)
    return closures_by_last_page(changes, views)


def run_views_near_state_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish each pair under its user as a JSON object of times, page and state."""
    return published_json(views_near_state_change(*_feeds(spark, base_dir)), "views_near_state_change",
                          ["pageTimestamp", "stateTimestamp", "page", "state"])


def run_view_lists_near_state_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish each update under its list key as a JSON object of state, time and pages."""
    return published_json(view_lists_near_state_change(*_feeds(spark, base_dir)), "view_lists_near_state_change",
                          LIST_FIELDS, key="list_key")


def run_view_lists_near_state_change_final(spark: SparkSession, base_dir: str) -> DataFrame:
    return view_lists_near_state_change_final(*_feeds(spark, base_dir))


def run_state_change_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_change_view_counts(*_feeds(spark, base_dir))


def run_current_account_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_account_state(read_feed(spark, base_dir, "account_changes"))


def run_pages_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages_per_user(read_feed(spark, base_dir, "page_views"))


def run_state_changes_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_changes_per_hour(read_feed(spark, base_dir, "account_changes"))


def run_page_views_per_page_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_views_per_page_per_hour(read_feed(spark, base_dir, "page_views"))
