"""Jobs publish what they return, and times at the edges neither stop a job nor get lost."""

import glob
import os

import pytest

from eventloom.plans import accounts, articles, clicks, tallies
from eventloom.sources.feeds import read_feed
import model
from conftest import feed_rows


def rows(df):
    return sorted((tuple(list(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def published_folder(df):
    return os.path.dirname(df.inputFiles()[0].replace("file:", "").replace("%3D", "="))


@pytest.mark.parametrize("run, job, feed", [
    (tallies.run_greet, tallies.greet, "name_feed"),
    (articles.run_export_articles_json, articles.export_articles_json, "article_feed"),
    (clicks.run_ad_summaries, clicks.ad_summaries, "click_feed"),
])
def test_output_feed_holds_the_result(spark, odd_dir, run, job, feed):
    result = run(spark, odd_dir)
    assert result.inputFiles() and not any(f"{feed}.parquet" in f for f in result.inputFiles())
    assert rows(result) == rows(job(read_feed(spark, odd_dir, feed)))


def test_every_route_has_its_own_output(spark, odd_dir):
    result = articles.run_route_by_site(spark, odd_dir)
    folders = glob.glob(os.path.join(os.path.dirname(published_folder(result)), "route=*"))
    expected = model.route_by_site(feed_rows(odd_dir, "article_feed"))
    assert {os.path.basename(f).removeprefix("route=") for f in folders} == {r[3] for r in expected}
    assert rows(result) == sorted(expected, key=repr)


def test_clean_feed_is_ingested_after_the_failed_run(spark, odd_dir):
    result = clicks.run_ingest_click_events(spark, odd_dir)
    clean = clicks.well_formed_clicks(read_feed(spark, odd_dir, "click_feed"))
    assert 0 < result.count() == clean.count() < len(feed_rows(odd_dir, "click_feed"))


def test_timestamp_beyond_the_calendar_counts_as_none(spark):
    # The second record gives nanoseconds where milliseconds belong.
    feed = spark.createDataFrame([(1, "u", '{"timestamp": 1772400000000, "page": "/a"}', None), (2, "u", '{"timestamp": 1772400000000000000, "page": "/a"}', None)],
                                 "seq long, key string, value string, arrived timestamp")
    assert [r["views"] for r in accounts.page_views_per_page_per_hour(feed).collect()] == [1]
