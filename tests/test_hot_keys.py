"""Bucketed plans for hot keys give exactly the single-window results.

Forcing tiny buckets (a few rows each) makes every key span many buckets, so
the carried offsets, carried table state and concatenated lists are all used.
"""

import pytest

from conftest import feed_rows
from eventloom.plans import account_states, accounts, articles, clicks, tallies, text, visits
from eventloom.sources.feeds import read_feed
import model


def rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(list(v) if isinstance(v, list) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("rows_per_bucket", [3, 97])
def test_running_totals_with_buckets(spark, odd_dir, rows_per_bucket):
    clicks_df = read_feed(spark, odd_dir, "click_feed")
    assert rows(clicks.clicks_per_site(clicks_df, rows_per_bucket)) == sorted(
        model.clicks_per_site(feed_rows(odd_dir, "click_feed")), key=repr)
    assert rows(clicks.ad_value_per_site(clicks_df, rows_per_bucket)) == sorted(
        model.ad_value_per_site(feed_rows(odd_dir, "click_feed")), key=repr)
    prices = read_feed(spark, odd_dir, "price_feed")
    assert rows(tallies.price_per_site(prices, rows_per_bucket)) == sorted(
        model.price_per_site(feed_rows(odd_dir, "price_feed")), key=repr)
    lines = read_feed(spark, odd_dir, "text_lines")
    assert rows(text.word_counts(lines, rows_per_bucket)) == sorted(
        model.word_counts(feed_rows(odd_dir, "text_lines")), key=repr)


@pytest.mark.parametrize("rows_per_bucket", [3, 97])
def test_lookups_and_lists_with_buckets(spark, odd_dir, rows_per_bucket):
    views, changes = read_feed(spark, odd_dir, "page_views"), read_feed(spark, odd_dir, "account_changes")
    v_rows, c_rows = feed_rows(odd_dir, "page_views"), feed_rows(odd_dir, "account_changes")
    assert rows(accounts.views_with_account_state(views, changes, rows_per_bucket)) == sorted(
        model.views_with_account_state(v_rows, c_rows), key=repr)
    assert rows(accounts.last_page_before_closure(changes, views, rows_per_bucket=rows_per_bucket)) == sorted(
        model.last_page_before_closure(c_rows, v_rows), key=repr)
    got = rows(accounts.pages_per_user(views, rows_per_bucket))
    assert got == sorted(model.pages_per_user(v_rows), key=repr)
    arts = read_feed(spark, odd_dir, "article_feed")
    assert rows(articles.articles_per_site(arts, rows_per_bucket)) == sorted(
        model.articles_per_site(feed_rows(odd_dir, "article_feed")), key=repr)


@pytest.mark.parametrize("rows_per_bucket", [3, 97])
def test_periods_and_visits_across_bucket_borders(spark, odd_dir, rows_per_bucket):
    views, changes = read_feed(spark, odd_dir, "page_views"), read_feed(spark, odd_dir, "account_changes")
    v_rows, c_rows = feed_rows(odd_dir, "page_views"), feed_rows(odd_dir, "account_changes")
    assert rows(account_states.account_state_history(changes, rows_per_bucket)) == sorted(model.account_state_history(c_rows), key=repr)
    assert rows(account_states.accounts_per_state(changes, rows_per_bucket)) == sorted(model.accounts_per_state(c_rows), key=repr)
    assert rows(visits.visit_sessions(views, rows_per_bucket=rows_per_bucket)) == sorted(model.visit_sessions(v_rows), key=repr)
