"""Every batch job equals the plain-Python model on the odd feeds.

The odd feeds hold nulls, repeated deliveries, repeated keys, malformed and
odd-but-valid JSON, late and early event times and non-ASCII text.
"""

import json

import pytest
from pyspark.sql import Row

from conftest import feed_rows
from eventloom.plans import (
    account_states, accounts, articles, clicks, erasure, funnels, health, readers, reports, tallies, text, trends, visits)
import model

# job name -> (job runner, model function, feeds the model reads)
CASES = {
    "copy_events": (text.run_copy_events, lambda rows: [(r["seq"], r["key"], r["value"]) for r in rows], ["text_lines"]),
    "line_lengths": (text.run_line_lengths, model.line_lengths, ["text_lines"]),
    "words_per_line": (text.run_words_per_line, model.words_per_line, ["text_lines"]),
    "lines_containing": (text.run_lines_containing, model.lines_containing, ["text_lines"]),
    "all_words": (text.run_all_words, model.all_words, ["text_lines"]),
    "word_counts": (text.run_word_counts, model.word_counts, ["text_lines"]),
    "word_totals": (text.run_word_totals, model.word_totals, ["text_lines"]),
    "word_counts_per_line_key": (text.run_word_counts_per_line_key, model.word_counts_per_line_key, ["text_lines"]),
    "greet": (tallies.run_greet, model.greet, ["name_feed"]),
    "key_counts": (tallies.run_key_counts, model.key_counts, ["color_feed"]),
    "value_counts": (tallies.run_value_counts, model.value_counts, ["color_feed"]),
    "price_per_site": (tallies.run_price_per_site, model.price_per_site, ["price_feed"]),
    "price_totals_per_site": (tallies.run_price_totals_per_site, model.price_totals_per_site, ["price_feed"]),
    "valid_json_events": (clicks.run_valid_json_events, model.valid_json_events, ["click_feed"]),
    "urls_visited": (clicks.run_urls_visited, model.urls_visited, ["click_feed"]),
    "article_events": (clicks.run_article_events, model.article_events, ["click_feed"]),
    "article_urls": (clicks.run_article_urls, model.article_urls, ["click_feed"]),
    "ad_prices": (clicks.run_ad_prices, model.ad_prices, ["click_feed"]),
    "ad_summaries": (clicks.run_ad_summaries, model.ad_summaries, ["click_feed"]),
    "split_by_object_type": (clicks.run_split_by_object_type, model.split_by_object_type, ["click_feed"]),
    "clicks_per_site": (clicks.run_clicks_per_site, model.clicks_per_site, ["click_feed"]),
    "ad_value_per_site": (clicks.run_ad_value_per_site, model.ad_value_per_site, ["click_feed"]),
    "clicks_per_site_totals": (clicks.run_clicks_per_site_totals, model.clicks_per_site_totals, ["click_feed"]),
    "clicks_per_user": (clicks.run_clicks_per_user, model.clicks_per_user, ["click_feed"]),
    "clicks_per_hour": (clicks.run_clicks_per_hour, model.clicks_per_hour, ["click_feed"]),
    "ad_value_per_site_per_hour": (clicks.run_ad_value_per_site_per_hour, model.ad_value_per_site_per_hour, ["click_feed"]),
    "click_event_times": (clicks.run_click_event_times, model.click_event_times, ["click_feed"]),
    "site_articles_and_titles": (articles.run_site_articles_and_titles, model.site_articles_and_titles, ["article_feed"]),
    "route_by_site": (articles.run_route_by_site, model.route_by_site, ["article_feed"]),
    "write_articles_routed": (articles.run_write_articles_routed, model.write_articles_routed, ["article_feed"]),
    "articles_per_site": (articles.run_articles_per_site, model.articles_per_site, ["article_feed"]),
    "articles_per_hour": (articles.run_articles_per_hour, model.articles_per_hour, ["article_feed"]),
    "views_with_account_state": (accounts.run_views_with_account_state, model.views_with_account_state, ["page_views", "account_changes"]),
    "views_per_account_state": (accounts.run_views_per_account_state, model.views_per_account_state, ["page_views", "account_changes"]),
    "last_page_before_closure": (accounts.run_last_page_before_closure, model.last_page_before_closure, ["account_changes", "page_views"]),
    "closures_by_last_page": (accounts.run_closures_by_last_page, model.closures_by_last_page, ["account_changes", "page_views"]),
    "views_near_state_change": (accounts.run_views_near_state_change, model.views_near_state_change, ["page_views", "account_changes"]),
    "view_lists_near_state_change": (accounts.run_view_lists_near_state_change, model.view_lists_near_state_change, ["page_views", "account_changes"]),
    "view_lists_near_state_change_final": (accounts.run_view_lists_near_state_change_final, model.view_lists_near_state_change_final, ["page_views", "account_changes"]),
    "state_change_view_counts": (accounts.run_state_change_view_counts, model.state_change_view_counts, ["page_views", "account_changes"]),
    "current_account_state": (accounts.run_current_account_state, model.current_account_state, ["account_changes"]),
    "pages_per_user": (accounts.run_pages_per_user, model.pages_per_user, ["page_views"]),
    "state_changes_per_hour": (accounts.run_state_changes_per_hour, model.state_changes_per_hour, ["account_changes"]),
    "site_articles_fan_out": (articles.run_site_articles_fan_out, model.site_articles_fan_out, ["article_feed"]),
    "accounts_per_state": (account_states.run_accounts_per_state, model.accounts_per_state, ["account_changes"]),
    "account_state_history": (account_states.run_account_state_history, model.account_state_history, ["account_changes"]),
    "visit_sessions": (visits.run_visit_sessions, model.visit_sessions, ["page_views"]),
    "provider_daily_report": (reports.run_provider_daily_report, model.provider_daily_report, ["click_feed"]),
    "reader_retention": (readers.run_reader_retention, model.reader_retention, ["click_feed"]),
    "provider_audience_overlap": (readers.run_provider_audience_overlap, model.provider_audience_overlap, ["click_feed"]),
    "trending_title_words": (trends.run_trending_title_words, model.trending_title_words, ["article_feed"]),
    "upgrade_funnel": (funnels.run_upgrade_funnel, model.upgrade_funnel, ["page_views", "account_changes"]),
    "erase_deleted_accounts": (erasure.run_erase_deleted_accounts, model.erase_deleted_accounts, ["page_views", "account_changes"]),
    "feed_health_report": (health.run_feed_health_report, model.feed_health_report,
                           ["click_feed", "article_feed", "page_views", "account_changes"]),
    "page_views_per_page_per_hour": (accounts.run_page_views_per_page_per_hour, model.page_views_per_page_per_hour, ["page_views"]),
}


def plain(v):
    """Spark values to plain Python values comparable with the model's."""
    if isinstance(v, Row):
        return tuple(plain(x) for x in v)
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def as_multiset(rows):
    return sorted((plain(tuple(r)) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_model(spark, odd_dir, name):
    run, expected_fn, feeds = CASES[name]
    got = as_multiset(run(spark, odd_dir).collect())
    want = sorted((plain(tuple(r)) for r in expected_fn(*[feed_rows(odd_dir, f) for f in feeds])), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_export_articles_json_matches_model(spark, odd_dir):
    got = sorted(((r.seq, r.key, json.loads(r.json)) for r in articles.run_export_articles_json(spark, odd_dir).collect()), key=repr)
    want = sorted(model.export_articles_json(feed_rows(odd_dir, "article_feed")), key=repr)
    assert got == want
