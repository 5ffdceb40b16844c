"""Physical plans stay inside the JVM, prune columns and never pair all rows."""

import contextlib
import io

import pytest
from eventloom.plans import accounts, articles, clicks, tallies, text

BATCH_RUNNERS = [
    text.run_word_counts, text.run_all_words, tallies.run_key_counts, tallies.run_price_per_site,
    clicks.run_clicks_per_site, clicks.run_clicks_per_hour, clicks.run_clicks_per_user,
    articles.run_route_by_site, articles.run_export_articles_json,
    accounts.run_views_with_account_state, accounts.run_last_page_before_closure,
    accounts.run_views_near_state_change, accounts.run_view_lists_near_state_change,
    accounts.run_pages_per_user, accounts.run_current_account_state,
]


@pytest.fixture(autouse=True)
def unpublished(monkeypatch):
    """Show the plan of the job itself, not of reading its output feed."""
    for module in (accounts, articles, clicks, tallies, text):
        for writer in ("published", "published_json"):
            monkeypatch.setattr(module, writer, lambda df, *args, **kwargs: df, raising=False)


def physical(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("run", BATCH_RUNNERS, ids=lambda r: r.__name__)
def test_no_python_and_no_all_pairs(spark, odd_dir, run):
    plan = physical(run(spark, odd_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, odd_dir):
    plan = physical(text.run_line_lengths(spark, odd_dir))
    assert "ReadSchema: struct<seq:bigint,key:string,value:string>" in plan
    plan = physical(clicks.run_clicks_per_user(spark, odd_dir))
    assert "arrived" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_interval_join_is_keyed_on_user_and_time_bucket(spark, odd_dir):
    plan = physical(accounts.run_views_near_state_change(spark, odd_dir))
    assert "_tb" in plan and ("SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan)


def test_payloads_are_parsed_where_they_are_read(spark, odd_dir):
    for run in (clicks.run_urls_visited, clicks.run_ad_summaries, articles.run_route_by_site):
        assert "Exchange" not in physical(run(spark, odd_dir))
