"""Streaming jobs equal their batch counterparts across micro-batches and restarts.

Each feed is cut into seq-ordered files.  A stream reads one file per
micro-batch; it is stopped after the first files, more files arrive, and it
resumes from its checkpoint.  The final output must equal the batch job's,
with nothing lost or repeated.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventloom.plans import accounts, articles, clicks, streams
from eventloom.sources.feeds import read_feed, read_feed_stream
from eventloom.streaming.runner import run_append
from eventloom.streaming.windows import read_window_store, start_window_store

PARTS = 4


def split_feed(src_dir, name, parts=PARTS, bounds=None):
    """Write feed ``name`` as ``parts`` files of ascending seq ranges; return (folder, bounds)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by("seq")
    seqs = table.column("seq").to_pylist()
    if bounds is None:
        step = len(seqs) // parts + 1
        bounds = [seqs[min(i * step, len(seqs) - 1)] for i in range(1, parts)]
    folder = tempfile.mkdtemp(prefix=f"feed-{name}-", dir="/tmp")
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        rows = [j for j, s in enumerate(seqs) if (lo is None or s >= lo) and (hi is None or s < hi)]
        pq.write_table(table.take(rows), os.path.join(folder, f"part-{i:05d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:05d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder, bounds


def staged(folder):
    """Move all but the first two files aside; return a function that brings them back."""
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    hold = tempfile.mkdtemp(prefix="held-", dir="/tmp")
    for f in files[2:]:
        os.rename(os.path.join(folder, f), os.path.join(hold, f))

    def release():
        for f in files[2:]:
            os.rename(os.path.join(hold, f), os.path.join(folder, f))
            os.utime(os.path.join(folder, f), (2_000_000 + files.index(f),) * 2)
    return release


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def run_in_two_parts(spark, folders, build, schema_dirs=None):
    """Run ``build(*streams)`` over ``folders`` in two sessions of availableNow."""
    releases = [staged(f) for f in folders]
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    for phase in range(2):
        srcs = [read_feed_stream(spark, f, max_files_per_trigger=1) for f in folders]
        run_append(build(*srcs), f"{out}/data", f"{out}/checkpoint")
        if phase == 0:
            for release in releases:
                release()
    return spark.read.parquet(f"{out}/data")


@pytest.mark.parametrize("feed,stream_fn,batch_fn,cols", [
    ("article_feed", articles.route_by_site, articles.route_by_site, ["seq", "key", "value", "route"]),
    ("click_feed", clicks.valid_json_events, clicks.valid_json_events, ["seq", "key", "value"]),
    ("article_feed", articles.article_table, articles.article_table,
     ["seq", "key", "site", "title", "url", "published"]),
])
def test_single_feed_stream_equals_batch(spark, odd_dir, feed, stream_fn, batch_fn, cols):
    folder, _ = split_feed(odd_dir, feed)
    got = run_in_two_parts(spark, [folder], stream_fn).select(*cols)
    want = batch_fn(read_feed(spark, odd_dir, feed)).select(*cols)
    assert rows_of(got) == rows_of(want)


def resumed(spark, folders, start, max_files=1):
    """Run ``start(*streams, folder)`` until it ends, bring the remaining files, and run it again; return its folder."""
    releases = [staged(f) for f in folders]
    job = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    for phase in range(2):
        start(*[read_feed_stream(spark, f, max_files_per_trigger=max_files) for f in folders], job).awaitTermination()
        if phase == 0:
            for release in releases:
                release()
    return job


def test_hours_are_fetched_while_the_count_goes_on(spark, odd_dir):
    folder, _ = split_feed(odd_dir, "article_feed")
    release = staged(folder)
    job = tempfile.mkdtemp(prefix="job-", dir="/tmp")
    seen = []
    for phase in range(2):
        counts = streams.articles_per_hour_stream(read_feed_stream(spark, folder), lateness=None)
        counting = start_window_store(counts, f"{job}/store", f"{job}/checkpoint", available_now=False)
        counting.processAllAvailable()
        assert counting.isActive
        seen.append(rows_of(read_window_store(spark, f"{job}/store", ["site"])))
        counting.stop()
        if phase == 0:
            release()
    assert 0 < sum(r[2] for r in seen[0]) < sum(r[2] for r in seen[1])
    assert seen[1] == rows_of(articles.articles_per_hour(read_feed(spark, odd_dir, "article_feed"))
                              .select("site", "window_start", "count"))


def test_interval_stream_pairs_are_bounded_by_batch(spark, odd_dir):
    views, bounds = split_feed(odd_dir, "page_views")
    changes, _ = split_feed(odd_dir, "account_changes", bounds=bounds)
    got = rows_of(run_in_two_parts(spark, [views, changes], streams.views_near_state_change_stream)
                  .select("key", "page_seq", "state_seq", "pageTimestamp", "stateTimestamp", "page", "state"))
    want = rows_of(accounts.views_near_state_change(read_feed(spark, odd_dir, "page_views"),
                                                    read_feed(spark, odd_dir, "account_changes")))
    assert set(got) <= set(want)
    # Every pair of two on-time records appears; pairs with a late record may not.
    assert len(got) >= len(want) - late_pairs(odd_dir)


def late_pairs(odd_dir):
    """Batch pairs in which a record is more than a day behind its feed's latest time."""
    from conftest import feed_rows
    import model

    def late_seqs(rows):
        timed = sorted(model._timed(rows, "x"))
        late, top = set(), None
        for seq, _, ts, _ in timed:
            if top is not None and ts < top - 86_400_000:
                late.add(seq)
            top = ts if top is None else max(top, ts)
        return late

    views, changes = feed_rows(odd_dir, "page_views"), feed_rows(odd_dir, "account_changes")
    late = late_seqs(views) | late_seqs(changes)
    return sum(1 for p in model.views_near_state_change(views, changes) if p[1] in late or p[2] in late)


def test_upserts_equal_current_state(spark, odd_dir):
    folder, _ = split_feed(odd_dir, "account_changes")
    got = streams.read_account_state(spark, resumed(spark, [folder], streams.start_account_state_upserts))
    want = accounts.current_account_state(read_feed(spark, odd_dir, "account_changes"))
    assert rows_of(got) == rows_of(want)


def test_hourly_store_counts_within_bounds(spark, odd_dir):
    folder, _ = split_feed(odd_dir, "click_feed")
    release = staged(folder)
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    for phase in range(2):
        counts = streams.clicks_per_hour_stream(read_feed_stream(spark, folder, max_files_per_trigger=1))
        start_window_store(counts, f"{store}/s", f"{store}/checkpoint").awaitTermination()
        if phase == 0:
            release()
    got = {(r.site, r.window_start): r["count"] for r in read_window_store(spark, f"{store}/s", ["site"]).collect()}
    everything = {(r.site, r.window_start): r["count"]
                  for r in clicks.clicks_per_hour(read_feed(spark, odd_dir, "click_feed")).collect()}
    assert set(got) <= set(everything)
    assert all(0 < n <= everything[k] for k, n in got.items())
    # Without a lateness bound the store holds exactly the batch counts.
    store2 = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    counts = streams.clicks_per_hour_stream(read_feed_stream(spark, folder), lateness=None)
    start_window_store(counts, f"{store2}/s", f"{store2}/checkpoint").awaitTermination()
    exact = {(r.site, r.window_start): r["count"] for r in read_window_store(spark, f"{store2}/s", ["site"]).collect()}
    assert exact == everything
