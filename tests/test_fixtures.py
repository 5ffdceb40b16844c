"""Golden cases on small feeds built here, plus edge cases.

Apart from the text lines, the names, titles, URLs and ids below are invented for the tests.
"""

import json
from datetime import datetime, timedelta

import pytest

from eventloom.plans import accounts, articles, clicks, tallies, text

BASE = datetime(2026, 3, 2)


def feed(spark, records, start=1, value_type="string"):
    """A feed of (key, value) records with seq start, start+1, ..."""
    rows = [(start + i, k, v, BASE + timedelta(seconds=start + i)) for i, (k, v) in enumerate(records)]
    return spark.createDataFrame(rows, f"seq long, key string, value {value_type}, arrived timestamp")


def col(df, name, order="seq"):
    return [r[name] for r in df.orderBy(order).collect()]


LINES = [
    "Welcome to JavaZone 2018!",
    "September 11-13, 2018 Oslo",
    "Europe's biggest community-driven developer conference",
    "Located at the Oslo Spektrum conference centre",
]


def test_text_lines(spark):
    lines = feed(spark, [(None, v) for v in LINES])
    assert col(text.line_lengths(lines), "length") == [25, 26, 54, 46]
    assert col(text.words_per_line(lines), "words") == [4, 4, 5, 7]
    assert col(text.lines_containing(lines), "seq") == [3, 4]
    words = [r.word for r in text.all_words(lines).orderBy("seq", "pos").collect()]
    assert len(words) == 20 and "2018!" in words and "11-13," in words
    assert col(text.copy_events(lines), "value") == LINES


def test_word_counts_hamlet(spark):
    lines = feed(spark, [(None, "To be or not to be"), (None, "that is the question")])
    got = [(r.word, r["count"]) for r in text.word_counts(lines).orderBy("seq", "pos").collect()]
    assert got == [("to", 1), ("be", 1), ("or", 1), ("not", 1), ("to", 2), ("be", 2),
                   ("that", 1), ("is", 1), ("the", 1), ("question", 1)]


def test_text_edges(spark):
    lines = feed(spark, [(None, ""), (None, "  a \t b  "), (None, "\U0001F600"), (None, None),
                         ("", "\u00e9"), ("", "e\u0301")])
    assert col(text.words_per_line(lines), "words") == [0, 2, 1, None, 1, 1]
    # An emoji is one code point; a combining accent is a code point of its own.
    assert col(text.line_lengths(lines), "length") == [0, 9, 1, None, 1, 2]
    words = [r.word for r in text.all_words(lines).orderBy("seq", "pos").collect()]
    assert words == ["a", "b", "\U0001F600", "\u00e9", "e\u0301"]


def test_greet(spark):
    names = feed(spark, [("", "JavaZone"), (None, None), ("n1", " Åse "), ("n2", "")])
    assert col(tallies.greet(names), "value") == ["Hello, JavaZone!", None, "Hello,  Åse !", "Hello, !"]
    assert col(tallies.greet(names), "key") == ["", None, "n1", "n2"]


COLORS = ["red", "blue", "pink", "red", "green", "pink", "yellow"]


def test_colour_counts(spark):
    as_keys = feed(spark, [(c, "") for c in COLORS] + [(None, "x")])
    assert col(tallies.key_counts(as_keys), "count") == [1, 1, 1, 2, 1, 2, 1]
    as_values = feed(spark, [(None, c) for c in COLORS] + [("k", None)])
    assert col(tallies.value_counts(as_values), "count") == [1, 1, 1, 2, 1, 2, 1]


def test_price_sum_widens(spark):
    prices = feed(spark, [("p", 2147483647), ("p", 1), ("q", -5), ("p", None), (None, 3)], value_type="int")
    assert col(tallies.price_per_site(prices), "total") == [2147483647, 2147483648, -5]
    totals = {r.key: (r.total, r.n) for r in tallies.price_totals_per_site(prices).collect()}
    assert totals == {"p": (2147483648, 2), "q": (-5, 1)}


ARTICLES = [
    ("1", "cnn", "2018-01-30T11:34:00Z"), ("2", "foxnews", "2018-01-30T15:00:00Z"),
    ("3", "bbc", "2018-01-30T17:00:00Z"), ("4", "cnn", "2018-01-30T17:15:00Z"),
    ("5", "bbc", "2018-01-30T21:00:00Z"), ("6", "cnn", "2018-01-30T21:13:00Z"),
    ("7", "foxnews", "2018-01-30T22:30:00Z"), ("8", "bbc", "2018-01-30T23:00:00Z"),
]


def article_feed(spark, extra=()):
    recs = [(k, json.dumps({"site": s, "published": p, "title": f"Title {k}", "url": f"http://x/{k}"}))
            for k, s, p in ARTICLES]
    return feed(spark, recs + list(extra))


def test_articles(spark):
    # The last record is made-up malformed JSON: it must be skipped.
    arts = article_feed(spark, [("9", '{"site": "bbc", "title": ')])
    assert col(articles.articles_per_site(arts), "count") == [1, 1, 1, 2, 2, 3, 2, 3]
    assert col(articles.articles_with_titles(articles.site_articles_fan_out(arts, "bbc"), "bbc"), "key") == ["3", "5", "8"]
    routed = articles.route_by_site(arts, ["bbc", "cnn"], "other")
    assert col(routed, "route") == ["cnn", "other", "bbc", "cnn", "bbc", "cnn", "other", "bbc"]
    hours = {(r.site, r.window_start.hour) for r in articles.articles_per_hour(arts).collect()}
    assert hours == {("bbc", 17), ("bbc", 21), ("bbc", 23), ("cnn", 11), ("cnn", 17), ("cnn", 21),
                     ("foxnews", 15), ("foxnews", 22)}
    fetched = articles.fetch_site_hours(articles.articles_per_hour(arts), "bbc",
                                        "2018-01-30T17:00:00Z", "2018-01-30T21:00:00Z")
    assert sorted(r.window_start.hour for r in fetched.collect()) == [17, 21]


def test_export_articles_json_writes_nulls(spark):
    arts = feed(spark, [("a", '{"site": "bbc", "title": 5, "x": 1}'), ("b", "42"), ("c", "null")])
    rows = articles.export_articles_json(arts).collect()
    assert [(r.key, json.loads(r.json)) for r in rows] == [
        ("a", {"site": "bbc", "published": None, "title": None, "url": None})]


CLICKS = [
    ("ClassifiedAd", 1500, "finn", "2017-11-26T09:00:00+00:00"),
    ("Article", None, "aftenposten", "2017-11-26T09:10:00+00:00"),
    ("ClassifiedAd", 23000, "blocket", "2017-11-26T09:15:00+00:00"),
    ("ClassifiedAd", 1, "leboncoin", "2017-11-26T09:20:00+00:00"),
    ("Article", None, "aftonbladet", "2017-11-26T09:26:00+00:00"),
    ("ClassifiedAd", 198, "finn", "2017-11-26T09:26:00+00:00"),
    ("ClassifiedAd", 500, "finn", "2017-11-26T10:19:00+00:00"),
]


def click_feed(spark, extra=()):
    recs = []
    for i, (t, price, site, published) in enumerate(CLICKS):
        obj = {"@type": t, "name": f"Thing {i} på salg", "url": f"http://{site}/{i}"}
        if price is not None:
            obj["price"] = price
        event = {"@id": f"id{i}", "@type": "View", "actor": {"@id": f"urn:user:{i % 2}"}, "object": obj,
                 "provider": {"@id": f"urn:client:{site}"}, "published": published}
        recs.append((f"id{i}", json.dumps(event)))
    return feed(spark, recs + list(extra))


def test_clicks(spark):
    # The first extra record is made-up malformed text; the rest are odd but valid JSON.
    cf = click_feed(spark, [(None, "invalid json"), ("x", "42"), ("y", "null")])
    assert col(clicks.clicks_per_site(cf), "count") == [1, 1, 1, 1, 1, 2, 3, 1, 2]
    assert col(clicks.ad_value_per_site(cf), "total") == [1500, 23000, 1, 1698, 2198]
    assert col(clicks.article_urls(cf), "url") == ["http://aftenposten/1", "http://aftonbladet/4"]
    assert col(clicks.ad_prices(cf), "price") == [1500, 23000, 1, 198, 500]
    assert col(clicks.split_by_object_type(cf), "branch") == ["classified-ads", "articles", "classified-ads",
                                                               "classified-ads", "articles", "classified-ads",
                                                               "classified-ads"]
    assert len(clicks.valid_json_events(cf).collect()) == 9
    hours = {(r.site.split(":")[-1], r.window_start.hour): r["count"] for r in clicks.clicks_per_hour(cf).collect()}
    assert hours[("finn", 9)] == 2 and hours[("finn", 10)] == 1
    assert hours[("aftenposten", 9)] == 1 and hours[("aftonbladet", 9)] == 1


def test_odd_prices_and_duplicate_fields(spark):
    prices = ['12.9', '"12"', '12.0', '1e3', '3000000000', 'null', '7, "price": 8', '-4']
    recs = [(f"k{i}", '{"object": {"@type": "ClassifiedAd", "price": ' + p + '}}') for i, p in enumerate(prices)]
    got = col(clicks.ad_prices(feed(spark, recs)), "price")
    assert got == [0, 0, 0, 0, 0, 0, 8, -4]


def test_ingest_fails_on_malformed_record(spark):
    # Made-up malformed record at seq 3.
    cf = feed(spark, [("a", '{"@id": "a", "object": {"price": 5}}'), ("b", "  "), ("c", "{'a': 1}")])
    with pytest.raises(Exception, match="malformed JSON record at seq 3"):
        clicks.ingest_click_events(cf).collect()
    with pytest.raises(Exception, match="malformed JSON record at seq"):
        clicks.ingest_click_events(cf).count()
    ok = clicks.ingest_click_events(feed(spark, [("a", '{"@id": "a", "object": {"price": 5}}'), ("b", "  ")]))
    rows = ok.orderBy("seq").collect()
    assert rows[0].event_id == "a" and rows[0].price == 5 and rows[1].event_id is None


USERS = ["Alice", "Bob", "Mallory"]
STATES = [("Alice", "free"), ("Alice", "paying"), ("Alice", "closed"), ("Bob", "free"), ("Bob", "paying"),
          ("Bob", "free"), ("Mallory", "free"), ("Mallory", "banned")]
VIEWS = [("Alice", "pageA"), ("Bob", "pageA"), ("Mallory", "pageA"), ("Alice", "pageB"), ("Bob", "pageB"),
         ("Mallory", "pageC")]


def state_json(s, ts=0):
    return json.dumps({"timestamp": ts, "state": s})


def view_json(p, ts=0):
    return json.dumps({"timestamp": ts, "page": p})


def test_lookup_sees_state_at_arrival(spark):
    changes = feed(spark, [(u, state_json(s)) for u, s in STATES])
    views = feed(spark, [(u, view_json(p)) for u, p in VIEWS], start=len(STATES) + 1)
    got = [(r.key, r.value) for r in accounts.views_with_account_state(views, changes).orderBy("seq").collect()]
    assert got == [("Alice", "pageA-closed"), ("Bob", "pageA-free"), ("Mallory", "pageA-banned"),
                   ("Alice", "pageB-closed"), ("Bob", "pageB-free"), ("Mallory", "pageC-banned")]
    # Page views first: only Alice's closure has a page before it.
    views = feed(spark, [(u, view_json(p)) for u, p in VIEWS])
    changes = feed(spark, [(u, state_json(s)) for u, s in STATES], start=len(VIEWS) + 1)
    got = [(r.key, r.page) for r in accounts.last_page_before_closure(changes, views).collect()]
    assert got == [("Alice", "pageB")]


def test_lookup_interleaved_and_deletes(spark):
    rows = [("c", "u", state_json("free")), ("v", "u", view_json("A")), ("c", "u", state_json("paying")),
            ("v", "u", view_json("B")), ("c", "u", None), ("v", "u", view_json("C")), ("v", "w", view_json("D"))]
    seqed = [(i + 1, t, k, v) for i, (t, k, v) in enumerate(rows)]
    ch = spark.createDataFrame([(s, k, v, BASE) for s, t, k, v in seqed if t == "c"],
                               "seq long, key string, value string, arrived timestamp")
    vw = spark.createDataFrame([(s, k, v, BASE) for s, t, k, v in seqed if t == "v"],
                               "seq long, key string, value string, arrived timestamp")
    for rpb in (1, 2, 1000):
        got = [r.value for r in accounts.views_with_account_state(vw, ch, rows_per_bucket=rpb).orderBy("seq").collect()]
        assert got == ["A-free", "B-paying"]


TIMED_VIEWS = [("Alice", "pageA", 1000000), ("Alice", "pageB", 1002000), ("Bob", "pageA", 1001000),
               ("Bob", "pageB", 1004000), ("Mallory", "pageA", 1002000), ("Mallory", "pageC", 1005000)]
TIMED_STATES = [("Alice", "free", 1000000), ("Alice", "paying", 1001000), ("Alice", "closed", 1003000),
                ("Bob", "free", 1001000), ("Bob", "paying", 1002000), ("Bob", "free", 1003000),
                ("Mallory", "free", 1002000), ("Mallory", "banned", 1003000)]


def timed_feeds(spark):
    views = feed(spark, [(u, view_json(p, t)) for u, p, t in TIMED_VIEWS])
    changes = feed(spark, [(u, state_json(s, t)) for u, s, t in TIMED_STATES], start=len(TIMED_VIEWS) + 1)
    return views, changes


def test_pairs_within_one_second(spark):
    views, changes = timed_feeds(spark)
    pairs = accounts.views_near_state_change(views, changes).orderBy("state_seq", "page_seq").collect()
    assert [(p.key, p.state, p.page) for p in pairs] == [
        ("Alice", "free", "pageA"), ("Alice", "paying", "pageA"), ("Alice", "paying", "pageB"),
        ("Alice", "closed", "pageB"), ("Bob", "free", "pageA"), ("Bob", "paying", "pageA"),
        ("Bob", "free", "pageB"), ("Mallory", "free", "pageA"), ("Mallory", "banned", "pageA")]


def test_growing_lists(spark):
    views, changes = timed_feeds(spark)
    updates = accounts.view_lists_near_state_change(views, changes).orderBy("hi", "lo").collect()
    assert len(updates) == 9
    alice = [[v.id for v in u.pages] for u in updates if u.list_key == "Alice-paying-1001000"]
    assert alice == [["pageA"], ["pageA", "pageB"]]
    final = accounts.view_lists_near_state_change_final(views, changes).collect()
    assert len(final) == 8


def test_interval_edges(spark):
    # Views 1000 ms and 1001 ms on either side of one change: only the 1000 ms ones pair.
    views = feed(spark, [("u", view_json(p, t)) for p, t in [("a", 9000), ("b", 8999), ("c", 11000),
                                                              ("d", 11001), ("a", 9000)]])
    changes = feed(spark, [("u", state_json("free", 10000)), (None, state_json("free", 10000))], start=10)
    pairs = accounts.views_near_state_change(views, changes).collect()
    assert sorted(p.page for p in pairs) == ["a", "a", "c"]


def test_window_edge(spark):
    recs = [(str(i), json.dumps({"site": "s", "published": p}))
            for i, p in enumerate(["2026-03-02T09:59:59.999Z", "2026-03-02T10:00:00.000Z",
                                   "2026-03-02 10:00:00Z", "2026-03-02", "2026-03-02T11:30:00+01:00"])]
    hours = sorted((r.window_start.hour, r["count"]) for r in articles.articles_per_hour(feed(spark, recs)).collect())
    assert hours == [(9, 1), (10, 2)]
