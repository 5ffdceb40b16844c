"""Plain-Python model of the job rules, used to check the Spark jobs.

Every function takes feed rows as dicts (seq, key, value, arrived) and returns
result rows as tuples in the job's column order.  The model walks records one
at a time in arrival order, exactly as the rules are stated, with no Spark.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

INT32 = (-(2**31), 2**31 - 1)
SEPARATORS = re.compile(r"[ \t\n\r\f\x0b]+")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
MISSING = object()


class Num(str):
    """A JSON number kept as its source text."""

    def __new__(cls, text, is_int):
        obj = str.__new__(cls, text)
        obj.is_int = is_int
        return obj


def _no_constants(name):
    raise ValueError(name)


def parse(text):
    """The parsed JSON value, or MISSING when the text is not one valid JSON value."""
    if text is None:
        return MISSING
    try:
        return json.loads(
            text,
            object_pairs_hook=dict,
            parse_int=lambda s: Num(s, True),
            parse_float=lambda s: Num(s, False),
            parse_constant=_no_constants,
        )
    except ValueError:
        return MISSING


def get(doc, *names):
    for n in names:
        if not isinstance(doc, dict) or n not in doc:
            return MISSING
        doc = doc[n]
    return doc


def text_of(v):
    if v is MISSING or v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (str, Num)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def int_of(v, default=0):
    if isinstance(v, Num) and v.is_int and INT32[0] <= int(v) <= INT32[1]:
        return int(v)
    return default


def long_of(v):
    if isinstance(v, Num) and v.is_int and -(2**63) <= int(v) < 2**63:
        return int(v)
    return None


def string_of(v):
    return str(v) if isinstance(v, str) and not isinstance(v, Num) else None


def instant(text):
    m = ISO.match(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if frac:
        t += timedelta(microseconds=int((frac[1:] + "000000")[:6]))
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        t -= sign * timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t


def hour_of(t):
    return t.replace(minute=0, second=0, microsecond=0)


def words(text):
    return [w for w in SEPARATORS.split(text or "") if w]


def by_seq(rows):
    return sorted(rows, key=lambda r: r["seq"])


def valid(rows):
    out = []
    for r in by_seq(rows):
        doc = parse(r["value"])
        if doc is not MISSING:
            out.append((r, doc))
    return out


def running(items):
    """items: (seq-ish, group, amount) in order -> running totals."""
    totals = defaultdict(int)
    out = []
    for order, group, amount in items:
        totals[group] += amount
        out.append((*order, group, totals[group]))
    return out


# ---- text lines ---------------------------------------------------------------

def all_words(lines):
    return [(r["seq"], i, r["key"], w) for r in by_seq(lines) for i, w in enumerate(words(r["value"]))]


def word_counts(lines):
    return running([((s, p), w.lower(), 1) for s, p, _, w in all_words(lines)])


def word_totals(lines):
    return list(Counter(w.lower() for *_, w in all_words(lines)).items())


def word_counts_per_line_key(lines):
    c = Counter((k, w.lower()) for _, _, k, w in all_words(lines) if k is not None)
    return [(k, w, n) for (k, w), n in c.items()]


def line_lengths(lines):
    return [(r["seq"], r["key"], None if r["value"] is None else len(r["value"])) for r in lines]


def words_per_line(lines):
    return [(r["seq"], r["key"], None if r["value"] is None else len(words(r["value"]))) for r in lines]


def lines_containing(lines, term="conference"):
    return [(r["seq"], r["key"], r["value"]) for r in lines if r["value"] is not None and term in r["value"]]


# ---- colours, prices, names ---------------------------------------------------------

def key_counts(colors):
    return running([((r["seq"],), r["key"], 1) for r in by_seq(colors) if r["key"] is not None])


def value_counts(colors):
    return running([((r["seq"],), r["value"], 1) for r in by_seq(colors) if r["value"] is not None])


def price_per_site(prices):
    kept = [r for r in by_seq(prices) if r["key"] is not None and r["value"] is not None]
    return running([((r["seq"],), r["key"], int(r["value"])) for r in kept])


def price_totals_per_site(prices):
    tot, n = defaultdict(int), Counter()
    for r in prices:
        if r["key"] is not None and r["value"] is not None:
            tot[r["key"]] += int(r["value"])
            n[r["key"]] += 1
    return [(k, tot[k], n[k]) for k in tot]


def greet(names):
    return [(r["seq"], r["key"], None if r["value"] is None else f"Hello, {r['value']}!") for r in names]


# ---- clicks -------------------------------------------------------------------------

def _otype(doc):
    return text_of(get(doc, "object", "@type"))


def _provider(doc):
    return text_of(get(doc, "provider", "@id"))


def valid_json_events(clicks):
    return [(r["seq"], r["key"], r["value"]) for r, _ in valid(clicks)]


def urls_visited(clicks):
    return [(r["seq"], r["key"], text_of(get(d, "object", "url"))) for r, d in valid(clicks)]


def article_events(clicks):
    return [(r["seq"], r["key"], r["value"]) for r, d in valid(clicks) if _otype(d) == "Article"]


def article_urls(clicks):
    return [(r["seq"], r["key"], text_of(get(d, "object", "url"))) for r, d in valid(clicks) if _otype(d) == "Article"]


def ad_prices(clicks):
    return [(r["seq"], r["key"], int_of(get(d, "object", "price"))) for r, d in valid(clicks) if _otype(d) == "ClassifiedAd"]


def ad_summaries(clicks):
    return [
        (r["seq"], r["key"], text_of(get(d, "object", "name")), int_of(get(d, "object", "price")))
        for r, d in valid(clicks) if _otype(d) == "ClassifiedAd"
    ]


def split_by_object_type(clicks):
    label = {"Article": "articles", "ClassifiedAd": "classified-ads"}
    return [(r["seq"], r["key"], r["value"], label[_otype(d)]) for r, d in valid(clicks) if _otype(d) in label]


def clicks_per_site(clicks):
    return running([((r["seq"],), _provider(d), 1) for r, d in valid(clicks)])


def ad_value_per_site(clicks):
    return running([
        ((r["seq"],), _provider(d), int_of(get(d, "object", "price")))
        for r, d in valid(clicks) if _otype(d) == "ClassifiedAd"
    ])


def clicks_per_site_totals(clicks):
    return list(Counter(_provider(d) for _, d in valid(clicks)).items())


def clicks_per_user(clicks):
    stats = {}
    for r, d in valid(clicks):
        a = text_of(get(d, "actor", "@id"))
        n, lo, hi = stats.get(a, (0, r["seq"], r["seq"]))
        stats[a] = (n + 1, min(lo, r["seq"]), max(hi, r["seq"]))
    return [(a, *v) for a, v in stats.items()]


def clicks_per_hour(clicks):
    c = Counter()
    for _, d in valid(clicks):
        t = instant(text_of(get(d, "published")))
        if t is not None:
            c[(_provider(d), hour_of(t))] += 1
    return [(*k, n) for k, n in c.items()]


def ad_value_per_site_per_hour(clicks):
    agg = {}
    for _, d in valid(clicks):
        if _otype(d) != "ClassifiedAd":
            continue
        t = instant(text_of(get(d, "published")))
        if t is None:
            continue
        k = (_provider(d), hour_of(t))
        n, tot = agg.get(k, (0, 0))
        agg[k] = (n + 1, tot + int_of(get(d, "object", "price")))
    return [(*k, *v) for k, v in agg.items()]


def click_event_times(clicks):
    out = []
    for r, d in valid(clicks):
        t = instant(text_of(get(d, "published")))
        if t is not None:
            t = t.replace(microsecond=t.microsecond // 1000 * 1000)
        arrived = r["arrived"]
        lag = None
        if t is not None:
            arrived_ms = (arrived - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            lag = arrived_ms - (t - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        out.append((r["seq"], r["key"], t, lag))
    return out


# ---- articles -----------------------------------------------------------------------

ROUTES = ("nordbay", "harborline", "valleytimes")


def site_articles_and_titles(articles, site="nordbay"):
    return [(r["seq"], r["key"], r["value"], text_of(get(d, "title"))) for r, d in valid(articles)
            if text_of(get(d, "site")) == site]


def route_by_site(articles):
    out = []
    for r, d in valid(articles):
        s = text_of(get(d, "site"))
        out.append((r["seq"], r["key"], r["value"], s if s in ROUTES else "other"))
    return out


def write_articles_routed(articles):
    return [(s, k, v, f"{route}-articles") for s, k, v, route in route_by_site(articles)]


def articles_per_site(articles):
    return running([((r["seq"],), text_of(get(d, "site")), 1) for r, d in valid(articles)])


def articles_per_hour(articles):
    c = Counter()
    for _, d in valid(articles):
        t = instant(text_of(get(d, "published")))
        if t is not None:
            c[(text_of(get(d, "site")), hour_of(t))] += 1
    return [(*k, n) for k, n in c.items()]


def fetch_site_hours(articles, site="nordbay", lo=datetime(2026, 3, 5), hi=datetime(2026, 3, 7)):
    return [(w, n) for s, w, n in articles_per_hour(articles) if s == site and lo <= w <= hi and n > 0]


def export_articles_json(articles):
    fields = ("site", "published", "title", "url")
    return [
        (r["seq"], r["key"], {f: string_of(get(d, f)) for f in fields})
        for r, d in valid(articles) if isinstance(d, dict)
    ]


# ---- accounts and page views --------------------------------------------------------

def _merged(views, changes, table_is_views):
    """Both feeds in (seq, side) order; the table side applies first on a tie."""
    tagged = [(r["seq"], 0 if table_is_views else 1, "view", r) for r in views]
    tagged += [(r["seq"], 1 if table_is_views else 0, "change", r) for r in changes]
    return sorted(tagged, key=lambda t: (t[0], t[1]))


def views_with_state(views, changes):
    state, out = {}, []
    for _, _, kind, r in _merged(views, changes, table_is_views=False):
        if r["key"] is None:
            continue
        if kind == "change":
            if r["value"] is None:
                state[r["key"]] = None
            else:
                d = parse(r["value"])
                if d is not MISSING:
                    state[r["key"]] = text_of(get(d, "state"))
        else:
            d = parse(r["value"])
            if d is not MISSING and state.get(r["key"]) is not None:
                out.append((r["seq"], r["key"], text_of(get(d, "page")), state[r["key"]]))
    return out


def views_with_account_state(views, changes):
    return [(s, k, f"{p}-{st}") for s, k, p, st in views_with_state(views, changes)]


def views_per_account_state(views, changes):
    return list(Counter(st for *_, st in views_with_state(views, changes)).items())


def last_page_before_closure(changes, views, trigger="closed"):
    page, out = {}, []
    for _, _, kind, r in _merged(views, changes, table_is_views=True):
        if r["key"] is None:
            continue
        if kind == "view":
            if r["value"] is None:
                page[r["key"]] = None
            else:
                d = parse(r["value"])
                if d is not MISSING:
                    page[r["key"]] = text_of(get(d, "page"))
        else:
            d = parse(r["value"])
            if d is not MISSING and text_of(get(d, "state")) == trigger and page.get(r["key"]) is not None:
                out.append((r["seq"], r["key"], page[r["key"]]))
    return out


def closures_by_last_page(changes, views):
    c, users = Counter(), defaultdict(set)
    for _, k, p in last_page_before_closure(changes, views):
        c[p] += 1
        users[p].add(k)
    return [(p, n, len(users[p])) for p, n in c.items()]


def _timed(rows, name):
    out = []
    for r in rows:
        if r["key"] is None:
            continue
        d = parse(r["value"])
        if d is MISSING:
            continue
        ts = long_of(get(d, "timestamp"))
        if ts is not None:
            out.append((r["seq"], r["key"], ts, text_of(get(d, name))))
    return out


def views_near_state_change(views, changes, within=1000):
    by_key = defaultdict(list)
    for v in _timed(views, "page"):
        by_key[v[1]].append(v)
    out = []
    for cs, key, cts, state in _timed(changes, "state"):
        for vs, _, vts, page in by_key.get(key, ()):
            if abs(vts - cts) <= within:
                out.append((key, vs, cs, vts, cts, page, state))
    return out


def _lists(views, changes):
    pairs = sorted(
        (max(vs, cs), min(vs, cs), f"{k}-{st}-{cts}", st, cts, (page, vts))
        for k, vs, cs, vts, cts, page, st in views_near_state_change(views, changes)
    )
    grown, out = defaultdict(list), []
    for hi, lo, lk, st, cts, view in pairs:
        grown[lk].append(view)
        out.append((hi, lo, lk, st, cts, list(grown[lk])))
    return out


def view_lists_near_state_change(views, changes):
    return _lists(views, changes)


def view_lists_near_state_change_final(views, changes):
    last = {}
    for hi, lo, lk, st, cts, pages in _lists(views, changes):
        last[lk] = (lk, st, cts, pages)
    return list(last.values())


def state_change_view_counts(views, changes):
    agg = {}
    for k, vs, cs, vts, cts, page, st in views_near_state_change(views, changes):
        n, first = agg.get((cs, k, st, cts), (0, (None, None)))
        if first[0] is None or vs < first[0]:
            first = (vs, page)
        agg[(cs, k, st, cts)] = (n + 1, first)
    return [(*key, n, first[1]) for key, (n, first) in agg.items()]


def current_account_state(changes):
    latest = {}
    for r in by_seq(changes):
        if r["key"] is None:
            continue
        if r["value"] is None:
            latest[r["key"]] = None
            continue
        d = parse(r["value"])
        if d is not MISSING:
            latest[r["key"]] = (text_of(get(d, "state")), long_of(get(d, "timestamp")), r["seq"])
    return [(k, *v) for k, v in latest.items() if v is not None]


def pages_per_user(views):
    pages = defaultdict(list)
    for r, d in valid([r for r in views if r["key"] is not None]):
        pages[r["key"]].append(text_of(get(d, "page")))
    return [(k, p, len(p)) for k, p in pages.items()]


def _hourly(rows, name):
    out = []
    for r in rows:
        d = parse(r["value"])
        if d is MISSING:
            continue
        ts = long_of(get(d, "timestamp"))
        if ts is not None:
            t = datetime(1970, 1, 1) + timedelta(milliseconds=ts)
            out.append((r["key"], text_of(get(d, name)), hour_of(t)))
    return out


def state_changes_per_hour(changes):
    return [(*k, n) for k, n in Counter((s, h) for _, s, h in _hourly(changes, "state")).items()]


def page_views_per_page_per_hour(views):
    n, users = Counter(), defaultdict(set)
    for k, p, h in _hourly(views, "page"):
        n[(p, h)] += 1
        if k is not None:
            users[(p, h)].add(k)
    return [(*key, c, len(users[key])) for key, c in n.items()]


def _state_changes(changes):
    """(record, key, state or None for a delete) of every usable account change, in order."""
    for r in by_seq(changes):
        if r["key"] is None:
            continue
        d = parse(r["value"])
        if r["value"] is None or d is not MISSING:
            yield r, r["key"], None if r["value"] is None else text_of(get(d, "state"))


def accounts_per_state(changes):
    state, number, out = {}, Counter(), []
    for r, key, new in _state_changes(changes):
        old = state.get(key)
        state[key] = new
        for s, step in ((old, -1), (new, 1)):
            if old != new and s is not None:
                number[s] += step
                out.append((r["seq"], s, number[s]))
    return out


def account_state_history(changes):
    current, out = {}, []
    for r, key, new in _state_changes(changes):
        state, since = current.get(key, (None, None))
        if new != state:
            if state is not None:
                out.append((key, state, since["seq"], r["seq"], since["arrived"], r["arrived"]))
            current[key] = new, r
    return out + [(k, s, r["seq"], None, r["arrived"], None) for k, (s, r) in current.items() if s is not None]


def visit_sessions(views, gap=30 * 60 * 1000):
    visits = defaultdict(list)
    for seq, key, ts, page in sorted(_timed(views, "page"), key=lambda v: (v[2], v[0])):
        if not visits[key] or ts - visits[key][-1][-1][0] > gap:
            visits[key].append([])
        visits[key][-1].append((ts, page))
    return [(k, v[0][0], v[-1][0], len(v), v[0][1], v[-1][1]) for k, vs in visits.items() for v in vs]


def opening_pages_per_state(views, changes):
    return [(*k, n) for k, n in Counter((state, pages[0][0]) for _, state, _, pages in view_lists_near_state_change_final(views, changes)).items()]


def provider_daily_report(clicks):
    days = defaultdict(list)
    for text in {r["value"] for r in clicks}:
        d = parse(text)
        t = None if d is MISSING else instant(text_of(get(d, "published")))
        if t is not None:
            price = int_of(get(d, "object", "price")) if _otype(d) == "ClassifiedAd" else 0
            days[_provider(d), t.date()].append((text_of(get(d, "actor", "@id")), _otype(d), price))
    return [(*k, len(v), len({r for r, _, _ in v} - {""}), sum(t == "Article" for _, t, _ in v),
             sum(t == "ClassifiedAd" for _, t, _ in v), sum(p for _, _, p in v)) for k, v in days.items()]


def site_articles_fan_out(articles, site="nordbay"):
    return [(f"{site}-{name}", seq, key, v) for seq, key, value, title in site_articles_and_titles(articles, site)
            for name, v in (("articles", value), ("titles", title))]


# ---- readers, trends, funnels, health -------------------------------------------------

def _readings(clicks):
    for r, d in valid(clicks):
        provider, reader = _provider(d), text_of(get(d, "actor", "@id"))
        if provider and reader:
            yield provider, reader, instant(text_of(get(d, "published")))


def reader_retention(clicks):
    weeks = defaultdict(set)
    for provider, reader, t in _readings(clicks):
        if t is not None:
            weeks[provider, reader].add(t.date() - timedelta(days=t.weekday()))
    n = Counter((p, min(own), (w - min(own)).days // 7) for (p, _), own in weeks.items() for w in own)
    return [(p, cohort, later, k, n[p, cohort, 0]) for (p, cohort, later), k in n.items()]


def provider_audience_overlap(clicks):
    readers = defaultdict(set)
    for provider, reader, _ in _readings(clicks):
        readers[provider].add(reader)
    return [(a, b, len(readers[a]), len(readers[b]), len(readers[a] & readers[b]))
            for a in readers for b in readers if a < b and readers[a] & readers[b]]


def trending_title_words(articles):
    used = Counter()
    for text in {r["value"] for r in articles}:
        d = parse(text)
        t = None if d is MISSING else instant(text_of(get(d, "published")))
        if t is not None:
            used.update((t.date(), w) for w in set(words(text_of(get(d, "title")).lower())))
    days = defaultdict(list)
    for (day, word), n in used.items():
        before = used.get((day - timedelta(days=1), word), 0)
        days[day].append((-(n + 10) / (before + 10), -n, word, before))
    return [(day, i, w, -n, before, -growth) for day, ws in days.items() for i, (growth, n, w, before) in enumerate(sorted(ws)[:10], 1)]


def upgrade_funnel(views, changes):
    steps = defaultdict(list)
    for rows, name in ((views, "page"), (changes, "state")):
        for _, key, ts, what in _timed(rows, name):
            steps[key, name, what].append(ts)
    days = defaultdict(lambda: [0, 0, 0])
    for (key, name, what), opened in list(steps.items()):
        if (name, what) == ("page", "/pricing"):
            row = days[(datetime(1970, 1, 1) + timedelta(milliseconds=min(opened))).date()]
            row[0] += 1
            checkout = min((t for t in steps.get((key, "page", "/checkout"), []) if t >= min(opened)), default=None)
            if checkout is not None:
                row[1] += 1
                row[2] += any(t >= checkout for t in steps.get((key, "state", "paying"), []))
    return [(day, *n) for day, n in days.items()]


def erase_deleted_accounts(views, changes):
    deleted = {r["key"]: r["seq"] for r in by_seq(changes) if r["key"] is not None and r["value"] is None}
    return [(feed, r["seq"], r["key"], r["value"], r["arrived"]) for feed, rows in (("page_views", views), ("account_changes", changes))
            for r in rows if r["seq"] >= deleted.get(r["key"], r["seq"])]


def feed_health_report(clicks, articles, views, changes):
    micro, out = timedelta(microseconds=1), []
    for feed, rows in (("click_feed", clicks), ("article_feed", articles), ("page_views", views), ("account_changes", changes)):
        seen, days = set(), defaultdict(lambda: ([0] * 4, []))
        for r in by_seq(rows):
            counts, delays = days[r["arrived"].date()]
            d = parse(r["value"])
            flags = [True, not r["key"], r["value"] is not None and d is MISSING, (r["key"], r["value"]) in seen]
            counts[:] = [c + f for c, f in zip(counts, flags)]
            seen.add((r["key"], r["value"]))
            if feed in ("click_feed", "article_feed"):
                t = instant(text_of(get(d, "published")))
                t = None if t is None else (t - datetime(1970, 1, 1)) // micro
            else:
                t = long_of(get(d, "timestamp"))
                t = None if t is None else t * 1000
            if t is not None:
                delays.append((r["arrived"] - datetime(1970, 1, 1)) // micro - t)
        for day, (counts, delays) in days.items():
            delays.sort()
            p99 = delays[-(-99 * len(delays) // 100) - 1] if delays else None
            out.append((feed, day, *counts, len(delays), sum(x > 86_400_000_000 for x in delays), p99))
    return out


def checkout_reminders(views, changes, wait=timedelta(minutes=30)):
    clock = min(max(r["arrived"] for r in rows) for rows in (views, changes))
    opened, paid = ([(r["key"], r["arrived"], r["seq"]) for r, d in valid(rows) if r["key"] is not None and text_of(get(d, name)) == wanted]
                    for rows, name, wanted in ((views, "page", "/checkout"), (changes, "state", "paying")))
    return [(seq, key, at, at + wait) for key, at, seq in opened if at + wait < clock
            and not any(k == key and s > seq and t <= at + wait for k, t, s in opened)
            and not any(k == key and at <= t <= at + wait for k, t, _ in paid)]
