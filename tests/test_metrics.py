"""Feed analytics against plain Python over the model's feed rows."""

from __future__ import annotations

import collections
import datetime as dt
import re

import model
import pytest
from conftest import bag, distinct_records

from eventfeed.plans import metrics, sketches


def _feed(tables_dir):
    rows = []
    for r in distinct_records(tables_dir):
        rows.extend(model.feed_rows(r["message"]))
    return rows


def _usable(v):
    return v is not None and v != "-"


def _t(v):
    return int(v) if v is not None and re.fullmatch(r"-?[0-9]{1,18}", v) else None


@pytest.fixture(scope="module")
def feed_rows(tables):
    return _feed(tables)


def test_post_counts_and_conversion(spark, tables, feed_rows):
    c = collections.defaultdict(lambda: [0, 0])
    for u, user, post, kind, t in feed_rows:
        if _usable(post):
            c[post][kind == "apply"] += 1
    assert bag(metrics.post_click_apply_counts(spark, tables).collect()) == bag((p, a, b) for p, (a, b) in c.items())
    conv = {r.post_id: r.rate for r in metrics.post_conversion(spark, tables).collect()}
    assert conv == {p: b / a for p, (a, b) in c.items() if a > 0}
    top = [tuple(r) for r in metrics.top_posts_by_clicks(spark, tables).collect()]
    ranked = sorted(((p, a) for p, (a, _b) in c.items() if a > 0), key=lambda x: (-x[1], x[0].encode()))[:10]
    assert top == [(i + 1, p, a) for i, (p, a) in enumerate(ranked)]


def test_user_daily_and_hourly(spark, tables, feed_rows):
    daily = collections.defaultdict(lambda: [0, 0])
    hourly = collections.Counter()
    for u, user, post, kind, t in feed_rows:
        s = _t(t)
        if _usable(user) and s is not None:
            daily[(user, dt.date(1970, 1, 1) + dt.timedelta(days=s // 86400))][kind == "apply"] += 1
        hour = None if s is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s // 3600 * 3600)
        hourly[(hour, kind)] += 1
    assert bag(metrics.user_daily_activity(spark, tables).collect()) == bag((*k, a, b) for k, (a, b) in daily.items())
    got = collections.Counter()
    for r in metrics.hourly_feed_counts(spark, tables).collect():
        got[(None if r.hour is None else r.hour.replace(tzinfo=None), r.click_or_apply)] += r.events
    assert got == hourly


def test_pairs_heavy_users_click_then_apply(spark, tables, feed_rows):
    pairs = {}
    for u, user, post, kind, t in feed_rows:
        if kind == "click" and _usable(u) and _usable(user):
            e = pairs.setdefault((u, user), [0, None, None])
            e[0] += 1
            s = _t(t)
            if s is not None:
                e[1] = s if e[1] is None else min(e[1], s)
                e[2] = s if e[2] is None else max(e[2], s)
    assert bag(metrics.device_user_pairs(spark, tables).collect()) == bag((*k, *v) for k, v in pairs.items())

    per_user = collections.Counter(user for _u, user, *_ in feed_rows)
    got = {r.user_id: (r.events, r.share) for r in metrics.heavy_users(spark, tables).collect()}
    assert got == {k: (n, n / len(feed_rows)) for k, n in per_user.items() if _usable(k) and n / len(feed_rows) >= 0.01}

    both = {}
    for u, user, post, kind, t in feed_rows:
        if _usable(user) and _usable(post):
            e = both.setdefault((user, post), [0, 0, None, None])
            i = 0 if kind == "click" else 1
            e[i] += 1
            s = _t(t)
            if s is not None:
                e[2 + i] = s if e[2 + i] is None else min(e[2 + i], s)
    expected = [(*k, *v) for k, v in both.items() if v[0] and v[1]]
    assert bag(metrics.click_then_apply(spark, tables).collect()) == bag(expected)


def test_repeated_applies(spark, tables, feed_rows):
    acc = collections.defaultdict(list)
    for u, user, post, kind, t in feed_rows:
        if kind == "apply" and user is not None and post is not None:
            acc[(user, post)].append(t)
    expected = [(*k, len(v), len({x for x in v if x is not None})) for k, v in acc.items() if len(v) > 1]
    assert bag(metrics.repeated_applies(spark, tables).collect()) == bag(expected)


def test_page_and_atype_counts(spark, tables):
    events = []
    for r in distinct_records(tables):
        body = model.request_body(r["message"])
        if body is not None:
            events.append(model.app_event(body))
    pages = collections.defaultdict(lambda: [0, 0, 0])
    for uuid, user, t, page, post, atype in events:
        p = pages[page]
        p[0] += 1
        p[1] += post != "-"
        p[2] += post != "-" and atype == "click"
    assert bag(metrics.page_click_counts(spark, tables).collect()) == bag((k, *v) for k, v in pages.items())
    atypes = collections.Counter((e[3], e[5]) for e in events)
    assert bag(metrics.atype_counts(spark, tables).collect()) == bag((*k, n) for k, n in atypes.items())


def test_sketches_within_bounds(spark, tables, feed_rows):
    users = collections.defaultdict(set)
    days = collections.defaultdict(set)
    clicks = collections.Counter()
    n_clicks = 0
    for u, user, post, kind, t in feed_rows:
        if _usable(post) and _usable(user):
            users[post].add(user)
        s = _t(t)
        if _usable(user) and s is not None:
            days[dt.date(1970, 1, 1) + dt.timedelta(days=s // 86400)].add(user)
        if kind == "click":
            n_clicks += 1
            if _usable(post):
                clicks[post] += 1
    est = {r.post_id: r.users for r in sketches.distinct_users_per_post_approx(spark, tables).collect()}
    assert set(est) == set(users)
    for p, s in users.items():
        assert est[p] == len(s) if len(s) <= 100 else abs(est[p] - len(s)) <= 0.15 * len(s)
    dau = {r.day: r.users for r in sketches.daily_active_users_approx(spark, tables).collect()}
    assert set(dau) == set(days)
    assert all(abs(dau[d] - len(s)) <= 0.05 * len(s) for d, s in days.items())
    hh = {r.post_id: r.clicks_est for r in sketches.heavy_hitter_posts_approx(spark, tables).collect()}
    for p, c in clicks.items():
        if c >= 0.01 * n_clicks:
            assert p in hh
    for p, c in hh.items():
        assert clicks[p] >= 0.005 * n_clicks and abs(c - clicks[p]) <= 0.005 * n_clicks


def test_delay_quantiles_rank_bound(spark, tables):
    delays = collections.defaultdict(list)
    for r in distinct_records(tables):
        body = model.request_body(r["message"])
        if body is None:
            continue
        t = model.app_event(body)[2]
        if t != "-":
            delays[r["topic"]].append(int(r["timestamp"].timestamp() // 1) - int(t))
    got = {r.topic: r for r in sketches.event_delay_quantiles_approx(spark, tables).collect()}
    assert set(got) == set(delays)
    for topic, d in delays.items():
        d.sort()
        n = len(d)
        assert got[topic].events == n
        for q, v in ((0.5, got[topic].p50), (0.9, got[topic].p90), (0.99, got[topic].p99)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n
