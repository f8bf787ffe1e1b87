"""Visit jobs, retention, reach and the daily table against plain Python over the same rows."""

from __future__ import annotations

import collections
import datetime
import json
import re

from conftest import bag, read_rows
from pyspark.sql import functions as F

from eventfeed.operators.asof import last_at_or_before
from eventfeed.plans import feed, journeys, metrics, sketches
from eventfeed.sources.archive import distinct_records

EPOCH = datetime.date(1970, 1, 1)


def usable(*ids):
    return all(i is not None and i != "-" for i in ids)


def seconds(text):
    return int(text) if text is not None and re.fullmatch(r"-?[0-9]{1,18}", text) else None


def journey_feed(spark, tables):
    rows = feed.feed_from_messages(journeys.journey_messages(spark, tables)).collect()
    return [(r, seconds(r.time)) for r in rows if seconds(r.time) is not None]


def days_active(spark, tables):
    for r in feed.behavior_feed(spark, tables).collect():
        t = seconds(r.time)
        if t is not None and -62135596800 <= t <= 253402300799 and usable(r.user_id):
            yield r.user_id, r.post_id, EPOCH + datetime.timedelta(days=t // 86400)


def test_last_event_across_buckets_and_ties(spark):
    events = spark.createDataFrame([("a", 5, "y"), ("a", 5, "x"), ("a", 95, "z"), ("b", 7, "w"), ("a", -3, "v")], "k string, t long, page string")
    rows = spark.createDataFrame([("a", 4), ("a", 5), ("a", 94), ("a", 94), ("a", 1000), ("b", 6), ("c", 1), ("a", -4)], "k string, t long")
    got = last_at_or_before(rows, events, ["k"], "page", bucket=10)
    assert bag(got.collect()) == bag([("a", 4, -3, "v"), ("a", 5, 5, "x"), ("a", 94, 5, "x"), ("a", 94, 5, "x"), ("a", 1000, 95, "z"),
                                      ("b", 6, None, None), ("c", 1, None, None), ("a", -4, None, None)])


def test_apply_attribution(spark, tables):
    msgs = journeys.journey_messages(spark, tables).drop("timestamp")
    clicks = collections.defaultdict(list)
    for r in journeys.app_events(msgs).collect():
        if usable(r.user_id, r.post_id) and seconds(r.time) is not None:
            clicks[r.user_id, r.post_id].append((seconds(r.time), r.page))
    want = []
    for r in distinct_records(journeys.apply_events(journeys.change_rows(msgs))).collect():
        at = seconds(r.time)
        if usable(r.user_id, r.post_id) and at is not None:
            before = [c for c in clicks[r.user_id, r.post_id] if c[0] <= at]
            last = min(before, key=lambda c: (-c[0], c[1].encode()), default=(None, None))
            want.append((r.topic, r.partition, r.offset, r.user_id, r.post_id, at, *last))
    assert any(w[-1] for w in want)
    assert bag(journeys.apply_attribution(spark, tables).collect()) == bag(want)


def test_session_funnel(spark, tables, gap=1800):
    clicks, applies = collections.defaultdict(list), collections.defaultdict(list)
    for r, t in journey_feed(spark, tables):
        if r.click_or_apply == "click" and usable(r.uuid):
            clicks[r.uuid].append((t, r.user_id, r.post_id))
        elif r.click_or_apply == "apply":
            applies[r.user_id, r.post_id].append(t)
    want = []
    for uuid, rows in clicks.items():
        visits = []
        for row in sorted(rows, key=lambda x: x[0]):
            if not visits or row[0] - visits[-1][-1][0] > gap:
                visits.append([])
            visits[-1].append(row)
        for visit in visits:
            first = {}
            for t, user, post in visit:
                if usable(user, post):
                    first.setdefault((user, post), t)
            done = sum(any(t <= at <= visit[-1][0] + gap for at in applies[pair]) for pair, t in first.items())
            want.append((uuid, visit[0][0], visit[-1][0], len(first), done, done > 0))
    assert any(w[-1] for w in want) and not all(w[-1] for w in want)
    assert bag(journeys.session_funnel(spark, tables).collect()) == bag(want)


class Number(str):
    """A JSON number as it was written."""


def _bad_constant(name):
    raise ValueError(name)


def test_current_rows(spark, tables):
    newest, text = {}, lambda v: None if v is None else str(v) if isinstance(v, str) else json.dumps(v)
    for r in read_rows(tables, "journey_records"):
        message = (r["value"] or b"").decode("utf-8", "replace")
        if "__action" not in message:
            continue
        try:
            c = json.loads(message, parse_int=Number, parse_float=Number, parse_constant=_bad_constant)
        except ValueError:
            continue
        ids = [c.get(k) for k in ("__table", "id", "__action")] if isinstance(c, dict) else [None]
        if not all(isinstance(i, str) for i in ids) or not isinstance(c.get("__ts"), Number) or seconds(c["__ts"]) is None:
            continue
        place = (int(c["__ts"]), r["offset"], r["partition"], r["topic"])
        if (ids[0], ids[1]) not in newest or place > newest[ids[0], ids[1]][0]:
            newest[ids[0], ids[1]] = (place, ids[2], *(text(c.get(k)) for k in ("user_id", "post_id", "create_at", "status")))
    want = [(str(t), str(i), *c[2:], c[0][0]) for (t, i), c in newest.items() if c[1].upper() != "DELETE"]
    assert want
    assert bag(journeys.current_rows(spark, tables).collect()) == bag(want)


def test_user_retention(spark, tables):
    active = collections.defaultdict(set)
    for user, _, day in days_active(spark, tables):
        active[user].add(day)
    counts = collections.Counter((min(days), (d - min(days)).days) for days in active.values() for d in days)
    want = [(c, n, users, counts[c, 0], users / counts[c, 0]) for (c, n), users in counts.items()]
    assert bag(metrics.user_retention(spark, tables).collect()) == bag(want)


def test_reach_by_period(spark, tables):
    users = collections.defaultdict(set)
    for user, post, day in days_active(spark, tables):
        if usable(post):
            for period, start in (("day", day), ("week", day - datetime.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
                users[post, period, start].add(user)
    got = {(r.post_id, r.period, r.period_start): r.users for r in sketches.post_daily_user_sketches(spark, tables).collect()}
    assert got.keys() == users.keys()
    assert all(abs(got[k] - len(u)) <= max(1, 0.05 * len(u)) for k, u in users.items())


def test_daily_table_holds_the_feed_once(spark, tables):
    got = feed.daily_feed_table(spark, tables)
    assert bag(got.drop("day").collect()) == bag(feed.behavior_feed(spark, tables).collect())
    day = metrics.utc_day(metrics.calendar_seconds(F.col("time")))
    assert got.filter(~F.col("day").eqNullSafe(day)).count() == 0
