"""Visit, history, rule and roll-up jobs against plain Python over the same rows."""

from __future__ import annotations

import bisect
import collections
import itertools
import math

import model
import pytest
from conftest import bag, read_rows
from test_journeys import journey_feed, seconds, usable

from eventfeed.operators.events import app_events
from eventfeed.plans import journeys, messages, sketches, visits

GAP = 1800


def _split(clicks):
    """Sorted clicks, cut where the first part of two neighbours is more than the gap apart."""
    parts = []
    for click in sorted(clicks):
        if not parts or click[0] - parts[-1][-1][0] > GAP:
            parts.append([])
        parts[-1].append(click)
    return parts


def _visits(spark, tables):
    devices = collections.defaultdict(list)
    msgs = journeys.journey_messages(spark, tables).drop("timestamp")
    for r in set(app_events(msgs).collect()):
        if usable(r.uuid) and seconds(r.time) is not None:
            devices[r.uuid].append((seconds(r.time), r.page.encode()))
    return [(uuid, part) for uuid, clicks in devices.items() for part in _split(clicks)]


def test_frequent_page_paths(spark, tables, min_share=0.05):
    found = [[page.decode() for _, page in part if page != b"-"] for _, part in _visits(spark, tables)]

    def holds(pages, path):
        rest = iter(pages)
        return all(page in rest for page in path)

    want, level, pages = {}, [()], {p for visit in found for p in visit}
    while level:
        counts = {(*path, page): sum(holds(visit, (*path, page)) for visit in found) for path in level for page in pages}
        level = [path for path, n in counts.items() if n / len(found) >= min_share]
        want |= {path: counts[path] for path in level}
    assert max(map(len, want)) > 1
    assert bag(visits.frequent_page_paths(spark, tables).collect()) == bag(("&".join(p), len(p), n, n / len(found)) for p, n in want.items())


def test_peak_active_devices(spark, tables):
    spans = [(uuid, part[0][0], part[-1][0]) for uuid, part in _visits(spark, tables)]
    active, devices = collections.Counter(), collections.defaultdict(set)
    for uuid, first, last in spans:
        for t in range(first, last + 1):
            active[t] += 1
            devices[t // 3600].add(uuid)
    peaks = {}
    for t in sorted(active):
        if active[t] > peaks.get(t // 3600, (0, 0))[0]:
            peaks[t // 3600] = active[t], t
    rows = visits.peak_active_devices(spark, tables).selectExpr("unix_seconds(hour)", "devices", "peak", "unix_seconds(peak_at)").collect()
    assert bag(rows) == bag((hour * 3600, len(devices[hour]), *peak) for hour, peak in peaks.items())
    assert max(peak for peak, _ in peaks.values()) > 1


def test_click_to_apply_curve(spark, tables):
    end = int(max(r["timestamp"].timestamp() for r in read_rows(tables, "journey_records")))
    clicks, applies = collections.defaultdict(list), collections.defaultdict(list)
    for r, t in journey_feed(spark, tables):
        if usable(r.user_id, r.post_id) and t <= end:
            (clicks if r.click_or_apply == "click" else applies)[r.user_id, r.post_id].append(t)
    cases = []
    for pair, times in clicks.items():
        after = [t for t in applies[pair] if t >= min(times)]
        cases.append((min(after, default=end) - min(times), bool(after)))
    want, stay = {}, 1.0
    for s in sorted({s for s, done in cases if done}):
        at_risk, done = sum(c[0] >= s for c in cases), cases.count((s, True))
        stay *= 1 - done / at_risk
        want[s] = at_risk, done, pytest.approx(stay)
    assert len(want) > 10
    assert {r.seconds: tuple(r)[1:] for r in visits.click_to_apply_curve(spark, tables).collect()} == want


def test_row_history(spark, tables):
    fields = ("user_id", "post_id", "create_at", "status")
    changes = collections.defaultdict(dict)
    for r in journeys.row_changes(journeys.journey_messages(spark, tables)).filter("placed").collect():
        place = r.offset, r.partition, r.topic
        held = changes[r["__table"], r.id]
        held[r.changed_at] = max(held.get(r.changed_at, ((-1,), None)), (place, r), key=lambda x: x[0])
    want = []
    for row, held in changes.items():
        times = sorted(held)
        for at, until in zip(times, [*times[1:], None]):
            change = held[at][1]
            if change["__action"].upper() != "DELETE":
                want.append((*row, at, until, *(change[f] for f in fields)))
    got = journeys.row_history(spark, tables).collect()
    assert bag(got) == bag(want) and any(w[3] for w in want)
    present = [(r.table_name, r.row_id, *(r[f] for f in fields), r.valid_from) for r in got if r.valid_to is None]
    assert bag(journeys.current_rows(spark, tables).collect()) == bag(present)


def test_delays_roll_up(spark, tables):
    delays = collections.defaultdict(list)
    for r in sketches.app_event_table_with_broker_time(spark, tables).selectExpr("topic", "delay", "timestamp_seconds(broker_time) AS at").collect():
        for period, start in (("hour", r.at.replace(minute=0, second=0)), ("day", r.at.replace(hour=0, minute=0, second=0)),
                              ("month", r.at.replace(day=1, hour=0, minute=0, second=0))):
            delays[r.topic, period, start].append(r.delay)
    got = {tuple(r)[:3]: r for r in sketches.delay_quantile_rollup(spark, tables).collect()}
    assert got.keys() == delays.keys()
    for key, values in delays.items():
        values.sort()
        assert got[key].events == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            low, high = bisect.bisect_left(values, got[key][name]) + 1, bisect.bisect_right(values, got[key][name])
            slack = max(1, 0.01 * len(values))
            assert low <= high and low - slack <= q * len(values) <= high + slack


def test_page_audiences(spark, tables):
    users = collections.defaultdict(set)
    for r in messages.app_event_table(spark, tables).collect():
        if usable(r.page, r.user_id):
            users[r.page].add(r.user_id)
    got = {(r.page_a, r.page_b): (r.shared, r.only_a, r.only_b) for r in sketches.page_audience_overlap(spark, tables).collect()}
    assert len(got) == math.comb(len(users), 2)
    for (a, b), estimates in got.items():
        exact = len(users[a] & users[b]), len(users[a] - users[b]), len(users[b] - users[a])
        slack = max(1, 0.05 * len(users[a] | users[b]))
        assert a.encode() < b.encode() and all(abs(e - x) <= slack for e, x in zip(estimates, exact))


def test_page_removal_effects(spark, tables):
    outcomes = {(r.uuid, r.session_start): r.converted for r in journeys.session_funnel(spark, tables).collect()}
    paths = [(["start", *(page for _, page in part)], outcomes[uuid, part[0][0]]) for uuid, part in _visits(spark, tables)]
    steps = collections.defaultdict(collections.Counter)
    for path, converted in paths:
        for a, b in itertools.pairwise([*path, converted]):
            steps[a][b] += 1

    def reach(removed=None):
        chance = dict.fromkeys(steps, 0.0) | {True: 1.0, False: 0.0}
        for _ in range(2_000):
            chance |= {a: 0.0 if a == removed else sum(n * chance[b] for b, n in after.items()) / after.total() for a, after in steps.items()}
        return chance["start"]

    pages = [page for page in steps if page != "start"]
    lost = {page: 1 - reach(page) / reach() for page in pages}
    want = {page.decode(): (sum(page in path for path, _ in paths), pytest.approx(lost[page], abs=1e-6), pytest.approx(lost[page] / sum(lost.values()), abs=1e-6))
            for page in pages}
    assert {r.page: tuple(r)[1:] for r in visits.page_removal_effects(spark, tables).collect()} == want
