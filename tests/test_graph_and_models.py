"""Sessions, graph jobs and models against brute force or held-out accuracy."""

from __future__ import annotations

import collections
import random
import itertools
import re

import model
import numpy as np
from conftest import bag, distinct_records
from pyspark.sql import functions as F
from eventfeed.plans import  sessions


def _feed(tables_dir):
    rows = []
    for r in distinct_records(tables_dir):
        rows.extend(model.feed_rows(r["message"]))
    return rows


def _t(v):
    return int(v) if v is not None and re.fullmatch(r"-?[0-9]{1,18}", v) else None


def test_sessionize_made_up_rows(spark):
    # Times made up for the test: equal times, a gap just at the limit, one just over.
    rows = [("d", 100, "p1"), ("d", 100, "p2"), ("d", 1900, "-"), ("d", 3701, "p1"), ("e", 5, "p9")]
    df = spark.createDataFrame(rows, "uuid string, t long, post_id string").withColumn("_n", F.lit(1))
    for bucket in (60, 3600):
        got = {(r.uuid, r.t, r.session_start) for r in sessions.sessionize(df, "uuid", 1800, bucket).collect()}
        assert got == {("d", 100, 100), ("d", 1900, 100), ("d", 3701, 3701), ("e", 5, 5)}


def test_device_sessions(spark, tables):
    by = collections.defaultdict(list)
    for u, user, post, kind, t in _feed(tables):
        if kind == "click" and u != "-" and _t(t) is not None:
            by[u].append((_t(t), post))
    exp = []
    for u, rows in by.items():
        rows.sort(key=lambda x: x[0])
        cur = None
        for t, p in rows:
            if cur is None or t - cur[2] > 1800:
                if cur:
                    exp.append(cur)
                cur = [u, t, t, 0, set()]
            cur[2] = t
            cur[3] += 1
            if p != "-":
                cur[4].add(p)
        exp.append(cur)
    expected = bag((u, s, e, n, len(p)) for u, s, e, n, p in exp)
    assert bag(sessions.device_sessions(spark, tables, bucket=600).collect()) == expected


def _cooc_expected(sets, min_users):
    exp = collections.Counter()
    for s in sets.values():
        for a, b in itertools.combinations(sorted(s), 2):
            exp[(a, b)] += 1
    return {k: v for k, v in exp.items() if v >= min_users}
