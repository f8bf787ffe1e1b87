"""The behaviour feed: whole-message cases, rejects, and full tables against the model."""

from __future__ import annotations

import json

import model
import pytest
from conftest import bag, distinct_records, read_rows
from pyspark.sql import functions as F

from eventfeed.operators.events import FEED_COLUMNS, feed_events, feed_json
from eventfeed.operators.rejects import RejectedMessages, fail_on_rejects, message_rejects
from eventfeed.plans import feed as jobs
from eventfeed.plans import messages as views

# (message, feed rows) worked cases; messages are made up for the test.
MESSAGE_CASES = [
    ('{"request_body":"device_token=d1&dmuser=42&time=2024-01-01 00:00:00&dmch=/p@pn=1&dmalog=x@post_id=7@atype=click"}',
     [("d1", "42", "7", "click", "1704067200")]),
    ('{"request_body":"dmuser=42&dmalog=x@post_id=7@atype=view"}', [("-", "42", "7", "click", "-")]),
    ('{"request_body":""}', [("-", "-", "-", "click", "-")]),
    ('{"__action":"INSERT","user_id":42,"post_id":7,"create_at":1704067200}', [("-", "42", "7", "apply", "1704067200")]),
    ('{"__action":"insert","user_id":"42","create_at":"2024-01-01 08:00:00"}',
     [("-", "42", None, "apply", "2024-01-01 08:00:00")]),
    ('{"__action":"UPDATE","user_id":42,"post_id":7}', []),
    ('{"__action":"UPDATE","user_id":42,"note":"reinserted"}', [("-", "42", None, "apply", None)]),
    ('{"request_body":"dmuser=1","__action":"INSERT","user_id":2}',
     [("-", "1", "-", "click", "-"), ("-", "2", None, "apply", None)]),
    ('{"k": 69}', []),
    ('{"note":"request_body"}', []),
    ('{"__action":"INSERT", oops', []),
    ('{"request_body":"device_token=a\\tb&dmuser=42&dmch=/p"}', [("a\tb", "42", "-", "click", "-")]),
    ('{"__action":"INSERT","user_id":1.50,"post_id":-0.0,"create_at": 7 }', [("-", "1.50", "-0.0", "apply", "7")]),
    ('{"__action":"INSERT","user_id":1}{"x":2}', []),
    ('{"__action":"INSERT","user_id":1} ]', []),
    ('{"__action":"INSERT","user_id":NaN}', []),
    ('{"request_body":123}', []),
    ('{"request_body":true}', []),
    ('{"request_body":{"a":"b"}}', []),
    ('{"__action":"INSERT","user_id":true,"post_id":1.5e3}', [("-", "true", "1.5e3", "apply", None)]),
    ('{"__action":"INSERT","data":[{"user_id":1}]}', [("-", None, None, "apply", None)]),
    ("{'__action':'INSERT'}", []),
    ("", []),
    (None, []),
]


def _msgs(spark, messages):
    return spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "id int, message string")


def test_whole_messages(spark):
    # Every message twice: the same message twice gives its rows twice.
    df = _msgs(spark, [m for m, _ in MESSAGE_CASES] * 2)
    got = {}
    for r in feed_events(df).collect():
        got.setdefault(r.id % len(MESSAGE_CASES), []).append(tuple(r[c] for c in FEED_COLUMNS))
    for i, (_message, rows) in enumerate(MESSAGE_CASES):
        assert sorted(got.get(i, []), key=str) == sorted(rows * 2, key=str), MESSAGE_CASES[i][0]


def test_rejects_and_fail_option(spark):
    df = _msgs(spark, [m for m, _ in MESSAGE_CASES])
    got = {(r.id, r.branch, r.reason) for r in message_rejects(df).collect()}
    idx = {m: i for i, (m, _) in enumerate(MESSAGE_CASES)}
    assert got == {
        (idx['{"note":"request_body"}'], "click", "no_body"),
        (idx['{"__action":"INSERT", oops'], "apply", "invalid_json"),
        (idx["{'__action':'INSERT'}"], "apply", "invalid_json"),
        (idx['{"__action":"INSERT","user_id":1}{"x":2}'], "apply", "invalid_json"),
        (idx['{"__action":"INSERT","user_id":1} ]'], "apply", "invalid_json"),
        (idx['{"__action":"INSERT","user_id":NaN}'], "apply", "invalid_json"),
        (idx['{"request_body":123}'], "click", "no_body"),
        (idx['{"request_body":true}'], "click", "no_body"),
        (idx['{"request_body":{"a":"b"}}'], "click", "no_body"),
    }
    with pytest.raises(RejectedMessages):
        fail_on_rejects(message_rejects(df))
    fail_on_rejects(message_rejects(_msgs(spark, ['{"k": 1}'])))


def test_feed_json_round_trip(spark):
    df = _msgs(spark, [m for m, _ in MESSAGE_CASES])
    feed = feed_events(df).select(*FEED_COLUMNS)
    back = feed_json(feed).select(F.from_json("value", "uuid string, user_id string, post_id string, "
                                                       "click_or_apply string, time string").alias("e")).select("e.*")
    assert bag(back.collect()) == bag(feed.collect())
    for r in feed_json(feed).collect():
        assert None not in json.loads(r.value).values()


def _model_feed(tables_dir):
    rows = []
    for r in distinct_records(tables_dir):
        rows.extend(model.feed_rows(r["message"]))
    return bag(rows)


def test_behavior_feed_matches_model(spark, tables):
    assert bag(jobs.behavior_feed(spark, tables).collect()) == _model_feed(tables)


def test_app_events_match_model(spark, tables):
    got = {(r.topic, r.partition, r.offset): tuple(r)[3:] for r in views.app_event_table(spark, tables).collect()}
    expected = {}
    for r in distinct_records(tables):
        body = model.request_body(r["message"])
        if body is not None:
            expected[(r["topic"], r["partition"], r["offset"])] = model.app_event(body)
    assert got == expected


def test_param_tables_match_model(spark, small_tables):
    nested = bag(views.nested_param_table(spark, small_tables).collect())
    flat = bag(views.flat_param_table(spark, small_tables).collect())
    exp_nested, exp_flat = [], []
    for r in distinct_records(small_tables):
        body = model.request_body(r["message"])
        if body is None:
            continue
        rid = (r["topic"], r["partition"], r["offset"])
        for k, v in model.nested_params(body).items():
            if isinstance(v, dict):
                exp_nested.extend((*rid, k, sk, sv) for sk, sv in v.items())
            else:
                exp_nested.append((*rid, k, None, v))
        exp_flat.extend((*rid, k, v) for k, v in model.flat_params(body).items())
    assert nested == bag(exp_nested)
    assert flat == bag(exp_flat)


def test_dedup_feed_processes_each_payload_once(spark, tables):
    seen, rows = set(), []
    for r in read_rows(tables, "topic_records"):
        if r["value"] is None:
            continue
        key = (r["topic"], r["value"])
        if key not in seen:
            seen.add(key)
            rows.extend(model.feed_rows(r["value"].decode("utf-8", "replace")))
    assert bag(jobs.dedup_feed(spark, tables).collect()) == bag(rows)


def test_feed_from_files_matches_model(spark, tables):
    seen, rows = set(), []
    for r in read_rows(tables, "landed_lines"):
        if (r["path"], r["line_no"]) in seen:
            continue
        seen.add((r["path"], r["line_no"]))
        line = r["value"].removeprefix("﻿").rstrip(" \t\r")
        rows.extend(model.feed_rows(line))
    assert bag(jobs.feed_from_files(spark, tables).collect()) == bag(rows)


def test_feed_from_positions_matches_model(spark, tables):
    positions = {(p["topic"], p["partition"]): p["until_offset"] for p in read_rows(tables, "start_positions")}
    rows = []
    for r in distinct_records(tables):
        start = positions.get((r["topic"], r["partition"]))
        if start is None or r["offset"] >= start:
            rows.extend(model.feed_rows(r["message"]))
    assert bag(jobs.feed_from_positions(spark, tables).collect()) == bag(rows)


def test_preview_is_a_sub_multiset(spark, small_tables):
    full = bag(jobs.behavior_feed(spark, small_tables).collect())
    sample = bag(jobs.feed_sample(spark, small_tables).collect())
    assert sum(sample.values()) == min(10, sum(full.values()))
    assert all(full[k] >= n for k, n in sample.items())


def test_backfill_writes_feed_and_rejects_apart(spark, odd_tables, tmp_path):
    out = str(tmp_path / "backfill")
    jobs.backfill(spark, odd_tables, out)
    feed = spark.read.text(f"{out}/feed").select(
        F.from_json("value", "uuid string, user_id string, post_id string, click_or_apply string, time string")
        .alias("e")).select("e.*")
    assert bag(feed.collect()) == bag(jobs.behavior_feed(spark, odd_tables).collect())
    rejects = spark.read.parquet(f"{out}/rejects")
    assert bag(rejects.collect()) == bag(views.rejected_messages(spark, odd_tables).collect())
    assert rejects.count() > 0
    with pytest.raises(RejectedMessages):
        jobs.backfill(spark, odd_tables, str(tmp_path / "strict"), on_error="fail")


def _json_object(message):
    try:
        obj = json.loads(message)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def test_rejected_messages_match_python(spark, tables):
    expected = []
    for r in distinct_records(tables):
        m = r["message"]
        if m is None:
            continue
        rid = (r["topic"], r["partition"], r["offset"])
        obj = _json_object(m)
        if "request_body" in m:
            if obj is None:
                expected.append((*rid, "click", "invalid_json", m))
            elif obj.get("request_body") is None:
                expected.append((*rid, "click", "no_body", m))
        if "__action" in m and "INSERT" in m.upper() and obj is None:
            expected.append((*rid, "apply", "invalid_json", m))
    assert bag(views.rejected_messages(spark, tables).collect()) == bag(expected)
