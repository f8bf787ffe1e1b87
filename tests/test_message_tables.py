"""Each message table against a plain Python reading of the same records."""

from __future__ import annotations

import json
import os

import model
import pytest
from conftest import bag, distinct_records, read_rows

from eventfeed.plans import feed, messages
from eventfeed.sources.files import write_lines_by_path


@pytest.fixture(scope="module")
def records(tables):
    return [((r["topic"], r["partition"], r["offset"]), r["message"]) for r in distinct_records(tables)]


@pytest.fixture(scope="module")
def bodies(records):
    return [(key, body) for key, message in records if (body := model.request_body(message)) is not None]


def test_request_bodies(spark, tables, bodies):
    assert bag(messages.request_body_table(spark, tables).collect()) == bag((*key, body) for key, body in bodies)


def test_parameter_columns(spark, tables, bodies):
    top, nested, times = [], [], []
    for key, body in bodies:
        params = model.nested_params(body)
        top.append((*key, *(model.lookup(params, k) for k in ("device_token", "dmuser", "time"))))
        places = (("dmch", "dmch"), ("dmalog", "post_id"), ("dmalog", "atype"))
        nested.append((*key, *(model.nested_lookup(params, *place) for place in places)))
        times.append((*key, top[-1][-1], model.epoch_text(top[-1][-1])))
    assert bag(messages.param_column_table(spark, tables).collect()) == bag(top)
    assert bag(messages.nested_param_column_table(spark, tables).collect()) == bag(nested)
    assert bag(messages.epoch_time_table(spark, tables).collect()) == bag(times)


def test_click_and_apply_rows(spark, tables, records):
    rows = [(key, row) for key, message in records for row in model.feed_rows(message)]
    applies = [(key, row) for key, row in rows if row[3] == "apply"]
    assert applies and len(applies) < len(rows)
    assert bag(messages.click_event_table(spark, tables).collect()) == bag(row for _, row in rows if row[3] == "click")
    assert bag(messages.apply_event_table(spark, tables).collect()) == bag(row for _, row in applies)
    assert bag(messages.change_row_table(spark, tables).collect()) == bag((*key, row[1], row[2], row[4]) for key, row in applies)


def test_page_clicks(spark, tables, bodies):
    events = [(*key, *model.app_event(body)) for key, body in bodies]
    page = "/jianzhi/index/"
    want = [e for e in events if e[6] == page and e[7] != "-" and e[8] == "click"]
    assert want
    assert bag(messages.index_page_clicks(spark, tables).collect()) == bag(want)


def test_feed_from_a_folder_of_text_files(spark, small_tables, tmp_path):
    lines = {(r["path"], r["line_no"]): r["value"] for r in read_rows(small_tables, "landed_lines")}
    some = sorted({path for path, _ in lines})[::9]
    kept = {key: value for key, value in lines.items() if key[0] in some}
    folder = os.path.join(tmp_path, "landing")
    write_lines_by_path(spark.createDataFrame([(*key, value) for key, value in kept.items()], "path string, line_no long, value string"), folder)
    want = [row for value in kept.values() for row in model.feed_rows(value.removeprefix("﻿").rstrip(" \t\r"))]
    assert want and bag(feed.feed_from_folder(spark, folder).collect()) == bag(want)
