"""Tab-separated app event lines: export, load, status check and quarantine."""

from __future__ import annotations

import collections

from conftest import bag, read_rows

from eventfeed.sources import tsv

# Lines made up for the test, covering each status.
LINES = ["a\tb\tc\td\te\tf\t", "a\tb\tc\td\te\tf\t\r", "", "\r", "a\tb\t", "a\tb\tc\td\te\tf\tg\t",
         "a\tb\tc\td\te\tf", "x\ty\tb\tc\td\te\tf\t", "a\t\t\t\t\t\t"]


def _java_split_tab(s):
    if s == "":
        return [""]
    parts = s.split("\t")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _status(v):
    line = v[:-1] if v.endswith("\r") else v
    tabs = line.count("\t")
    if line == "":
        return "empty"
    if tabs < 6:
        return "short"
    if tabs > 6:
        return "long"
    return "ok" if line.endswith("\t") else "unterminated"


def test_load_and_status_of_made_up_lines(spark):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    got = [tuple(r) for r in tsv.app_events_from_tsv(df).collect()]
    exp = [tuple((_java_split_tab(v) + [None] * 6)[:6]) for v in LINES]
    assert got == exp
    statuses = [r.status for r in tsv.tsv_line_status(df).collect()]
    assert statuses == [_status(v) for v in LINES]


def test_tables_match_python(spark, tables):
    lines = [r["value"] for r in read_rows(tables, "app_event_tsv")]
    exp = [tuple((_java_split_tab(v) + [None] * 6)[:6]) for v in lines]
    assert bag(tsv.loaded_app_event_lines(spark, tables).collect()) == bag(exp)
    assert {r.status: r.lines for r in tsv.tsv_line_check(spark, tables).collect()} == dict(
        collections.Counter(_status(v) for v in lines))


def test_export_round_trip_and_write(spark, small_tables, tmp_path):
    from eventfeed.plans.messages import app_event_table

    events = app_event_table(spark, small_tables)
    lines = tsv.exported_app_event_lines(spark, small_tables)
    back = tsv.app_events_from_tsv(lines)
    clean = events.filter(~events.uuid.contains("\t") & ~events.page.contains("\t"))
    assert bag(back.collect()) >= bag(clean.select(*tsv.APP_EVENT_COLUMNS).collect())
    assert all(r.value.endswith("\t") and r.value.count("\t") >= 6 for r in lines.collect())
    tsv.write_tsv(lines, str(tmp_path / "out"))
    assert spark.read.text(str(tmp_path / "out")).count() == lines.count()
    tsv.quarantine_bad_lines(spark.createDataFrame([(v,) for v in LINES], "value string"), str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "bad")).count() == sum(_status(v) != "ok" for v in LINES)
