"""Readers and writers: landed text folders, positions tables, Kafka sink options."""

from __future__ import annotations

import collections

from conftest import read_rows
from eventfeed.sources.files import read_landed_lines, read_text_lines, text_messages, write_lines_by_path


def test_text_folder_round_trip(spark, small_tables, tmp_path):
    lines = read_landed_lines(spark, small_tables).dropDuplicates(["path", "line_no"])
    folder = str(tmp_path / "landing")
    write_lines_by_path(lines, folder)
    back = read_text_lines(spark, folder)
    # One file per original path, every line back once. The line reader skips a
    # byte-order mark at the start of a file, which cleaning drops anyway.
    assert back.select("path").distinct().count() == lines.select("path").distinct().count()
    assert back.count() == lines.count()
    expected = collections.Counter()
    seen = set()
    for r in read_rows(small_tables, "landed_lines"):
        if (r["path"], r["line_no"]) not in seen:
            seen.add((r["path"], r["line_no"]))
            expected[r["value"].removeprefix("﻿").rstrip(" \t\r")] += 1
    assert collections.Counter(r.message for r in text_messages(back).collect()) == expected


def test_many_paths_share_few_folders_and_keep_their_lines_in_order(spark, tmp_path):
    lines = [(f"made/up/{i}.log", n, f"{i} {n}") for i in range(150) for n in (2, 0, 1)]
    write_lines_by_path(spark.createDataFrame(lines, "path string, line_no long, value string"), f"{tmp_path}/landing")
    assert len(list((tmp_path / "landing").glob("part=*"))) <= 64
    files = list((tmp_path / "landing").glob("part=*/path=*/*.txt"))
    assert sorted(f.read_text() for f in files) == sorted(f"{i} 0\n{i} 1\n{i} 2\n" for i in range(150))
