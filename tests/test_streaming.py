"""Streaming jobs equal their batch counterparts, across batches and restarts."""

from __future__ import annotations

import collections

import pytest
from conftest import bag
from pyspark.sql import functions as F

from eventfeed.functions.times import counting_seconds
from eventfeed.plans import feed as batch
from eventfeed.plans import metrics
from eventfeed.sources.files import read_landed_lines, write_lines_by_path
from eventfeed.streaming import aggregates
from eventfeed.streaming.workspace import new_run_dir


def test_landed_files_are_read_once(spark, small_tables):
    run = new_run_dir(spark, "test_landed")
    lines = read_landed_lines(spark, small_tables).distinct()
    some = lines.join(lines.select("path").distinct().orderBy("path").limit(5), "path")
    write_lines_by_path(some, f"{run}/landing/a")
    want = bag(batch.feed_from_folder(spark, f"{run}/landing/a").collect())
    for copies in (1, 1, 2):
        if copies == 2:
            write_lines_by_path(some, f"{run}/landing/b")
        aggregates.landed_file_feed(spark, f"{run}/landing", f"{run}/sink", f"{run}/checkpoint")
        assert bag(spark.read.parquet(f"{run}/sink").collect()) == collections.Counter({k: n * copies for k, n in want.items()})


def test_stateful_streams_equal_batch(spark, tables):
    assert bag(aggregates.post_counts_stream(spark, tables).collect()) == bag(
        metrics.post_click_apply_counts(spark, tables).collect())
    assert bag(aggregates.dedup_feed_stream(spark, tables).collect()) == bag(batch.dedup_feed(spark, tables).collect())
    f = batch.behavior_feed(spark, tables).withColumn("_t", counting_seconds(F.col("time"))).filter("_t is not null")
    expected = f.groupBy(F.timestamp_seconds(F.floor(F.col("_t") / 600) * 600).alias("w"), "click_or_apply").count()
    assert bag(aggregates.windowed_counts_complete(spark, tables).collect()) == bag(expected.collect())


def test_watermarked_windows_never_exceed_complete_counts(spark, small_tables):
    complete = {(r.window_start, r.click_or_apply): r.events
                for r in aggregates.windowed_counts_complete(spark, small_tables).collect()}
    for r in aggregates.windowed_counts_stream(spark, small_tables).collect():
        assert r.events <= complete[(r.window_start, r.click_or_apply)]


def test_newest_post_counts(spark):
    versions = spark.createDataFrame([("a", 1, 0, 0), ("b", 2, 1, 0), ("a", 3, 1, 2), ("a", 2, 0, 1)], "post_id string, clicks long, applies long, v long")
    assert bag(aggregates.newest_post_counts(versions).collect()) == bag([("a", 3, 1), ("b", 2, 1)])
