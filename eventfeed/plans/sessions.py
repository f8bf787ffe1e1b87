"""Device sessions: clicks split wherever a device is idle for longer than a gap.

A window over each device would put a load-test device, which can send a third
of all traffic, into one task. Instead the work is cut twice:

* duplicates of the same second are merged first, so a device contributes at
  most one row per second it was active;
* the ordered scans run per (device, time bucket), so one task sorts at most
  ``bucket`` seconds of one device. What crosses a bucket edge (the previous
  active second, the session still open) comes from a per-bucket summary whose
  size is the number of active buckets, not the number of events, and which is
  aggregated in the partitioning the ordered scan already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfeed.functions.params import MISSING
from eventfeed.functions.times import counting_seconds
from eventfeed.plans.feed import behavior_feed
from eventfeed.plans.metrics import is_click, usable
from eventfeed.streaming.workspace import stored

DEFAULT_GAP = 1800
DEFAULT_BUCKET = 3600


def sessionize(events: DataFrame, key: str, gap: int = DEFAULT_GAP, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``session_start`` to rows with ``key`` and integer seconds ``t``.

    A session starts at a key's first time and whenever the gap to the previous
    time exceeds ``gap``; equal times belong together.

    One ordered pass per (key, bucket) flags starts inside the bucket; a
    per-bucket summary (first and last second, last start) decides whether the
    bucket's first second starts a session and which session is still open when
    it begins; a second pass in the same partitioning takes the running start.
    """
    seconds = (events.groupBy(key, "t").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_b", F.floor(F.col("t") / bucket)))
    in_bucket = Window.partitionBy(key, "_b").orderBy("t")
    prev = F.lag("t").over(in_bucket)
    flagged = seconds.withColumn("_inner_start", F.when(prev.isNotNull() & (F.col("t") - prev > gap), F.col("t")))

    by_bucket = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(by_bucket)
    summary = (flagged.groupBy(key, "_b").agg(F.min("t").alias("_first"), F.max("t").alias("_last"),
                                              F.max("_inner_start").alias("_last_inner"))
               .withColumn("_first_starts", prev_last.isNull() | (F.col("_first") - prev_last > gap)))
    summary = (summary.withColumn("_bucket_start", F.coalesce(
                   "_last_inner", F.when(F.col("_first_starts"), F.col("_first"))))
               .withColumn("_carry", F.max("_bucket_start").over(
                   by_bucket.rowsBetween(Window.unboundedPreceding, -1))))

    rows = flagged.join(summary.select(key, "_b", "_first", "_first_starts", "_carry"), [key, "_b"])
    start = F.when((F.col("t") == F.col("_first")) & F.col("_first_starts"), F.col("t")).otherwise(F.col("_inner_start"))
    running = F.max(start).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_second = rows.select(key, "t", F.coalesce(running, F.col("_carry")).alias("session_start"))
    return events.join(per_second, [key, "t"])


def device_sessions(spark: SparkSession, tables_dir: str, gap: int = DEFAULT_GAP,
                    bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Per device session: start, end, clicks and distinct posts (other than ``-``)."""
    feed = behavior_feed(spark, tables_dir)
    clicks = (feed.filter(is_click() & usable("uuid"))
              .select("uuid", counting_seconds(F.col("time")).alias("t"), "post_id")
              .filter(F.col("t").isNotNull()))
    # Stored, since sessions read it three times: the archive is parsed only once.
    per_post = stored(clicks.groupBy("uuid", "t", "post_id").agg(F.count(F.lit(1)).alias("_n")))
    sessions = sessionize(per_post, "uuid", gap, bucket)
    return sessions.groupBy("uuid", "session_start").agg(
        F.max("t").alias("session_end"),
        F.sum("_n").cast("bigint").alias("events"),
        F.count_distinct(F.when(F.col("post_id") != MISSING, F.col("post_id"))).alias("posts"),
    )
