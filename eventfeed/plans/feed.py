"""The behaviour feed as batch jobs: backfill, redelivery-free, replay and file forms.

All forms share :func:`eventfeed.operators.events.feed_events`, the single-pass
click/apply projection, and differ only in which messages they feed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.functions.times import calendar_seconds, utc_day
from eventfeed.operators import events as E
from eventfeed.operators.rejects import REJECT_COLUMNS, fail_on_rejects, message_rejects, write_rejects
from eventfeed.plans.messages import archive_messages
from eventfeed.sources.archive import RECORD_KEY, distinct_records, messages, read_table, with_min_partitions
from eventfeed.sources.files import landed_messages, read_landed_lines, read_text_lines, text_messages
from eventfeed.sources.positions import read_start_positions, records_before_positions, records_from_positions
from eventfeed.streaming.workspace import new_run_dir


def feed_from_messages(msgs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Feed rows of archived messages, each record counted once.

    Copies of a record are dropped on the compact event rows, keyed by record
    id: a shuffle of a few short strings per event, spread evenly on the id.
    """
    events = E.feed_events(msgs.drop("timestamp"), tz)
    return distinct_records(events, ("click_or_apply",)).select(*E.FEED_COLUMNS)


def behavior_feed(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Batch backfill: a click row per app log and an apply row per insert-like change.

    One scan of the archive; noise is dropped by substring tests before any
    parsing (and before the spread of a small input); copies of a record are
    removed on the compact event rows.
    """
    return feed_from_messages(archive_messages(spark, tables_dir), tz)


def dedup_feed(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Feed in which a payload redelivered within a topic is processed once.

    Messages are parsed first, so that only compact events with a digest of their
    message are shuffled. Those of equal messages are equal too, and map-side
    partial aggregation collapses a hot repeated payload.
    """
    msgs = archive_messages(spark, tables_dir)
    routed = msgs.filter(F.col("message").contains("request_body") | F.col("message").contains("__action"))
    events = E.feed_events(routed.select("topic", F.sha2("message", 256).alias("digest"), "message"), tz)
    return events.distinct().select(*E.FEED_COLUMNS)


def feed_from_positions(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Feed over the records at or after the stored consumer positions.

    Partitions with no stored position are read from their first record.
    """
    msgs = archive_messages(spark, tables_dir)
    positions = read_start_positions(spark, tables_dir)
    return feed_from_messages(records_from_positions(msgs, positions), tz)


def feed_from_files(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Feed from landed text lines: each line (path, line number) is one message."""
    lines = landed_messages(with_min_partitions(read_landed_lines(spark, tables_dir)))
    return E.feed_events(lines, tz).distinct().select(*E.FEED_COLUMNS)


def feed_from_folder(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Feed from the text files under ``folder``, at any depth: each line is one message."""
    return E.feed_events(text_messages(read_text_lines(spark, folder)), tz).select(*E.FEED_COLUMNS)


def load_feed_days(msgs: DataFrame, table: str, load: str, tz: str = "UTC") -> None:
    """Write the events of ``msgs`` to a table split by event day, as the load named ``load``.

    Each load has a folder of its own within a day and replaces only those it writes
    to. So late events join their day, other days stay untouched, and a load that
    is repeated over the same records changes nothing.
    """
    day = utc_day(calendar_seconds(F.col("time")))
    events = feed_from_messages(msgs, tz).withColumn("day", day).withColumn("load", F.lit(load))
    (events.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "load").parquet(table))


def daily_feed_table(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """The feed in a table by event day: what stored positions say was read, then the rest, loaded twice."""
    msgs, positions = archive_messages(spark, tables_dir), read_start_positions(spark, tables_dir)
    table = f"{new_run_dir(spark, 'daily_feed_table')}/feed"
    load_feed_days(records_before_positions(msgs, positions), table, "before", tz)
    for _ in range(2):
        load_feed_days(records_from_positions(msgs, positions), table, "after", tz)
    columns = ", ".join(f"{c} string" for c in E.FEED_COLUMNS)
    return spark.read.schema(f"{columns}, day date, load string").parquet(table).drop("load")


def feed_json_messages(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """The feed serialised as one JSON object per event, null fields left out."""
    return E.feed_json(behavior_feed(spark, tables_dir, tz))


def feed_sample(spark: SparkSession, tables_dir: str, n: int = 10, tz: str = "UTC") -> DataFrame:
    """Up to ``n`` feed events, as printed for a quick look at each batch.

    Only the first rows of the archive are read: a few more than ``n``, since some may
    be copies, and more again if too many were.
    """
    events = E.feed_events(messages(read_table(spark, tables_dir, "topic_records")).drop("timestamp"), tz)
    found, wanted = [], n
    while len(set(found)) < n and len(found) == (0 if wanted == n else wanted):
        wanted *= 4
        found = events.take(wanted)
    return spark.createDataFrame([*dict.fromkeys(found)][:n], events.schema).select(*E.FEED_COLUMNS)


def backfill(spark: SparkSession, tables_dir: str, out_dir: str, on_error: str = "quarantine",
             tz: str = "UTC") -> None:
    """Write the whole feed as JSON messages under ``out_dir/feed``.

    Routed messages that cannot be parsed are written apart, with their reason,
    under ``out_dir/rejects`` (``on_error="quarantine"``), or stop the job before
    anything is written (``on_error="fail"``).
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    msgs = archive_messages(spark, tables_dir).drop("timestamp")
    rejects = distinct_records(message_rejects(msgs), ("branch",)).select(*RECORD_KEY, *REJECT_COLUMNS)
    if on_error == "fail":
        fail_on_rejects(rejects)
    E.feed_json(feed_from_messages(msgs, tz)).write.mode("errorifexists").text(f"{out_dir}/feed")
    if on_error == "quarantine":
        write_rejects(rejects, f"{out_dir}/rejects", mode="errorifexists")
