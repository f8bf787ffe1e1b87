"""Stateful streaming jobs: windowed counts, a served per-post table, de-dup, file feed.

All of them read the archived records as a stream and share the feed's
single-pass parsing; state and progress live in the checkpoint, so a restart
continues without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventfeed.functions.times import calendar_seconds
from eventfeed.operators.events import FEED_COLUMNS, feed_events
from eventfeed.plans.metrics import is_apply, is_click, usable
from eventfeed.sources.archive import RECORD_KEY, messages, table_path
from eventfeed.sources.files import TEXT_SCHEMA, text_messages
from eventfeed.sources.streams import archive_stream
from eventfeed.streaming.workspace import new_run_dir

WINDOW_SECONDS = 600


def record_events(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """The feed of a record stream with record ids and broker times, copies of a record dropped.

    The state holds the ids of the records that gave an event, and none of the others.
    """
    return feed_events(messages(records), tz).dropDuplicates([*RECORD_KEY, "click_or_apply"])


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_events(archive_stream(spark, table_path(tables_dir, "topic_records")))


def _write_version(table: str, version: int, rows: DataFrame) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/v={version}")


def _new_versioned_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """An empty first version, so that the table can always be read and a failing read is an error."""
    _write_version(table, -1, spark.createDataFrame([], schema))


def _read_versions(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField("v", LongType())])).parquet(table)


def windowed_counts(records: DataFrame, watermark: str = "1 hour", ahead: str = "10 minutes") -> DataFrame:
    """Clicks and applies per ten-minute event-time window of a record stream, late events dropped.

    Event times come from devices, and one clock set to tomorrow would move the
    watermark past all that today still brings. Events dated more than ``ahead``
    after the broker received them are therefore left out.
    """
    events = record_events(records).withColumn("event_time", F.timestamp_seconds(calendar_seconds(F.col("time"))))
    believed = events.filter(F.col("event_time") <= F.col("timestamp") + F.expr(f"INTERVAL {ahead}"))
    counts = believed.withWatermark("event_time", watermark).groupBy(
        F.window("event_time", f"{WINDOW_SECONDS} seconds"), "click_or_apply").agg(F.count(F.lit(1)).alias("events"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "click_or_apply", "events")


def windowed_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per ten-minute window and kind, appended to a Parquet sink once the watermark passes a window's end.

    Each window is written once, and the counting state stays bounded by the watermark delay.
    """
    run = new_run_dir(spark, "windowed_counts_stream")
    out = windowed_counts(archive_stream(spark, table_path(tables_dir, "topic_records")))
    (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{run}/checkpoint")
     .trigger(availableNow=True).start(f"{run}/sink").awaitTermination())
    return spark.read.schema(out.schema).parquet(f"{run}/sink")


def windowed_counts_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per ten-minute window and kind that never drop late events.

    The aggregation runs in complete mode; every batch replaces the result table
    with a new version, whose size is bounded by the windows in the data.
    """
    run = new_run_dir(spark, "windowed_counts_complete")
    table = f"{run}/table"
    events = _feed_stream(spark, tables_dir).withColumn("_t", calendar_seconds(F.col("time")))
    start = F.timestamp_seconds(F.floor(F.col("_t") / WINDOW_SECONDS) * WINDOW_SECONDS)
    counts = events.filter(F.col("_t").isNotNull()).groupBy(start.alias("window_start"), "click_or_apply").agg(
        F.count(F.lit(1)).alias("events"))

    _new_versioned_table(spark, table, counts.schema)
    (counts.writeStream.outputMode("complete").foreachBatch(lambda batch, batch_id: _write_version(table, batch_id, batch))
     .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    versions = _read_versions(spark, table, counts.schema)
    newest = versions.agg(F.max("v")).first()[0]
    return versions.filter(F.col("v").eqNullSafe(F.lit(newest))).drop("v")


def newest_post_counts(versions: DataFrame) -> DataFrame:
    """The counts that the last batch to change a post wrote for it."""
    newest = F.max(F.struct("v", "clicks", "applies")).alias("_n")
    return versions.groupBy("post_id").agg(newest).select("post_id", "_n.clicks", "_n.applies")


def post_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running clicks and applies per post in a serving table that each batch adds to.

    A batch writes the new totals of the posts it changed, under its own number, so
    one that is replayed after a failure replaces its own rows. Readers take each
    post's newest row.
    """
    run = new_run_dir(spark, "post_counts_stream")
    table = f"{run}/serving"
    feed = _feed_stream(spark, tables_dir).filter(usable("post_id"))
    counts = feed.groupBy("post_id").agg(
        F.count(F.when(is_click(), 1)).alias("clicks"),
        F.count(F.when(is_apply(), 1)).alias("applies"),
    )
    _new_versioned_table(spark, table, counts.schema)
    (counts.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: _write_version(table, batch_id, batch))
     .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return newest_post_counts(_read_versions(spark, table, counts.schema))


def dedup_feed_stream(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Streaming feed in which a payload redelivered within a topic is processed once.

    The state remembers a digest of every message that gave an event, without a
    time limit; neither texts nor noise enter it.
    """
    run = new_run_dir(spark, "dedup_feed_stream")
    msgs = messages(archive_stream(spark, table_path(tables_dir, "topic_records")))
    routed = msgs.filter(F.col("message").contains("request_body") | F.col("message").contains("__action"))
    events = feed_events(routed.select("topic", F.sha2("message", 256).alias("digest"), "message"), tz)
    feed = events.dropDuplicates(["topic", "digest", "click_or_apply"]).select(*FEED_COLUMNS)
    (feed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{run}/checkpoint")
     .trigger(availableNow=True).start(f"{run}/sink").awaitTermination())
    return spark.read.schema(feed.schema).parquet(f"{run}/sink")


def landed_file_feed(spark: SparkSession, folder: str, sink: str, checkpoint: str, tz: str = "UTC") -> None:
    """One run of the file feed: new text files under ``folder`` appended to a Parquet sink."""
    text = (spark.readStream.schema(TEXT_SCHEMA).option("lineSep", "\n")
            .option("recursiveFileLookup", "true").text(folder)
            .select(F.col("_metadata.file_path").alias("path"), "value"))
    feed = feed_events(text_messages(text), tz).select(*FEED_COLUMNS)
    (feed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(sink).awaitTermination())
