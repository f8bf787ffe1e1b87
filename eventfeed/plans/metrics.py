"""Analytics over the behaviour feed and the app events.

Every metric is a grouped aggregation, so Spark combines partial counts inside
each task before shuffling: a load-test user or a promoted post that holds a
large share of all events costs one partial row per task, not one shuffled row
per event.

Conventions: an id is *usable* when it is neither null nor ``-``; a time
*counts* when it is integer text (epoch seconds). Days and hours are UTC and
computed arithmetically, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfeed.functions.params import MISSING
from eventfeed.functions.times import calendar_seconds, counting_seconds, utc_day
from eventfeed.operators.events import app_events
from eventfeed.plans.feed import behavior_feed
from eventfeed.plans.messages import app_event_table, archive_messages
from eventfeed.sources.archive import distinct_records
from eventfeed.streaming.workspace import checkpointed


def usable(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != MISSING)


def is_click() -> Column:
    return F.col("click_or_apply") == "click"


def is_apply() -> Column:
    return F.col("click_or_apply") == "apply"


def utc_floor(seconds: Column, width: int) -> Column:
    """Epoch seconds floored to a multiple of ``width``, as a timestamp."""
    return F.timestamp_seconds(F.floor(seconds / width) * width)


def post_counts(feed: DataFrame) -> DataFrame:
    """``post_id, clicks, applies`` per usable post id."""
    return feed.filter(usable("post_id")).groupBy("post_id").agg(
        F.count(F.when(is_click(), 1)).alias("clicks"),
        F.count(F.when(is_apply(), 1)).alias("applies"),
    )


def post_click_apply_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and applies per post over the whole feed."""
    return post_counts(behavior_feed(spark, tables_dir))


def post_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply rate (applies / clicks) of every clicked post; may exceed 1."""
    counts = post_counts(behavior_feed(spark, tables_dir)).filter(F.col("clicks") > 0)
    return counts.withColumn("rate", F.col("applies").cast("double") / F.col("clicks"))


def top_posts_by_clicks(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most clicked posts, ties by post id; a top-k, not a full sort."""
    counts = post_counts(behavior_feed(spark, tables_dir)).filter(F.col("clicks") > 0)
    top = counts.orderBy(F.col("clicks").desc(), F.col("post_id").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("clicks").desc(), F.col("post_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "post_id", "clicks")


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and applies per usable user and UTC day of a counting time."""
    feed = behavior_feed(spark, tables_dir).withColumn("_t", calendar_seconds(F.col("time")))
    rows = feed.filter(usable("user_id") & F.col("_t").isNotNull())
    return rows.groupBy("user_id", utc_day(F.col("_t")).alias("day")).agg(
        F.count(F.when(is_click(), 1)).alias("clicks"),
        F.count(F.when(is_apply(), 1)).alias("applies"),
    )


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each first active day are active again so many days later.

    Events shrink to one row per user and active day before anything is ranked.
    """
    t = calendar_seconds(F.col("time"))
    feed = behavior_feed(spark, tables_dir).select("user_id", t.alias("_t")).filter(usable("user_id") & F.col("_t").isNotNull())
    active = feed.select("user_id", utc_day(F.col("_t")).alias("day")).distinct()
    cohort = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = cohort.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    whole = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", whole).withColumn("share", F.col("users") / F.col("cohort_users"))


def hourly_feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour of event time and kind; unreadable times form the null hour."""
    feed = behavior_feed(spark, tables_dir)
    hour = utc_floor(calendar_seconds(F.col("time")), 3600)
    return feed.groupBy(hour.alias("hour"), "click_or_apply").agg(F.count(F.lit(1)).alias("events"))


def page_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App events per page, those naming a post, and real clicks on a post."""
    events = app_event_table(spark, tables_dir)
    has_post = F.col("post_id") != MISSING
    return events.groupBy("page").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(has_post, 1)).alias("with_post"),
        F.count(F.when(has_post & (F.col("atype") == "click"), 1)).alias("clicks"),
    )


def atype_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App events per page and action type, which the feed's click label hides."""
    events = app_event_table(spark, tables_dir)
    return events.groupBy("page", "atype").agg(F.count(F.lit(1)).alias("events"))


def device_user_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices and the users seen on them in clicks, with counts and time span."""
    feed = behavior_feed(spark, tables_dir)
    clicks = feed.filter(is_click() & usable("uuid") & usable("user_id"))
    t = counting_seconds(F.col("time"))
    return clicks.groupBy("uuid", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
    )


def heavy_users(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of all feed rows (test accounts, crawlers).

    The feed is aggregated once per user (unusable ids included) and
    checkpointed; its total is a scalar read from that small table, and the per-user counts are
    filtered against it without any join.
    """
    per_user = checkpointed(behavior_feed(spark, tables_dir).groupBy("user_id")
                            .agg(F.count(F.lit(1)).alias("events")))
    total = per_user.agg(F.sum("events")).first()[0] or 0
    with_share = per_user.filter(usable("user_id")).withColumn(
        "share", F.col("events") / F.lit(float(max(total, 1))))
    return with_share.filter(F.col("share") >= min_share)


def click_then_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and post pairs with both a click and an apply, and when each first happened."""
    feed = behavior_feed(spark, tables_dir).filter(usable("user_id") & usable("post_id"))
    t = counting_seconds(F.col("time"))
    pairs = feed.groupBy("user_id", "post_id").agg(
        F.count(F.when(is_click(), 1)).alias("clicks"),
        F.count(F.when(is_apply(), 1)).alias("applies"),
        F.min(F.when(is_click(), t)).alias("first_click"),
        F.min(F.when(is_apply(), t)).alias("first_apply"),
    )
    return pairs.filter((F.col("clicks") > 0) & (F.col("applies") > 0))


def repeated_applies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who applied to the same post more than once, with distinct apply times."""
    feed = behavior_feed(spark, tables_dir)
    applies = feed.filter(is_apply() & F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
    pairs = applies.groupBy("user_id", "post_id").agg(
        F.count(F.lit(1)).alias("applies"),
        F.count_distinct("time").alias("distinct_times"),
    )
    return pairs.filter(F.col("applies") > 1)


def late_app_events(spark: SparkSession, tables_dir: str, max_delay: int = 3600) -> DataFrame:
    """App events whose own time is more than ``max_delay`` seconds from the broker's."""
    events = app_event_table_with_broker_time(spark, tables_dir)
    late = events.filter(F.abs(F.col("delay")) > max_delay)
    return late.select("topic", "partition", "offset", "event_time", "broker_time", "delay")


def app_event_table_with_broker_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App events with a readable time, plus broker time and delay in whole seconds."""
    events = distinct_records(app_events(archive_messages(spark, tables_dir)))
    readable = events.filter(F.col("time") != MISSING)
    broker = F.floor(F.unix_micros("timestamp") / 1_000_000)
    return readable.select(
        "topic", "partition", "offset",
        F.col("time").try_cast("bigint").alias("event_time"),
        broker.alias("broker_time"),
        (broker - F.col("time").try_cast("bigint")).alias("delay"),
    )
