"""Approximate answers from mergeable sketches and rank-bounded quantiles.

* Distinct users use Spark's HyperLogLog sketches (``hll_sketch_agg``). A sketch
  keeps exact coupons while it is small, so groups with a few hundred distinct
  users or fewer come out exact; larger ones carry a relative standard error of
  about ``1.04 / sqrt(2 ** lg_k)``. Sketches merge, so per-day or per-batch
  sketches can be stored and rolled up later without re-reading events.
* Audiences that are compared use theta sketches, which also intersect and subtract.
* Delays that roll up over time use KLL sketches, which merge and answer with
  actual values of about the wanted rank.
* Other quantiles use ``percentile_approx``, whose answers are actual values with a
  rank error of at most ``n / accuracy``.
* Heavy hitters need only per-post counts, which partial aggregation already
  computes in one shuffle of one row per post and task; the counts are exact,
  well inside any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.functions.times import calendar_seconds
from eventfeed.plans.feed import behavior_feed
from eventfeed.plans.messages import app_event_table
from eventfeed.plans.metrics import app_event_table_with_broker_time, is_click, usable, utc_day, utc_floor
from eventfeed.streaming.workspace import checkpointed, new_run_dir

#: Sketch sizes: 2**12 registers (about 1.6% error) per post, 2**14 (0.8%) per day.
POST_LG_K = 12
DAY_LG_K = 14
#: Hashes kept per page audience: 2**14, for an error of about 0.8% of two pages' users together.
PAGE_LG_K = 14
QUANTILE_ACCURACY = 10_000
#: Size of a delay sketch, for a rank error of about 0.1%.
DELAY_K = 4_000
#: Estimates up to this many users are those of sketches that still hold each user's hash.
SMALL_POST = 200


def distinct_users_per_post_approx(spark: SparkSession, tables_dir: str, lg_k: int = POST_LG_K) -> DataFrame:
    """Estimated distinct users who clicked or applied to each post."""
    feed = behavior_feed(spark, tables_dir).filter(usable("post_id") & usable("user_id"))
    salted = F.concat(F.lit("+"), "user_id")
    sketches = feed.groupBy("post_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("_s"), F.hll_sketch_agg(salted, lg_k).alias("_s2"))
    users, other = F.hll_sketch_estimate("_s"), F.hll_sketch_estimate("_s2")
    # Small sketches only err where two users share a hash, which both hardly ever do.
    return sketches.select("post_id", F.when(users <= SMALL_POST, F.greatest(users, other)).otherwise(users).alias("users"))


def post_daily_user_sketches(spark: SparkSession, tables_dir: str, lg_k: int = POST_LG_K) -> DataFrame:
    """Distinct users of each post by day, week (from Monday) and month.

    One sketch per post and UTC day is stored; the longer periods merge the stored
    sketches and read no events.
    """
    t = calendar_seconds(F.col("time"))
    feed = behavior_feed(spark, tables_dir).select("post_id", "user_id", t.alias("_t"))
    rows = feed.filter(usable("post_id") & usable("user_id") & F.col("_t").isNotNull())
    store = f"{new_run_dir(spark, 'post_daily_user_sketches')}/sketches"
    (rows.groupBy("post_id", utc_day(F.col("_t")).alias("day")).agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
     .write.parquet(store))
    return reach_by_period(spark.read.parquet(store))


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """``post_id, period, period_start, users`` from one stored sketch per ``post_id`` and ``day``."""
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("week", "month")),
                      F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")))
    return (sketches.select("post_id", "sketch", F.inline(periods)).groupBy("post_id", "period", "period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")))


def daily_user_sketches(feed: DataFrame, lg_k: int = DAY_LG_K) -> DataFrame:
    """One mergeable distinct-user sketch per UTC day of a counting time."""
    t = calendar_seconds(F.col("time"))
    rows = feed.filter(usable("user_id") & t.isNotNull()).withColumn("day", utc_day(t))
    return rows.groupBy("day").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def daily_active_users_approx(spark: SparkSession, tables_dir: str, lg_k: int = DAY_LG_K) -> DataFrame:
    """Estimated distinct active users per UTC day."""
    sketches = daily_user_sketches(behavior_feed(spark, tables_dir), lg_k)
    return sketches.select("day", F.hll_sketch_estimate("sketch").alias("users"))


def event_delay_quantiles_approx(spark: SparkSession, tables_dir: str,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per topic, and the exact count."""
    delays = app_event_table_with_broker_time(spark, tables_dir)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    per_topic = delays.groupBy("topic").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return per_topic.select("topic", "events", *(F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))))


def delay_quantile_rollup(spark: SparkSession, tables_dir: str, k: int = DELAY_K) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per topic, by hour, day and month of arrival.

    One sketch per topic and UTC hour is stored; days and months merge the stored
    sketches and read no events.
    """
    delays = app_event_table_with_broker_time(spark, tables_dir)
    store = f"{new_run_dir(spark, 'delay_quantile_rollup')}/sketches"
    delays.groupBy("topic", utc_floor(F.col("broker_time"), 3_600).alias("hour")).agg(F.kll_sketch_agg_bigint("delay", k).alias("sketch")).write.parquet(store)
    return delays_by_period(spark.read.parquet(store))


def delays_by_period(sketches: DataFrame) -> DataFrame:
    """``topic, period, period_start, events, p50, p90, p99`` from one stored sketch per ``topic`` and ``hour``."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86_400).cast("int"))
    midnight = lambda date: F.timestamp_seconds(F.unix_date(date).cast("long") * 86_400)
    starts = {"hour": F.col("hour"), "day": midnight(day), "month": midnight(F.trunc(day, "month"))}
    periods = F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()))
    merged = sketches.select("topic", "sketch", F.inline(periods)).groupBy("topic", "period", "period_start").agg(
        F.kll_merge_agg_bigint("sketch").alias("sketch"))
    quantiles = (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(f"p{int(100 * q)}") for q in (0.5, 0.9, 0.99))
    return merged.select("topic", "period", "period_start", F.kll_sketch_get_n_bigint("sketch").alias("events"), *quantiles)


def page_audience_overlap(spark: SparkSession, tables_dir: str, lg_k: int = PAGE_LG_K) -> DataFrame:
    """Users shared by two pages and those that only one of them reaches, for every pair of pages.

    One sketch per page is stored; pages are compared by the stored sketches alone.
    """
    events = app_event_table(spark, tables_dir).filter(usable("page") & usable("user_id"))
    store = f"{new_run_dir(spark, 'page_audience_overlap')}/sketches"
    events.groupBy("page").agg(F.theta_sketch_agg("user_id", lg_k).alias("sketch")).write.parquet(store)
    return audience_overlap(spark.read.parquet(store))


def audience_overlap(sketches: DataFrame) -> DataFrame:
    """``page_a, page_b, shared, only_a, only_b`` from one stored sketch per ``page``."""
    side = lambda name: sketches.select(F.col("page").alias(f"page_{name}"), F.col("sketch").alias(name))
    estimate = F.theta_sketch_estimate
    return side("a").join(side("b"), F.col("page_a") < F.col("page_b")).select(
        "page_a", "page_b", estimate(F.theta_intersection("a", "b")).alias("shared"),
        estimate(F.theta_difference("a", "b")).alias("only_a"), estimate(F.theta_difference("b", "a")).alias("only_b"))


def heavy_hitter_posts_approx(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Posts drawing at least ``min_share`` of all click rows, with their click counts.

    Clicks are counted per post once (unusable ids included, so the total is
    every click row) and checkpointed; the total is read from that small table.
    """
    clicks = behavior_feed(spark, tables_dir).filter(is_click())
    per_post = checkpointed(clicks.groupBy("post_id").agg(F.count(F.lit(1)).alias("clicks_est")))
    total = per_post.agg(F.sum("clicks_est")).first()[0] or 0
    return per_post.filter(usable("post_id") & (F.col("clicks_est") >= F.lit(min_share * total)))
