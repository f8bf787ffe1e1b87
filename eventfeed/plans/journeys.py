"""Whole visits: from clicks to applies, and the database rows they leave behind.

These jobs read ``journey_records``, an archive in the layout of ``topic_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.functions import messages as M
from eventfeed.functions.times import counting_seconds
from eventfeed.operators.asof import last_at_or_before
from eventfeed.operators.events import app_events, apply_events
from eventfeed.operators.parsing import change_rows, route_changes, settled
from eventfeed.operators.rejects import write_rejects
from eventfeed.plans.feed import feed_from_messages
from eventfeed.plans.metrics import is_apply, is_click, usable
from eventfeed.plans.sessions import DEFAULT_GAP, sessionize
from eventfeed.sources.archive import RECORD_KEY, distinct_records, messages, read_table, with_min_partitions
from eventfeed.streaming.workspace import checkpointed, new_run_dir

PAIR = ["user_id", "post_id"]
DAY_MILLIS = 86_400_000
CHANGE_FIELDS = ("__table", "id", "__action", "__ts", "user_id", "post_id", "create_at", "status")


def journey_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages(with_min_partitions(read_table(spark, tables_dir, "journey_records")))


def _timed_pairs(events: DataFrame) -> DataFrame:
    """Events with a user, a post and a time that counts, as seconds ``t``."""
    timed = events.withColumn("t", counting_seconds(F.col("time")))
    return timed.filter(usable("user_id") & usable("post_id") & F.col("t").isNotNull())


def apply_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each apply with the user's last click on that post before it, and the page of that click.

    Applies without such a click stay, with null ``click_time`` and ``page``.
    """
    msgs = journey_messages(spark, tables_dir).drop("timestamp")
    applies = distinct_records(_timed_pairs(apply_events(change_rows(msgs))).select(*RECORD_KEY, *PAIR, "t"))
    clicks = _timed_pairs(app_events(msgs)).select(*PAIR, "t", "page")
    found = last_at_or_before(checkpointed(applies), clicks, PAIR, "page")
    return found.select(*RECORD_KEY, *PAIR, F.col("t").alias("apply_time"),
                        F.col("match_t").alias("click_time"), F.col("match").alias("page"))


def session_funnel(spark: SparkSession, tables_dir: str, gap: int = DEFAULT_GAP) -> DataFrame:
    """Per device session: the user and post pairs clicked, and those that led to an apply.

    An apply counts from the pair's first click in the session until ``gap`` seconds
    after the session's last click. Only the first apply after that click has to be
    looked at, so repeated visits and applies of a pair never multiply.
    """
    feed = checkpointed(feed_from_messages(journey_messages(spark, tables_dir), "UTC")
                        .withColumn("t", counting_seconds(F.col("time"))).filter(F.col("t").isNotNull()))
    clicks = feed.filter(is_click() & usable("uuid")).select("uuid", "t", *PAIR).distinct()
    visits = checkpointed(sessionize(clicks, "uuid", gap))
    session = ["uuid", "session_start"]
    sessions = visits.groupBy(*session).agg(F.max("t").alias("session_end"))
    pairs = (visits.filter(usable("user_id") & usable("post_id")).groupBy(*session, *PAIR)
             .agg((-F.min("t")).alias("t")))
    # With negated times, the last apply before a click is the first one after it.
    applies = feed.filter(is_apply() & usable("user_id") & usable("post_id")).select(*PAIR, (-F.col("t")).alias("t"), F.lit("").alias("mark"))
    followed = last_at_or_before(pairs, applies, PAIR, "mark").join(sessions, session)
    counts = followed.groupBy(*session).agg(
        F.count(F.lit(1)).alias("clicked"),
        F.count(F.when(-F.col("match_t") <= F.col("session_end") + gap, 1)).alias("applied"))
    none = F.lit(0).cast("bigint")
    return sessions.join(counts, session, "left").select(
        *session, "session_end", F.coalesce("clicked", none).alias("clicked"), F.coalesce("applied", none).alias("applied"),
        (F.coalesce("applied", none) > 0).alias("converted"))


def row_changes(msgs: DataFrame) -> DataFrame:
    """Every change record with its row's fields and ``placed``: whether table, row, action and time are all known."""
    parsed = route_changes(msgs).select(*RECORD_KEY, "message", M.json_fields(F.col("message"), CHANGE_FIELDS).alias("_json"))
    read = settled(parsed.select(*RECORD_KEY, "message", *(F.col(f"_json.{f}").alias(f) for f in CHANGE_FIELDS)))
    changed_at = counting_seconds(F.col("__ts"))
    known = F.col("__table").isNotNull() & F.col("id").isNotNull() & F.col("__action").isNotNull() & changed_at.isNotNull()
    return read.withColumn("changed_at", changed_at).withColumn("placed", known)


def current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The database rows as their newest change left them, without those deleted.

    Change records that name no table, row, action or time are written apart.
    """
    changes = row_changes(journey_messages(spark, tables_dir))
    stray = changes.filter(~F.col("placed")).select(*RECORD_KEY, "message").distinct()
    write_rejects(stray, f"{new_run_dir(spark, 'current_rows')}/rejects")
    fields = ("user_id", "post_id", "create_at", "status")
    newest = F.max(F.struct("changed_at", "offset", "partition", "topic", "__action", *fields)).alias("c")
    rows = (changes.filter("placed").groupBy(F.col("__table").alias("table_name"), F.col("id").alias("row_id")).agg(newest))
    return (rows.filter(F.upper("c.__action") != "DELETE")
            .select("table_name", "row_id", *(F.col(f"c.{f}").alias(f) for f in fields), "c.changed_at"))


def row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the database rows, valid from its change until before the next one (null for the present).

    Changes take their place by their own time, whenever they arrive. Of several at the
    same millisecond the one with the largest offset counts. Deletes end a version and
    start none. Change records that name no table, row, action or time are written apart.
    """
    changes = row_changes(journey_messages(spark, tables_dir))
    stray = changes.filter(~F.col("placed")).select(*RECORD_KEY, "message").distinct()
    write_rejects(stray, f"{new_run_dir(spark, 'row_history')}/rejects")
    fields, row = ("user_id", "post_id", "create_at", "status"), ["table_name", "row_id"]
    newest = F.max(F.struct("offset", "partition", "topic", "__action", *fields)).alias("c")
    versions = checkpointed(changes.filter("placed").groupBy(
        F.col("__table").alias("table_name"), F.col("id").alias("row_id"), F.col("changed_at").alias("valid_from")).agg(newest))
    # With negated times, the last change before a version is the next one after it.
    rows = versions.filter(F.upper("c.__action") != "DELETE").withColumn("t", -F.col("valid_from") - 1)
    changed = versions.select(*row, (-F.col("valid_from")).alias("t"), F.lit("").alias("mark"))
    return last_at_or_before(rows, changed, row, "mark", bucket=DAY_MILLIS).select(
        *row, "valid_from", (-F.col("match_t")).alias("valid_to"), *(F.col(f"c.{f}").alias(f) for f in fields))
