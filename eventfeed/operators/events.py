"""Event operators: app events, click and apply rows, and the merged behaviour feed.

The feed has five string columns: ``uuid``, ``user_id``, ``post_id``,
``click_or_apply`` and ``time``.

* Every app log becomes a ``click`` row, whatever its action type: device token,
  user, post id from the ``dmalog`` parameter and the event time as epoch-second
  text, each ``-`` when missing.
* Every insert-like change record becomes an ``apply`` row: ``uuid`` is ``-``,
  the other fields are the record's own ``user_id``, ``post_id`` and
  ``create_at`` as written (nulls stay null, the time is not converted).

:func:`feed_events` computes both branches in one pass over the messages: one
JSON parse per message and an ``inline`` of at most two events, so the input is
scanned once and a message that is both an app log and an insert yields both.
The four parameters a click needs are read straight from the body text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeed.functions import messages as M
from eventfeed.functions.params import MISSING
from eventfeed.functions.times import epoch_text
from eventfeed.operators.parsing import app_param_values, id_columns, request_bodies, settled, with_located_params

FEED_COLUMNS = ("uuid", "user_id", "post_id", "click_or_apply", "time")
APP_EVENT_COLUMNS = ("uuid", "user_id", "time", "page", "post_id", "atype")

#: Page of the index list and the action type that marks a real click.
INDEX_PAGE = "/jianzhi/index/"
CLICK_ATYPE = "click"


def app_events(msgs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Six-field app event per app log: uuid, user_id, time, page, post_id, atype.

    All six are non-null strings, ``-`` when missing or unreadable; no app log is
    dropped for bad fields. ``tz`` is the zone the senders' clocks are read in.
    """
    bodies = request_bodies(msgs)
    ids = id_columns(bodies, "request_body")
    p = app_param_values()
    looked_up = with_located_params(bodies, F.col("request_body"), ids).select(
        *ids,
        p["device_token"].alias("uuid"),
        p["dmuser"].alias("user_id"),
        p["time"].alias("_time_text"),
        p["page"].alias("page"),
        p["post_id"].alias("post_id"),
        p["atype"].alias("atype"),
    )
    return settled(looked_up.select(
        *ids, "uuid", "user_id", epoch_text(F.col("_time_text"), tz).alias("time"), "page", "post_id", "atype"
    ))


def click_events(events: DataFrame) -> DataFrame:
    """Feed rows from app events: ``click`` whatever the action type; page and atype dropped."""
    ids = [c for c in events.columns if c not in APP_EVENT_COLUMNS]
    return events.select(*ids, "uuid", "user_id", "post_id", F.lit("click").alias("click_or_apply"), "time")


def apply_events(changes: DataFrame) -> DataFrame:
    """Feed rows from change rows: ``uuid`` is ``-`` and ``time`` is ``create_at`` as given."""
    ids = [c for c in changes.columns if c not in ("user_id", "post_id", "create_at")]
    return changes.select(
        *ids,
        F.lit(MISSING).alias("uuid"),
        "user_id",
        "post_id",
        F.lit("apply").alias("click_or_apply"),
        F.col("create_at").alias("time"),
    )


def page_clicks(events: DataFrame, page: str = INDEX_PAGE) -> DataFrame:
    """App events that are real clicks on a post from ``page`` (exact comparisons)."""
    return events.filter((F.col("page") == page) & (F.col("post_id") != MISSING) & (F.col("atype") == CLICK_ATYPE))


def feed_events(msgs: DataFrame, tz: str = "UTC", record_markers: bool = False) -> DataFrame:
    """Click and apply rows of every message, in one pass; id columns are kept.

    Noise is dropped by the two substring tests before any JSON parsing. Each
    message is parsed once for both branches.

    With ``record_markers``, every message (noise included) also yields one
    marker row whose feed columns are all null, so a streaming batch can report
    what it consumed without carrying payloads any further.
    """
    ids = id_columns(msgs)
    message = F.col("message")
    routed = msgs.select(
        *ids, "message", M.is_app_log(message).alias("_app"), M.is_insert(message).alias("_ins")
    )
    if not record_markers:
        routed = routed.filter(F.col("_app") | F.col("_ins"))

    routed_json = F.when(F.col("_app") | F.col("_ins"), M.json_fields(message))
    parsed = routed.select(*ids, "_app", "_ins", routed_json.alias("_json"))
    valid = M.is_json_object(F.col("_json"))
    flagged = parsed.select(
        *ids,
        (F.col("_app") & valid & F.col("_json.request_body").isNotNull()).alias("_click"),
        (F.col("_ins") & valid).alias("_apply"),
        "_json",
    )
    p = app_param_values()
    located = with_located_params(flagged, F.when(F.col("_click"), F.col("_json.request_body")),
                                  [*ids, "_click", "_apply", "_json"])
    looked_up = located.select(
        *ids, "_click", "_apply", "_json",
        p["device_token"].alias("_uuid"),
        p["dmuser"].alias("_user"),
        p["post_id"].alias("_post"),
        p["time"].alias("_time_text"),
    )
    # Computed outside the conditional struct below, where Spark would not share
    # the repeated date-field subexpressions.
    timed = looked_up.select(*ids, "_click", "_apply", "_json", "_uuid", "_user", "_post",
                             epoch_text(F.col("_time_text"), tz).alias("_time"))
    click = F.struct(
        F.col("_uuid").alias("uuid"),
        F.col("_user").alias("user_id"),
        F.col("_post").alias("post_id"),
        F.lit("click").alias("click_or_apply"),
        F.col("_time").alias("time"),
    )
    apply = F.struct(
        F.lit(MISSING).alias("uuid"),
        F.col("_json.user_id").alias("user_id"),
        F.col("_json.post_id").alias("post_id"),
        F.lit("apply").alias("click_or_apply"),
        F.col("_json.create_at").alias("time"),
    )
    kinds = [F.when(F.col("_click"), click), F.when(F.col("_apply"), apply)]
    if record_markers:
        kinds.insert(0, F.struct(*(F.lit(None).cast("string").alias(c) for c in FEED_COLUMNS)))
    return timed.select(*ids, F.inline(F.array_compact(F.array(*kinds))))


def feed_json(feed: DataFrame) -> DataFrame:
    """One JSON object per event with string values; null fields are left out."""
    return feed.select(F.to_json(F.struct(*FEED_COLUMNS)).alias("value"))


def feed_preview(feed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` events of a feed, as a quick look at a batch."""
    return feed.select(*FEED_COLUMNS).limit(n)
