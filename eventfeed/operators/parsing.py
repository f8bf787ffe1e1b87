"""Message-level operators: routing, JSON extraction and request-body parameters.

Every operator takes a DataFrame with a text ``message`` column (plus any id
columns, which are passed through untouched) and returns a DataFrame. They are
narrow transformations: no shuffle, the same code for batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfeed.functions import messages as M
from eventfeed.functions.params import (
    MISSING,
    body_lookup,
    dedup_last,
    flat_param_entries,
    java_split,
    last_tokens,
    locate_params,
    nested_value_of,
    param_tokens,
    value_of,
)
from eventfeed.functions.times import epoch_text


def settled(df: DataFrame) -> DataFrame:
    """``df`` with its columns produced by a one-row ``inline``.

    Catalyst pushes a filter on a computed column below the projection that
    computes it, copying the expression into the filter. Through the several
    projections of the parsers that multiplies: a filter on the event time would
    carry dozens of copies of the JSON parse. A filter cannot pass a generator,
    so filters written after this run on the computed values.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def settled_if(df: DataFrame, wanted: Column, *columns: Column) -> DataFrame:
    """``columns`` of the rows of ``df`` that are ``wanted``, settled like :func:`settled`.

    A plain filter on a parsed value would parse each message again for every test in it.
    """
    return df.select(F.inline(F.when(wanted, F.array(F.struct(*columns)))))


def id_columns(df: DataFrame, *drop: str) -> list[str]:
    """Columns other than ``message`` and the ones named, kept as row identity."""
    return [c for c in df.columns if c != "message" and c not in drop]


def route_app_logs(msgs: DataFrame) -> DataFrame:
    """Messages whose raw text contains ``request_body`` (case-sensitive)."""
    return msgs.filter(M.is_app_log(F.col("message")))


def route_changes(msgs: DataFrame) -> DataFrame:
    """Messages whose raw text contains ``__action`` (underscores are literal)."""
    return msgs.filter(M.is_change(F.col("message")))


def insert_changes(msgs: DataFrame) -> DataFrame:
    """Change records with ``INSERT`` anywhere in their upper-cased text."""
    return msgs.filter(M.is_insert(F.col("message")))


def with_json(msgs: DataFrame, fields: tuple[str, ...] = M.FEED_FIELDS) -> DataFrame:
    """Adds ``_json``: the message parsed as a JSON object, ``fields`` read as text."""
    return msgs.withColumn("_json", M.json_fields(F.col("message"), fields))


def request_bodies(msgs: DataFrame) -> DataFrame:
    """App logs that parse as a JSON object with a string ``request_body``.

    Returns the id columns plus ``request_body`` (escapes resolved, otherwise
    unchanged). Routed messages that fail here are reported by
    :func:`eventfeed.operators.rejects.message_rejects`.
    """
    parsed = with_json(route_app_logs(msgs), ("request_body",))
    body = F.col("_json.request_body")
    return settled_if(parsed, body.isNotNull(), *map(F.col, id_columns(msgs)), body.alias("request_body"))


def change_rows(msgs: DataFrame) -> DataFrame:
    """``user_id``, ``post_id`` and ``create_at`` as text from insert-like change records.

    Absent and JSON-null fields are null; messages that are not valid JSON
    objects give no row.
    """
    fields = ("user_id", "post_id", "create_at")
    parsed = with_json(insert_changes(msgs), fields)
    return settled_if(parsed, M.is_json_object(F.col("_json")), *map(F.col, id_columns(msgs)),
                      *(F.col(f"_json.{f}").alias(f) for f in fields))


def nested_params(bodies: DataFrame, body_col: str = "request_body") -> DataFrame:
    """One row per parameter entry of each body, by the two-level ``& = @`` grammar.

    Plain entries give ``(key, null, value)``; nested entries give one
    ``(key, sub_key, value)`` row per inner pair. The last duplicate wins at both
    levels, and a repeated outer key replaces the whole entry.
    """
    ids = id_columns(bodies, body_col)
    entries = top_level_params(bodies, body_col)
    parts = F.when(F.col("nested"), last_tokens(java_split(F.col("token"), "@"))).otherwise(F.array(F.lit(None).cast("string")))
    part, at = F.col("part"), F.instr("part", "=")
    inner = F.when(at == 0, MISSING).otherwise(F.coalesce(F.nullif(F.substr(part, at + 1), F.lit("")), F.lit(MISSING)))
    return entries.select(*ids, "key", "value", F.explode(parts).alias("part")).select(
        *ids, "key", F.substring_index(part, "=", 1).alias("sub_key"), F.coalesce("value", inner).alias("value"))


def top_level_params(bodies: DataFrame, body_col: str = "request_body") -> DataFrame:
    """``key, token, nested, value`` of each top-level parameter; ``value`` is null for nested ones.

    Tokens become rows before they are read, which compiled code does much faster than array functions.
    """
    ids = id_columns(bodies, body_col)
    tokens = bodies.select(*ids, F.explode(param_tokens(F.col(body_col))).alias("token"))
    # Trailing "=" don't count; an "=" left in the value makes the parameter nested.
    core = F.when(F.endswith("token", F.lit("=")), F.rtrim("token", F.lit("="))).otherwise(F.col("token"))
    cut = tokens.select(*ids, "token", core.alias("core")).select(*ids, "token", "core", F.instr("core", "=").alias("at"))
    value = F.when(F.col("at") == 0, MISSING).otherwise(F.substr("core", F.col("at") + 1))
    read = cut.select(*ids, "token", F.substring_index("core", "=", 1).alias("key"), value.alias("text"))
    nested = F.contains("text", F.lit("="))
    return read.select(*ids, "key", "token", nested.alias("nested"), F.when(~nested, F.col("text")).alias("value"))


def flat_params(bodies: DataFrame, body_col: str = "request_body") -> DataFrame:
    """One row per distinct key of each body, cutting every token at its first ``=``."""
    ids = id_columns(bodies, body_col)
    return bodies.select(*ids, F.inline(dedup_last(flat_param_entries(F.col(body_col)))))


#: Parameters the app-event columns read, and how each output column is found.
APP_PARAM_KEYS = ("device_token", "dmuser", "time", "dmch", "dmalog", "post_id", "atype")


def app_param_values() -> dict[str, Column]:
    """The six app-event values, from columns made by :func:`with_located_params`."""
    return {
        "device_token": value_of("device_token"),
        "dmuser": value_of("dmuser"),
        "time": value_of("time"),
        "page": nested_value_of("dmch", "dmch"),
        "post_id": nested_value_of("dmalog", "post_id"),
        "atype": nested_value_of("dmalog", "atype"),
    }


def with_located_params(df: DataFrame, body: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the located tokens of :data:`APP_PARAM_KEYS` in ``body``."""
    located = locate_params(body, APP_PARAM_KEYS)
    return df.select(*keep, *(c.alias(n) for n, c in located.items()))


def param_columns(bodies: DataFrame, body_col: str = "request_body") -> DataFrame:
    """Top-level ``device_token``, ``dmuser`` and ``time``; ``-`` when absent."""
    ids = id_columns(bodies, body_col)
    p = app_param_values()
    located = with_located_params(bodies, F.col(body_col), ids)
    return settled(located.select(*ids, *(p[c].alias(c) for c in ("device_token", "dmuser", "time"))))


def nested_param_columns(bodies: DataFrame, body_col: str = "request_body") -> DataFrame:
    """``page`` (dmch/dmch), ``post_id`` and ``atype`` (dmalog/...), with the fallback rule."""
    ids = id_columns(bodies, body_col)
    p = app_param_values()
    located = with_located_params(bodies, F.col(body_col), ids)
    return settled(located.select(*ids, *(p[c].alias(c) for c in ("page", "post_id", "atype"))))


def epoch_times(bodies: DataFrame, tz: str = "UTC", body_col: str = "request_body") -> DataFrame:
    """The raw ``time`` parameter and its lenient epoch-second text (``-`` if unreadable)."""
    ids = id_columns(bodies, body_col)
    looked_up = bodies.select(*ids, body_lookup(F.col(body_col), "time").alias("time_text"))
    return settled(looked_up.select(*ids, "time_text", epoch_text(F.col("time_text"), tz).alias("epoch_time")))
