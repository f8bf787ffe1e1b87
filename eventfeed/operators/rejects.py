"""Quarantine for routed messages that cannot be parsed.

A message routed to the click branch must be a JSON object with a string
``request_body``; one routed to the apply branch must be a JSON object. Instead
of failing a whole batch over one bad message, the feed leaves such messages
out and this operator reports them, one row per (message, branch), with a
reason: ``invalid_json`` or ``no_body``. Messages that route nowhere are noise,
not rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeed.functions import messages as M
from eventfeed.operators.parsing import id_columns

REJECT_COLUMNS = ("branch", "reason", "message")


class RejectedMessages(ValueError):
    """Raised when a batch holds unparsable routed messages and quarantine is off."""


def message_rejects(msgs: DataFrame) -> DataFrame:
    """Id columns plus ``branch``, ``reason`` and the ``message`` text unchanged."""
    ids = id_columns(msgs)
    message = F.col("message")
    routed = msgs.select(
        *ids, "message", M.is_app_log(message).alias("_app"), M.is_insert(message).alias("_ins")
    ).filter(F.col("_app") | F.col("_ins"))
    parsed = routed.select(*ids, "message", "_app", "_ins",
                           M.json_fields(message, ("request_body",)).alias("_json"))
    valid = M.is_json_object(F.col("_json"))

    def reject(branch: str, reason: str):
        return F.struct(F.lit(branch).alias("branch"), F.lit(reason).alias("reason"))

    reasons = F.array_compact(F.array(
        F.when(F.col("_app") & ~valid, reject("click", "invalid_json")),
        F.when(F.col("_app") & valid & F.col("_json.request_body").isNull(), reject("click", "no_body")),
        F.when(F.col("_ins") & ~valid, reject("apply", "invalid_json")),
    ))
    return parsed.select(*ids, "message", F.inline(reasons)).select(*ids, *REJECT_COLUMNS)


def write_rejects(rejects: DataFrame, path: str, mode: str = "append") -> None:
    """Store rejected messages apart from the feed, as Parquet under ``path``."""
    rejects.write.mode(mode).parquet(path)


def fail_on_rejects(rejects: DataFrame, sample: int = 5) -> None:
    """Raise :class:`RejectedMessages` when ``rejects`` is not empty.

    For jobs that prefer to stop on bad input rather than quarantine it. Only a
    few examples travel to the driver for the error message.
    """
    examples = rejects.select(*REJECT_COLUMNS).limit(sample).collect()
    if examples:
        shown = "; ".join(f"{r.branch}/{r.reason}: {r.message[:80]!r}" for r in examples)
        raise RejectedMessages(f"unparsable routed messages, e.g. {shown}")
