"""Routing tests and JSON field extraction for raw queue messages.

Routing is a substring test on the raw text, not a test of the topic or of a
JSON key: a message is an app log when it contains ``request_body`` and a
change record when it contains ``__action``. The two tests are independent, so a
message can take both branches, or neither. A change record becomes an apply
event when its upper-cased text contains ``INSERT`` anywhere; the value of
``__action`` is deliberately not read, matching how the feed has always been
produced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventfeed.functions.params import named

APP_LOG_MARKER = "request_body"
CHANGE_MARKER = "__action"
INSERT_MARKER = "INSERT"

#: Top-level message fields the feed reads, all as text. Numbers stay as they were
#: written and booleans become ``true``/``false``; the last duplicate wins.
FEED_FIELDS = ("request_body", "user_id", "post_id", "create_at")

#: Fields that only count with a value of one type. Those of the string fields whose
#: digits are kept (see below) may be numbers too.
TYPED_FIELDS = {"request_body": "STRING", "__table": "STRING", "id": "STRING", "__action": "STRING", "__ts": "BIGINT"}

#: A number after the name of a field whose digits are kept. Quotes inside JSON
#: strings are escaped, so this can't match within one.
WRITTEN_NUMBER = (r'("(?:user_id|post_id|create_at|status|id|__table|__action)"[ \t\r\n]*:[ \t\r\n]*)'
                  r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}])")

#: JSON reader options: strict quoting and numbers; text that can't be parsed gives null.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_utf8(value: Column) -> Column:
    """Payload bytes as text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def is_app_log(message: Column) -> Column:
    return message.contains(APP_LOG_MARKER)


def is_change(message: Column) -> Column:
    return message.contains(CHANGE_MARKER)


def is_insert(message: Column) -> Column:
    """Change record whose Unicode upper-cased text contains ``INSERT``."""
    return is_change(message) & F.upper(message).contains(INSERT_MARKER)


def json_fields(message: Column, fields: tuple[str, ...] = FEED_FIELDS, types: dict[str, str] = TYPED_FIELDS) -> Column:
    """Parse a message as one JSON object and read ``fields`` as text; null if it is anything else.

    Values of another type than ``types`` has for their field are null.

    The reader stops at the end of the first value, so the message is read as the
    first of two elements of an array: text after the object then breaks the array
    or adds to it.
    """
    kinds = ", ".join(f"`{f}`: {'variant' if f in types else 'string'}" for f in fields)
    text = F.when(is_change(message), F.regexp_replace(message, WRITTEN_NUMBER, '$1"$2"')).otherwise(message)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"1"}]')), f"array<struct<{kinds}, `_end`: string>>", JSON_OPTIONS)
    whole = lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))["_end"] == "1")
    read = lambda found: F.struct(*(_text(F.get(found, F.lit(0))[f], types.get(f)).alias(f) for f in fields))
    return named(elements, lambda found: F.when(whole(found), read(found)))


def _text(value: Column, kind: str | None) -> Column:
    return F.when(F.schema_of_variant(value) == kind, value.cast("string")) if kind else value


def is_json_object(parsed: Column) -> Column:
    """True when the message parsed as a JSON object."""
    return parsed.isNotNull()
