"""Column expressions for the request-body parameter grammar.

App logs carry their parameters as ``&``-joined ``key=value`` tokens, and a few
parameters nest a second level of ``@``-joined pairs (``dmch=/p@pn=1@city=sz``).
Everything here is a built-in Spark expression, so the parsing runs inside the
JVM, column-at-a-time, and works the same on batch and streaming DataFrames.

Splitting follows Java's ``String.split`` (the convention the senders' logs were
written against): trailing empty pieces are dropped, an empty string is one empty
piece, and a string made only of delimiters has no pieces. Nothing is URL-decoded
or trimmed.

Two parses exist:

* the *nested* parse (:func:`param_entries`): a token with exactly one value
  piece is plain, a token whose ``=``-split has three or more pieces becomes a
  map built from the whole token split on ``@``;
* the *flat* parse (:func:`flat_param_entries`): every token is cut at its
  first ``=``.

Both keep an ordered array of entries; a later duplicate key wins, which the
lookups implement by taking the last match rather than building a map.

The app-event columns need only a handful of named parameters, so
:func:`body_lookup` and :func:`body_nested_lookup` read them straight from the
body text with substring searches: the last token whose key matches, then its
shape (an ``=`` left once trailing ones are ignored) decides plain or nested.
They follow exactly the same rules as the array parse, but compile to a few
code-generated byte searches per row instead of interpreted lambdas.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marker written for a missing or empty parameter value.
MISSING = "-"


def named(value: Column, read: Callable[[Column], Column]) -> Column:
    """``read(value)``, with ``value`` worked out once however often ``read`` uses it."""
    return F.get(F.transform(F.array(value), read), F.lit(0))


def java_split(col: Column, delim: str) -> Column:
    """Split ``col`` on the single character ``delim`` like Java's ``split``.

    Trailing empty pieces are dropped, ``""`` gives ``[""]`` and a string made
    only of delimiters gives ``[]``. Null stays null.
    """
    trimmed = F.rtrim(col, F.lit(delim))
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, "\\" + delim if not delim.isalnum() else delim, -1))
    )


def _dash_if_empty(col: Column) -> Column:
    return F.when(col == "", F.lit(MISSING)).otherwise(col)


def _sub_entries(token: Column) -> Column:
    """``@``-pairs of a nested token, each cut at its first ``=``."""

    def pair(part: Column) -> Column:
        pos = F.instr(part, "=")
        return F.struct(
            F.substring_index(part, "=", 1).alias("key"),
            F.when(pos == 0, F.lit(MISSING))
            .otherwise(_dash_if_empty(F.substr(part, pos + 1)))
            .alias("value"),
        )

    return F.transform(java_split(token, "@"), pair)


def param_entries(body: Column) -> Column:
    """Nested parse of a request body into ``array<struct<key, value, sub>>``.

    Exactly one of ``value`` (plain entry) and ``sub`` (nested entry, an array of
    ``struct<key, value>``) is set. Duplicates are kept in order; use the
    lookups, or :func:`dedup_last`, to apply "last one wins".
    """

    def entry(token: Column) -> Column:
        return named(java_split(token, "="), lambda pieces: F.struct(
            F.get(pieces, 0).alias("key"),
            F.when(F.size(pieces) == 1, F.lit(MISSING)).when(F.size(pieces) == 2, F.get(pieces, 1)).alias("value"),
            F.when(F.size(pieces) >= 3, _sub_entries(token)).alias("sub"),
        ))

    entries = F.transform(java_split(body, "&"), entry)
    # A token such as "=" splits into no pieces and is skipped.
    return F.filter(entries, lambda e: e["key"].isNotNull())


def flat_param_entries(body: Column) -> Column:
    """Flat parse of a request body into ``array<struct<key, value>>``.

    Each token is cut at its first ``=``; no ``=`` or an empty rest gives ``-``.
    Trailing ``=`` and ``@`` stay in the value, and the token ``=`` gives key ``""``.
    """

    def entry(token: Column) -> Column:
        pos = F.instr(token, "=")
        return F.struct(
            F.substring_index(token, "=", 1).alias("key"),
            F.when(pos == 0, F.lit(MISSING))
            .otherwise(_dash_if_empty(F.substr(token, pos + 1)))
            .alias("value"),
        )

    return F.transform(java_split(body, "&"), entry)


def dedup_last(entries: Column) -> Column:
    """Keep only the last entry of each key, preserving the order of survivors.

    Repeated keys are rare, so an array without them is returned as it is after
    one hash-based distinct check; only the others pay for the pairwise scan.
    """
    def last(entries: Column, keys: Column) -> Column:
        def last_of_its_key(e: Column, i: Column) -> Column:
            return ~F.array_contains(F.slice(keys, i + 2, F.size(keys) - i - 1), e["key"])

        unique = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.when(unique, entries).otherwise(F.filter(entries, last_of_its_key))

    return named(entries, lambda found: named(found["key"], lambda keys: last(found, keys)))


def last_tokens(tokens: Column) -> Column:
    """The ``key=value`` tokens of an array whose key doesn't come again after them."""
    def last(found: Column, keys: Column) -> Column:
        comes_again = lambda i: F.array_contains(F.slice(keys, i + 2, F.size(keys) - i - 1), F.get(keys, i))
        return (F.when(F.size(F.array_distinct(keys)) == F.size(keys), found)
                .otherwise(F.filter(found, lambda token, i: ~comes_again(i))))

    key = lambda token: F.substring_index(token, "=", 1)
    return named(tokens, lambda found: named(F.transform(found, key), lambda keys: last(found, keys)))


def param_tokens(body: Column) -> Column:
    """The tokens of a request body that count: each key's last one. Those of ``=`` only have no key."""
    has_key = lambda token: ~token.startswith("=") | (F.rtrim(token, F.lit("=")) != "")
    return last_tokens(F.filter(java_split(body, "&"), has_key))


def last_match(entries: Column, key: str) -> Column:
    """The last entry whose key equals ``key``, or null."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(-1))


def sub_map_json(sub: Column) -> Column:
    """A nested entry's pairs as compact JSON text, duplicates resolved, keys ascending."""
    return F.to_json(F.map_from_entries(F.array_sort(dedup_last(sub))))


def lookup(entries: Column, key: str) -> Column:
    """Top-level lookup: ``-`` when absent, the value when plain, JSON text when nested."""
    e = last_match(entries, key)
    return F.coalesce(e["value"], sub_map_json(e["sub"]), F.lit(MISSING))


def nested_lookup(entries: Column, location: str, key: str) -> Column:
    """Lookup of ``key`` inside the nested parameter ``location``.

    An absent location gives ``-``. A nested location gives its inner value, or
    ``-`` without any fallback. A location that is a plain string falls back to
    the top-level lookup of ``key``, so ``dmalog=-&post_id=9`` yields ``9``.
    """
    loc = last_match(entries, location)
    inner = last_match(loc["sub"], key)
    return (
        F.when(loc.isNull(), F.lit(MISSING))
        .when(loc["sub"].isNotNull(), F.coalesce(inner["value"], F.lit(MISSING)))
        .otherwise(lookup(entries, key))
    )


def _last_value(text: Column, key: str, delim: str) -> tuple[Column, Column]:
    """Locate the last ``delim``-separated token of ``text`` whose key is ``key``.

    Returns ``(found, rest)``: whether such a token exists, and the text after
    its first ``=`` (null for a bare ``key`` token). Wrapping the text in
    delimiters turns "token with this key" into the substrings ``<d>key=`` and
    ``<d>key<d>``; the later of the two is the one with the shorter suffix.
    """
    wrapped = F.concat(F.lit(delim), text, F.lit(delim))
    with_value, bare = f"{delim}{key}=", f"{delim}{key}{delim}"
    has_value, has_bare = wrapped.contains(with_value), wrapped.contains(bare)
    after_value = F.substring_index(wrapped, with_value, -1)
    after_bare = F.substring_index(wrapped, bare, -1)
    value_is_last = has_value & (~has_bare | (F.length(after_value) < F.length(after_bare)))
    rest = F.when(value_is_last, F.substring_index(after_value, delim, 1))
    return has_value | has_bare, rest


def value_from_parts(found: Column, rest: Column, key: str) -> Column:
    """Top-level value from a located token (see :func:`_last_value`).

    ``key=v`` (trailing ``=`` ignored) is plain; a value that still holds an
    ``=`` makes the token nested, returned as JSON text like :func:`lookup`.
    """
    core = F.rtrim(rest, F.lit("="))
    return (F.when(~found, F.lit(MISSING))
            .when(core.contains("="), sub_map_json(_sub_entries(F.concat(F.lit(key + "="), rest))))
            .otherwise(F.coalesce(F.nullif(core, F.lit("")), F.lit(MISSING))))


def nested_value_from_parts(found: Column, rest: Column, location: str, key: str, fallback: Column) -> Column:
    """Value of ``key`` inside a located ``location`` token; ``fallback`` when it is plain."""
    inner_found, inner_rest = _last_value(F.concat(F.lit(location + "="), rest), key, "@")
    inner = F.when(inner_found, F.coalesce(F.nullif(inner_rest, F.lit("")), F.lit(MISSING))).otherwise(F.lit(MISSING))
    return (F.when(~found, F.lit(MISSING))
            .when(F.rtrim(rest, F.lit("=")).contains("="), inner)
            .otherwise(fallback))


def body_lookup(body: Column, key: str) -> Column:
    """Top-level lookup on the body text; same result as :func:`lookup` on its entries."""
    return value_from_parts(*_last_value(body, key, "&"), key)


def body_nested_lookup(body: Column, location: str, key: str) -> Column:
    """Nested lookup on the body text; same result as :func:`nested_lookup` on its entries."""
    return nested_value_from_parts(*_last_value(body, location, "&"), location, key, body_lookup(body, key))


def locate_params(body: Column, keys: tuple[str, ...]) -> dict[str, Column]:
    """``_found_<key>`` and ``_rest_<key>`` columns locating each key's last token.

    Select these in one projection and build values from them in the next, so
    each search runs once per row however many values use it.
    """
    out = {}
    for key in keys:
        found, rest = _last_value(body, key, "&")
        out[f"_found_{key}"] = found
        out[f"_rest_{key}"] = rest
    return out


def value_of(key: str) -> Column:
    """Top-level value from columns made by :func:`locate_params`."""
    return value_from_parts(F.col(f"_found_{key}"), F.col(f"_rest_{key}"), key)


def nested_value_of(location: str, key: str) -> Column:
    """Nested value from columns made by :func:`locate_params` (both keys located)."""
    return nested_value_from_parts(F.col(f"_found_{location}"), F.col(f"_rest_{location}"), location, key,
                                   value_of(key))
