"""A slow, obviously-correct Python model of the feed rules, used only by tests.

Each function handles one message or one body at a time with plain Python, so
the Spark expressions in the library can be checked against it row by row.
"""

from __future__ import annotations

import calendar
import json
import re

MISSING = "-"


def java_split(s: str, d: str) -> list[str]:
    """Java ``String.split`` for a one-character literal delimiter."""
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def nested_entries(body: str) -> list[tuple[str, object]]:
    """Ordered (key, value) entries; value is a str or a list of (key, value) pairs."""
    out = []
    for token in java_split(body, "&"):
        pieces = java_split(token, "=")
        if len(pieces) == 0:
            continue
        if len(pieces) == 1:
            out.append((pieces[0], MISSING))
        elif len(pieces) == 2:
            out.append((pieces[0], pieces[1]))
        else:
            sub = []
            for part in java_split(token, "@"):
                if "=" in part:
                    k, v = part.split("=", 1)
                else:
                    k, v = part, ""
                sub.append((k, v if v != "" else MISSING))
            out.append((pieces[0], sub))
    return out


def last_wins(entries):
    d = {}
    for k, v in entries:
        d.pop(k, None)
        d[k] = v
    return d


def nested_params(body: str) -> dict:
    return {k: (last_wins(v) if isinstance(v, list) else v) for k, v in last_wins(nested_entries(body)).items()}


def flat_params(body: str) -> dict:
    out = []
    for token in java_split(body, "&"):
        if "=" in token:
            k, v = token.split("=", 1)
        else:
            k, v = token, ""
        out.append((k, v if v != "" else MISSING))
    return last_wins(out)


def _as_text(v) -> str:
    if isinstance(v, dict):
        return json.dumps(dict(sorted(v.items())), separators=(",", ":"), ensure_ascii=False)
    return v


def lookup(params: dict, key: str) -> str:
    if key not in params:
        return MISSING
    return _as_text(params[key])


def nested_lookup(params: dict, location: str, key: str) -> str:
    if location not in params:
        return MISSING
    loc = params[location]
    if isinstance(loc, dict):
        return loc.get(key, MISSING)
    return lookup(params, key)


_TIME = re.compile(r"([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)")


def epoch_text(text: str, offset_seconds: int = 0) -> str:
    m = _TIME.match(text)
    if not m:
        return MISSING
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    y += (mo - 1) // 12
    mo = (mo - 1) % 12 + 1
    days = calendar.timegm((y, mo, 1, 0, 0, 0)) // 86400 + d - 1
    return str(days * 86400 + h * 3600 + mi * 60 + s - offset_seconds)


def _json_object(message):
    try:
        obj = json.loads(message)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _field_text(obj: dict, key: str):
    v = obj.get(key)
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def app_event(body: str) -> tuple:
    p = nested_params(body)
    return (
        lookup(p, "device_token"),
        lookup(p, "dmuser"),
        epoch_text(lookup(p, "time")),
        nested_lookup(p, "dmch", "dmch"),
        nested_lookup(p, "dmalog", "post_id"),
        nested_lookup(p, "dmalog", "atype"),
    )


def request_body(message):
    if message is None or "request_body" not in message:
        return None
    obj = _json_object(message)
    if obj is None or not isinstance(obj.get("request_body"), str):
        return None
    return obj["request_body"]


def feed_rows(message) -> list[tuple]:
    """Feed rows ``(uuid, user_id, post_id, click_or_apply, time)`` of one message."""
    rows = []
    if message is None:
        return rows
    body = request_body(message)
    if body is not None:
        uuid, user, time, _page, post, _atype = app_event(body)
        rows.append((uuid, user, post, "click", time))
    if "__action" in message and "INSERT" in message.upper():
        obj = _json_object(message)
        if obj is not None:
            rows.append(("-", _field_text(obj, "user_id"), _field_text(obj, "post_id"), "apply",
                         _field_text(obj, "create_at")))
    return rows
