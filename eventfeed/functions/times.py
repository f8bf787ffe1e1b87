"""Lenient date-time parsing and epoch helpers, as built-in Spark expressions.

App logs write their event time as ``yyyy-MM-dd HH:mm:ss`` local text without a
zone. Senders are sloppy, so the reading is lenient in the classic
``SimpleDateFormat`` way: one-digit fields are fine, out-of-range fields roll
over into the next unit (30 February is 1 March, month 0 is the previous
December, hour 25 is the next day) and anything after the seconds is ignored.
Text that does not start with six digit runs separated by ``-``, one space and
``:`` cannot be read and becomes ``-``.

The calendar arithmetic is plain integer math (days from a civil date), which
stays inside whole-stage code generation and does not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventfeed.functions.params import MISSING

#: Leading ``year-month-day hour:minute:second`` digit runs of a lenient event time.
LENIENT_TIME_PREFIX = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"

#: Integer text accepted as epoch seconds by the feed analytics.
EPOCH_TEXT = r"^-?[0-9]{1,18}\z"

_SECONDS_PER_DAY = 86400


def _fields(text: Column) -> list[Column]:
    """The six leading digit runs of ``text`` as bigints (nulls when absent).

    Leading zeros don't count; numbers of more than 9 digits are treated as unreadable rather than overflowing.
    """
    parts = F.split(F.regexp_extract(text, LENIENT_TIME_PREFIX, 0), "[- :]", -1)
    out = []
    for i in range(6):
        raw = F.regexp_replace(F.get(parts, i), "^0+(?=[0-9])", "")
        out.append(F.when(F.length(raw) <= 9, raw.try_cast("bigint")))
    return out


def days_from_civil(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date with ``month`` in 1..12."""
    y = year - F.when(month <= 2, 1).otherwise(0)
    era = F.floor(y / 400)
    yoe = y - era * 400
    mp = (month + 9) % 12  # March = 0 ... February = 11
    doy = F.floor((153 * mp + 2) / 5) + day - 1
    doe = yoe * 365 + F.floor(yoe / 4) - F.floor(yoe / 100) + doy
    return era * 146097 + doe - 719468


def lenient_local_seconds(text: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the local wall time in ``text``, or null."""
    year, month, day, hour, minute, second = _fields(text)
    month0 = month - 1
    norm_year = year + F.floor(month0 / 12)
    norm_month = F.pmod(month0, F.lit(12)) + 1
    days = days_from_civil(norm_year, norm_month, F.lit(1)) + day - 1
    # Unmatched text leaves the fields null, so the sum is null too.
    return days * _SECONDS_PER_DAY + hour * 3600 + minute * 60 + second


def lenient_epoch_seconds(text: Column, tz: str = "UTC") -> Column:
    """Epoch seconds (bigint) of lenient local time text read in zone ``tz``, or null."""
    local = lenient_local_seconds(text)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00", "ETC/UTC"):
        return local
    shifted = F.to_utc_timestamp(F.timestamp_seconds(local), F.lit(tz))
    return F.unix_seconds(shifted)


def epoch_text(text: Column, tz: str = "UTC") -> Column:
    """Lenient event time as decimal epoch-second text, ``-`` when unreadable."""
    return F.coalesce(lenient_epoch_seconds(text, tz).cast("string"), F.lit(MISSING))


def counting_seconds(text: Column) -> Column:
    """Epoch seconds of integer text (optional ``-``, 1 to 18 digits), else null."""
    return F.when(text.rlike(EPOCH_TEXT), text.try_cast("bigint"))


#: Epoch seconds of the years 1 to 9999, which dates and timestamps can hold.
CALENDAR_SECONDS = (-62135596800, 253402300799)


def calendar_seconds(text: Column) -> Column:
    """Like :func:`counting_seconds`, but null for times outside the years 1 to 9999."""
    seconds = counting_seconds(text)
    return F.when(seconds.between(*CALENDAR_SECONDS), seconds)


def utc_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
