"""Time parsing and display as native Column expressions.

Dirty text times are matched with one anchored regular expression and
assembled with ``try_make_timestamp``, so impossible dates become NULL
instead of failing the job.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ergwire.functions.text import bind

# Stored publication text: date, space or 'T', time, optional 1-6 digit
# fraction, optional zone 'Z' or +HH:MM / -HH:MM.
STORED_TIME = (
    r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?"
    r"(?:(Z)|([+-])(\d{2}):(\d{2}))?\z"
)

# Feed dates, RFC 822: optional weekday, day, English month, year, time, zone.
RFC822_TIME = (
    r"^(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), ?)?(\d{1,2}) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{4}) "
    r"(\d{2}):(\d{2}):(\d{2}) ([+-]\d{4}|UT|GMT|Z|EST|EDT|PST)\z"
)

# Feed dates, ISO 8601 with a required zone.
ISO_FEED_TIME = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:(Z)|([+-])(\d{2}):(\d{2}))\z"

# Named zones accepted in feed dates, as fixed offsets in minutes.
NAMED_ZONE_MINUTES = {"UT": 0, "GMT": 0, "Z": 0, "EST": -300, "EDT": -240, "PST": -480}

MONTH_NUMBERS = {
    "Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6,
    "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12,
}

EASTERN_ZONE = "America/New_York"


def _matched(text: Column, pattern: str, body: Callable[..., Column]) -> Column:
    """``body`` of the pattern's groups, '' for one that took no part; NULL where the text does not match.

    The text is matched once, however often ``body`` reads a group.
    """
    groups = re.compile(pattern.replace(r"\z", "$")).groups
    fields = F.split(F.regexp_replace(text, pattern, ",".join(f"${at + 1}" for at in range(groups))), ",", -1)
    return F.when(text.rlike(pattern), bind(fields, lambda parts: body(*[F.get(parts, at) for at in range(groups)])))


def _int(text: Column) -> Column:
    return F.when(text == "", F.lit(None)).otherwise(text.cast("int"))


def _shift_minutes(ts: Column, minutes: Column) -> Column:
    """UTC instant of a wall time given its offset from UTC in minutes."""
    return F.timestamp_micros(F.unix_micros(ts) - minutes.cast("long") * F.lit(60_000_000))


def _assemble(y, mo, d, h, mi, s_decimal) -> Column:
    return F.try_make_timestamp(y, mo, d, h, mi, s_decimal, F.lit("UTC"))


def _offset_minutes(sign: Column, hours: Column, minutes: Column) -> Column:
    """Minutes of an offset such as -05:30, 0 without one, NULL for an impossible one."""
    hours, minutes = _int(hours), _int(minutes)
    size = F.when((hours < 24) & (minutes < 60), hours * 60 + minutes)
    return F.when(sign == "", F.lit(0)).when(sign == "-", -size).otherwise(size)


def _instant(y, mo, d, h, mi, s_decimal, offset) -> Column:
    """UTC instant of a wall time and its offset; NULL for an impossible time."""
    possible = (h < 24) & (mi < 60) & (s_decimal < 60)
    return F.when(possible, _shift_minutes(_assemble(y, mo, d, h, mi, s_decimal), offset))


def stored_time_to_utc(text: Column) -> Column:
    """Stored publication text to a UTC timestamp; junk and impossible times give NULL.

    Naive times are taken as UTC; zoned times are converted. Microseconds
    are kept.
    """

    def instant(y, mo, d, h, mi, s, fraction, _, sign, off_h, off_m):
        seconds = F.concat(s, F.lit("."), F.rpad(fraction, 6, "0")).cast("decimal(8,6)")
        return _instant(*map(_int, (y, mo, d, h, mi)), seconds, _offset_minutes(sign, off_h, off_m))

    return _matched(text, STORED_TIME, instant)


def _month_number(name: Column) -> Column:
    expr = None
    for abbr, num in MONTH_NUMBERS.items():
        expr = (F.when(name == abbr, F.lit(num)) if expr is None else expr.when(name == abbr, F.lit(num)))
    return expr


def _zone_minutes(zone: Column) -> Column:
    numeric = zone.rlike(r"^[+-]\d{4}$")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.substring(zone, 2, 2).cast("int")
    mm = F.substring(zone, 4, 2).cast("int")
    named = None
    for name, minutes in NAMED_ZONE_MINUTES.items():
        named = (F.when(zone == name, F.lit(minutes)) if named is None else named.when(zone == name, F.lit(minutes)))
    return F.when(numeric & (mm < 60), sign * (hh * 60 + mm)).otherwise(named)


def rfc822_to_utc(text: Column) -> Column:
    def instant(d, month, y, h, mi, s, zone):
        return _instant(_int(y), _month_number(month), *map(_int, (d, h, mi)), s.cast("decimal(8,6)"), _zone_minutes(zone))

    return _matched(text, RFC822_TIME, instant)


def iso_feed_to_utc(text: Column) -> Column:
    def instant(y, mo, d, h, mi, s, _, sign, off_h, off_m):
        return _instant(*map(_int, (y, mo, d, h, mi)), s.cast("decimal(8,6)"), _offset_minutes(sign, off_h, off_m))

    return _matched(text, ISO_FEED_TIME, instant)


def feed_time_to_utc(text: Column) -> Column:
    """A feed entry's date text (RFC 822 or ISO 8601 with zone) to UTC, else NULL."""
    return F.coalesce(rfc822_to_utc(text), iso_feed_to_utc(text))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)


def eastern_display(ts: Column) -> Column:
    """A UTC instant as US Eastern wall time 'yyyy-MM-dd HH:mm'; NULL gives ''."""
    return F.coalesce(
        F.date_format(F.from_utc_timestamp(ts, EASTERN_ZONE), "yyyy-MM-dd HH:mm"), F.lit("")
    )


def stored_time_text(ts: Column) -> Column:
    """The stored text form of a UTC time: 'YYYY-MM-DD HH:MM:SS.ffffff+00:00'."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def iso_utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00' for a UTC time."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
