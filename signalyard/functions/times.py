"""Timestamp parsing and calendar bucketing that do not depend on the
session time zone.

Record times arrive as UTC wall-clock text.  A text is a valid time when,
after trimming Unicode white space and collapsing inner white-space runs to
one space, it reads ``year-month-day hour:minute:second`` with a four-digit
year and one- or two-digit other fields, and names a real date and time
(second at most 59).  Everything else parses to NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.text import WHITESPACE_CLASS, trim_unicode

# Shape of an accepted time text once white space is normalised.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

# Lenient field widths; the strict resolver rejects impossible dates and times.
_TIME_FORMAT = "yyyy-M-d H:m:s xx"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_time_text(c: str | Column) -> Column:
    """Trim Unicode white space and collapse inner runs to a single space."""
    return F.regexp_replace(trim_unicode(c), WHITESPACE_CLASS + "+", " ")


# Zero-padded form without surrounding white space, the common case.
CANONICAL_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _canonical_instant(text: Column) -> Column:
    """Timestamp of a canonical ``yyyy-MM-dd HH:mm:ss`` text, NULL for an impossible date
    or time.  The ``Z`` keeps the session time zone out of the cast."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def parse_utc_time(c: str | Column) -> Column:
    """Parse a UTC time text to a timestamp, NULL when it is not a valid time.

    Canonical texts are cast, which is fast; the rest are normalised and
    parsed by the strict formatter, whose explicit ``+0000`` offset makes the
    result independent of ``spark.sql.session.timeZone``.
    """
    raw = _col(c)
    text = normalize_time_text(raw)
    general = F.when(
        text.rlike(TIME_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(_TIME_FORMAT)),
    )
    return F.when(raw.rlike(CANONICAL_SHAPE), _canonical_instant(raw)).otherwise(general)


def is_valid_time(c: str | Column) -> Column:
    """TRUE when the text parses as a valid time, FALSE otherwise (never NULL)."""
    return parse_utc_time(c).isNotNull()


def local_date(ts: str | Column, tz: str) -> Column:
    """Calendar date of an instant in time zone ``tz``.

    The instant is shifted by the zone's offset once and its days since 1970 are
    counted, so the session setting plays no part.
    """
    seconds = F.unix_seconds(F.from_utc_timestamp(_col(ts), tz))
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))


def local_month(ts: str | Column, tz: str) -> Column:
    """First day of the calendar month of an instant in time zone ``tz``."""
    return F.trunc(local_date(ts, tz), "month")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return local_date(ts, "UTC")


def timestamp_literal(value: str | int | _dt.datetime) -> Column:
    """A timestamp literal for an instant.

    Accepts microseconds since the epoch, an aware datetime, a naive datetime
    taken as UTC, or text ``yyyy-MM-dd HH:mm:ss`` taken as UTC.
    """
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
        return F.to_timestamp(F.lit(text + " +0000"), "yyyy-MM-dd HH:mm:ss.SSSSSS xx")
    return F.to_timestamp(F.lit(str(value) + " +0000"), "yyyy-MM-dd HH:mm:ss xx")


def date_literal(value: str | _dt.date) -> Column:
    """A DATE literal from a date or ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.to_date(F.lit(str(value)))
