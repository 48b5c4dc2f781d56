"""Instants parsed from ISO-8601 text and calendar parts taken in UTC.

Everything here is independent of ``spark.sql.session.timeZone``: offsets in the
text decide the instant, and days and months are cut from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with milliseconds and a zone written as Z or ±HH:MM,
# e.g. 2024-05-01T12:00:00.000Z or 2024-05-01T09:00:00.000-03:00.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """The instant written in ``text``, or null for text that is not a valid
    ISO-8601 date-time (impossible dates and times, other layouts, empty).
    Never raises, also under ANSI mode."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_INSTANT_PATTERN))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """UTC calendar month of an instant as 'yyyy-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a double; null if either is null."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(_MICROS_PER_HOUR))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(float(_MICROS_PER_SECOND))).cast("bigint")
