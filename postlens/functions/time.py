"""Time column expressions over the feed's creation-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.schema import CREATED_AT_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def created_time(created_at: Column | str = "createdAt", fmt: str = CREATED_AT_FORMAT) -> Column:
    """Parse creation text such as ``Jan 5, 2016 1:30:00 PM`` as a UTC instant.

    English month abbreviations; any other shape, an invalid date or null gives
    null.  A zone suffix is appended before parsing so the result does not
    depend on the session time zone.
    """
    return F.try_to_timestamp(F.concat(_col(created_at), F.lit(" UTC")), F.lit(fmt + " VV"))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant, in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def day_prefix(created_at: Column | str = "createdAt", n: int = 9) -> Column:
    """First ``n`` characters of the creation text (the ranking's day bucket).

    This is text, never parsed: ``Jan 5, 20`` merges the same day of different
    years, and other date shapes form their own prefixes.
    """
    return F.substring(_col(created_at), 1, n)
