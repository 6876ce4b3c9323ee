"""Date handling shared by every job.

Social-network dates arrive as text such as ``Tue Jan 30 20:19:24 +0000 2024``.
Only that exact shape with the UTC offset ``+0000`` is accepted; anything else
is treated as unreadable. Unreadable dates become the sentinel
``0001-01-01`` where a stored table needs a value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored in place of an unknown date.
SENTINEL_DATE = _dt.date(1, 1, 1)
SENTINEL_TEXT = "0001-01-01"


def sentinel_date() -> Column:
    """The unknown-date sentinel as a DATE literal."""
    return F.lit(SENTINEL_TEXT).cast("date")

# English weekday and month abbreviations, day, time, the UTC offset, year.
SOCIAL_DATE_REGEX = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"\d{1,2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$"
)
# The weekday is cut off before parsing and not checked against the date.
SOCIAL_PARSE_PATTERN = "MMM d HH:mm:ss Z yyyy"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def social_timestamp(c: Column | str) -> Column:
    """The instant a social date text names, or NULL when it is unreadable.

    The offset is parsed, so the result does not depend on the session time zone.
    """
    c = _col(c)
    return F.when(
        c.rlike(SOCIAL_DATE_REGEX),
        F.try_to_timestamp(F.substring(c, 5, 64), F.lit(SOCIAL_PARSE_PATTERN)),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def social_date(c: Column | str, sentinel: bool = True) -> Column:
    """The UTC date of a social date text; the sentinel (or NULL) when unreadable."""
    d = utc_date(social_timestamp(c))
    return F.coalesce(d, sentinel_date()) if sentinel else d


def days_between(as_of: _dt.date | str | Column, c: Column | str) -> Column:
    """Whole days from a date column to ``as_of``, a date or a date column (negative for later dates)."""
    return F.datediff(as_of if isinstance(as_of, Column) else F.lit(to_date(as_of)), _col(c))


def to_date(value: _dt.date | str) -> _dt.date:
    """A date from a date, datetime or ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
