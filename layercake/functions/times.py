"""Parsing and printing of order times.

Delivered times are text. A text is a time only if, after trimming blanks, it
reads ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1 to 6 digits and
names a real calendar date and time; anything else (a ``T`` separator,
slashes, a bare date, a compact form, 30 February, empty text) becomes NULL.
The result is a ``TIMESTAMP_NTZ``: delivered times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: date, one space, time, optional 1-6 digit fraction.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def parse_timestamp(text: Column | str) -> Column:
    """Text to ``TIMESTAMP_NTZ``; NULL when the text is not a valid time.

    The layout is checked with a regular expression, and the calendar check is
    left to ``try_cast``, which refuses 30 February or hour 24 instead of
    rolling them over and never fails the job under ANSI mode.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(TIME_PATTERN), trimmed.try_cast("timestamp_ntz"))


def format_timestamp(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, plus ``.fraction`` without trailing zeros when non-zero."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("string")
