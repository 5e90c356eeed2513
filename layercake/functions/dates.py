"""Load-day helpers. Load days are ``yyyy-MM-dd`` text throughout the warehouse."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def is_iso_date(text: str) -> bool:
    if not isinstance(text, str) or not _ISO_DAY.match(text):
        return False
    try:
        _dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def require_date(dt: str | None, *, default_yesterday: bool = False) -> str:
    """Validate a run date; ``None`` means yesterday when ``default_yesterday``."""
    if dt is None and default_yesterday:
        return (_dt.date.today() - _dt.timedelta(days=1)).isoformat()
    if not is_iso_date(dt):
        raise ValueError(f"not a real yyyy-MM-dd date: {dt!r}")
    return dt


def shift_day(dt: str, days: int) -> str:
    """Driver-side day arithmetic on a validated parameter."""
    return (_dt.date.fromisoformat(dt) + _dt.timedelta(days=days)).isoformat()


def add_days(day: Column | str, days: int) -> Column:
    """Day text plus ``days`` days, as day text."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_format(F.date_add(F.to_date(col), days), "yyyy-MM-dd")


def day_before(day: Column | str) -> Column:
    return add_days(day, -1)
