"""Column functions: JVM-side expressions shared by the operators."""

from layercake.functions.conform import conform, for_date
from layercake.functions.dates import add_days, day_before, is_iso_date, require_date
from layercake.functions.ratios import half_up_ratio
from layercake.functions.status import is_cancelled, is_paid, rejection_reason
from layercake.functions.times import format_timestamp, parse_timestamp

__all__ = [
    "conform", "for_date", "add_days", "day_before", "is_iso_date", "require_date", "half_up_ratio",
    "is_cancelled", "is_paid", "rejection_reason", "format_timestamp", "parse_timestamp",
]
