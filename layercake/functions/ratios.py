"""Exact ratios of summed measures, rounded half up.

Dividing decimals first and rounding afterwards rounds twice, which can move a
result by one unit in the last place. Here the quotient is computed once, in
integers: ``round_half_up(n / d, s) = sign(n) * ((2 * |n| * 10^s + d) div (2 * d))``,
with ``n`` taken in its smallest unit (cents for money).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative integral decimals."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def half_up_ratio(numerator: Column, denominator: Column, *, numerator_scale: int,
                  scale: int, precision: int) -> Column:
    """``numerator / denominator`` as ``DECIMAL(precision, scale)``, rounded half up.

    ``numerator`` is a decimal or integer with ``numerator_scale`` places and
    ``denominator`` a count. NULL when either is NULL or the divisor is 0.
    """
    if scale < numerator_scale:
        raise ValueError("result scale must not be below the numerator's scale")
    units = (numerator * F.lit(10 ** numerator_scale)).cast(_WIDE)
    d = denominator.cast(_WIDE)
    a = F.abs(units) * F.lit(2 * 10 ** (scale - numerator_scale)).cast(_WIDE) + d
    q = _int_div(a, d * F.lit(2).cast(_WIDE))
    signed = F.when(units < 0, -q).otherwise(q)
    value = (signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)
