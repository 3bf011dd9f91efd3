"""Exact rounding of ratios.

Report figures such as "mean revenue per line, 2 places" are ratios of two
integers. Dividing in floating point first and rounding afterwards can land
on the wrong side of a tie (1.005 is stored as 1.00499...), so the ratio is
rounded with integer arithmetic on decimals and only the final value becomes
a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_quotient(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integral decimal a and positive b, exactly."""
    # Decimal division keeps six fractional digits and rounds the last one, so
    # the floor can be one too high when a / b lies just below an integer.
    # One exact multiply-and-compare corrects it.
    approx = F.floor(a / b).cast("long")
    return F.when(approx.cast(_WIDE) * b > a, approx - 1).otherwise(approx)


def rounded_ratio(num, den, places: int = 2, half_even: bool = False) -> Column:
    """``num / den`` rounded to ``places`` decimals, as a double.

    ``num`` and ``den`` must hold integral values (bigint, int or a decimal
    of scale 0). Half-up (away from zero on a tie) unless ``half_even``.
    Null when either side is null or ``den`` is 0.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    scale = 10**places
    an = F.abs(n) * F.lit(scale).cast(_WIDE)
    ad = F.abs(d)
    safe_ad = F.when(ad == 0, F.lit(1).cast(_WIDE)).otherwise(ad)
    quotient = _floor_quotient(an, safe_ad)
    twice = (an - quotient.cast(_WIDE) * safe_ad) * 2
    if half_even:
        bump = F.when(twice > safe_ad, 1).when((twice == safe_ad) & (quotient % 2 == 1), 1).otherwise(0)
    else:
        bump = F.when(twice >= safe_ad, 1).otherwise(0)
    magnitude = quotient + bump
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = signed.cast("double") / F.lit(float(scale))
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(value)


def mean_rounded(total, count, places: int = 2, half_even: bool = False, scale: int = 0) -> Column:
    """Mean of a column from its sum and count, rounded exactly.

    ``scale`` is the number of fractional digits of ``total`` (2 for a sum of
    decimal(9,2) values); the sum is shifted to an integer before dividing.
    """
    factor = 10**scale
    num = _col(total) * F.lit(factor)
    den = _col(count) * F.lit(factor)
    return rounded_ratio(num, den, places, half_even)


def percent_rounded(part, whole, places: int = 2, half_even: bool = False) -> Column:
    """``part / whole * 100`` rounded exactly; ``part`` and ``whole`` integral."""
    return rounded_ratio(_col(part).cast(_WIDE) * F.lit(100).cast(_WIDE), whole, places, half_even)
