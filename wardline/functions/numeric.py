"""Exact rounding of ratios of integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    # a - pmod(a, b) is an exact multiple of b, so the division is exact.
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, places: int = 1) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero, as a double.

    Both sides are integers (counts, or sums of microseconds as decimal(38,0)); the
    rounding is done in integer arithmetic, so 0.25 becomes 0.3 and no binary
    fraction creeps in. Null when ``den`` is zero or null.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = _floor_div(F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))
