"""Exact money arithmetic for reports that round."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_units(c: Column) -> Column:
    """A decimal or integer amount scaled to whole hundredths, as decimal(38,0)."""
    return (c.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` rounded half-up (away from zero) to 2
    places, as a double; NULL when the denominator is zero or NULL.

    The quotient is formed in integer decimal arithmetic, ``floor((20000 n +
    d) / 2d)`` on absolute values, so no intermediate rounding can move a
    result across a half-cent boundary.
    """
    n = exact_units(numerator)
    d = exact_units(denominator)
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n), F.abs(d)
    num = an * F.lit(20000) + ad
    den = F.nullif(ad * F.lit(2), F.lit(0))
    quotient = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    return (sign * quotient.cast("double")) / F.lit(100.0)
