"""Half-up rounding that does not depend on how a double prints.

Spark's ``round`` on a double rounds the double's shortest decimal text, so ``round(1.005, 2)`` is
1.01 although the double 1.005 is really 1.00499999999999989... . Derived per-row values (profit,
return on investment) are rounded here on their exact binary value instead, with an error-free
product so the decision at a half-way point is exact. Everything stays in JVM arithmetic.

Sums and means of stored values treat each stored double as the decimal it was written as (a
two-place amount is that amount), add them up in ``decimal`` and round the exact quotient with
integer division, so the answer does not depend on partitioning or on floating-point order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Veltkamp splitter for IEEE doubles: 2**27 + 1.
_SPLITTER = 134217729.0

# Stored values are summed with six decimal places, enough for money in millions,
# ratings and popularity scores.
_SUM_TYPE = DecimalType(28, 6)


def round_half_up(col: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero on its exact binary value.

    ``p = |x| * 10**places`` is split into ``p + err`` exactly (Dekker's product with a
    Veltkamp split; the scale has few bits so one split suffices). The candidate
    ``n0 = floor(p + 0.5)`` is then corrected by exact comparisons against ``n0 -/+ 0.5``.
    NULL and NaN pass through unchanged.
    """
    x = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    a = F.abs(x)
    p = a * F.lit(scale)
    big = a * F.lit(_SPLITTER)
    hi = big - (big - a)
    lo = a - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    n0 = F.floor(p + F.lit(0.5)).cast("double")
    below = (p - (n0 - F.lit(0.5))) + err
    above = (p - (n0 + F.lit(0.5))) + err
    n = (F.when(below < 0, n0 - F.lit(1.0))
         .when(above >= 0, n0 + F.lit(1.0))
         .otherwise(n0))
    rounded = F.when(x < 0, -n).otherwise(n) / F.lit(scale)
    # From 2**52 on a double has no digits after the point of its scaled value to round.
    return F.when(x.isNull() | F.isnan(x) | (p >= 2.0 ** 52), x).otherwise(rounded)


def _as_stored_decimal(x: Column) -> Column:
    """The decimal a stored double prints as; NULL for NULL and NaN."""
    return F.when(~F.isnan(x), x.try_cast(_SUM_TYPE))


def _representation_error(x: Column) -> Column:
    """``(x - d) * 1e6`` where ``d`` is the decimal the double ``x`` prints as.

    Computed from an error-free product of ``x`` and 1e6 minus the printed value in millionths;
    only its sign is used, to settle values that land exactly on a half-way point.
    """
    scale = F.lit(1e6)
    p = x * scale
    big = x * F.lit(_SPLITTER)
    hi = big - (big - x)
    lo = x - hi
    err = (hi * scale - p) + lo * scale
    printed = (_as_stored_decimal(x) * F.lit(1000000)).cast("double")
    return F.when(~F.isnan(x), (p - printed) + err)


def round_stored_half_up(col: Column | str, places: int = 2) -> Column:
    """Round a stored value half up on its exact binary value (same as :func:`round_half_up`)."""
    return round_half_up(col, places)


def _beyond_decimals(x: Column) -> Column:
    """Aggregate: whether a value is too large for the exact sum, which then gives way to the sum
    of the doubles; at that size they have no decimal places."""
    beyond = x.isNotNull() & ~F.isnan(x) & _as_stored_decimal(x).isNull()
    return F.coalesce(F.bool_or(beyond), F.lit(False))


def _settle(units_floor: Column, tie: Column, total: Column, drift: Column) -> Column:
    """Step a half-up result back by one when the exact value lies just below the tie."""
    below = (F.when(total < 0, -drift).otherwise(drift)) < 0
    return F.when(tie & below, units_floor - F.lit(1)).otherwise(units_floor)


def exact_sum_rounded(col: Column | str, places: int = 2, as_printed: bool = False) -> Column:
    """Aggregate: exact sum of the non-NULL, non-NaN values, rounded half up; NULL if none. With
    ``as_printed`` it is the sum of the decimals that the values print as.

    The printed decimals are summed exactly; when that sum sits exactly on a half-way point the
    summed binary representation error decides the side, so the result equals rounding the
    exact sum of the doubles.
    """
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    d = _as_stored_decimal(x)
    total = F.sum(d)
    scale = 10 ** places
    twice = F.abs(total) * F.lit(2 * scale)
    units = ((twice + F.lit(1)) - (twice + F.lit(1)) % F.lit(2)) / F.lit(2)
    tie = (twice % F.lit(2)) == F.lit(1)
    units = units.cast("long")
    settled = units if as_printed else _settle(units, tie, total, F.sum(_representation_error(x)))
    signed = F.when(total < 0, -settled).otherwise(settled)
    return F.when(_beyond_decimals(x), F.sum(F.when(~F.isnan(x), x))) \
        .when(total.isNotNull(), signed.cast("double") / F.lit(float(scale)))


def exact_mean_rounded(col: Column | str, places: int = 2, as_printed: bool = False) -> Column:
    """Aggregate: exact mean of the non-NULL, non-NaN values, rounded half up; NULL if none. With
    ``as_printed`` it is the mean of the decimals that the values print as.

    With ``S`` the exact decimal sum and ``n`` the count, the rounded mean in units of
    ``10**-places`` is ``floor((2 * |S| * 10**places + n) / (2 * n))``, with the sign of ``S``.
    The floor comes from an exact decimal remainder, so it is right for any group size; a mean
    exactly on a half-way point is settled by the summed representation error as in
    :func:`exact_sum_rounded`.
    """
    x = (F.col(col) if isinstance(col, str) else col).cast("double")
    d = _as_stored_decimal(x)
    total = F.sum(d)
    n = F.count(d)
    scale = 10 ** places
    n_dec = n.cast(DecimalType(20, 0))
    numerator = F.abs(total) * F.lit(2 * scale) + n_dec
    denominator = n_dec * F.lit(2)
    remainder = numerator % denominator
    units = ((numerator - remainder) / denominator).cast("long")
    settled = units if as_printed else _settle(units, remainder == F.lit(0), total,
                                               F.sum(_representation_error(x)))
    signed = F.when(total < 0, -settled).otherwise(settled)
    return F.when(_beyond_decimals(x), F.avg(F.when(~F.isnan(x), x))) \
        .when(n > 0, signed.cast("double") / F.lit(float(scale)))
