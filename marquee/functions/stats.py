"""Correlation expressions and the strength labels used in trend summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strength labels for a Pearson r, checked in this order on the unrounded value:
# r >= 0.7, r >= 0.3, r > -0.3, r > -0.7, otherwise.
STRONG_POSITIVE = "Strong Positive Correlation"
MODERATE_POSITIVE = "Moderate Positive Correlation"
WEAK_OR_NONE = "Weak / No Correlation"
MODERATE_NEGATIVE = "Moderate Negative Correlation"
STRONG_NEGATIVE = "Strong Negative Correlation"


def both_known(x: Column, y: Column) -> Column:
    """True when both values are present and neither is NaN."""
    return x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: sample Pearson r over rows where both values are known.

    NULL when fewer than two pairs or when either column is constant over them (never an
    error, whatever the ANSI setting).
    """
    ok = both_known(x, y)
    xs, ys = F.when(ok, x), F.when(ok, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def pair_count(x: Column, y: Column) -> Column:
    """Aggregate: number of rows where both values are known."""
    return F.count_if(both_known(x, y))


def strength_label(r: Column) -> Column:
    """Label a correlation coefficient; NULL stays NULL."""
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r >= 0.7, F.lit(STRONG_POSITIVE))
            .when(r >= 0.3, F.lit(MODERATE_POSITIVE))
            .when(r > -0.3, F.lit(WEAK_OR_NONE))
            .when(r > -0.7, F.lit(MODERATE_NEGATIVE))
            .otherwise(F.lit(STRONG_NEGATIVE)))
