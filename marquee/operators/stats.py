"""Statistics behind the trend charts, computed as Spark aggregates.

Summaries are single global aggregations (partial per task, one merge), so they never collect the
rows to one place. Per-row labels that need a global value (the mean, a min and max) read it as a
scalar subquery: a one-value result Spark computes first and folds into the row expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marquee.functions.stats import both_known, pair_count, pearson, strength_label
from marquee.operators._util import require_columns

STRONG_PERFORMERS = "Strong Performers"
EFFICIENT = "Efficient / Overperformers"
UNDERPERFORMERS = "Underperformers"
WEAK_PERFORMERS = "Weak Performers"

_EXACT = DecimalType(28, 6)


def complete_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rows where both ``x`` and ``y`` are present and not NaN."""
    require_columns(df, [x, y], "correlation columns")
    return df.filter(both_known(F.col(x), F.col(y)))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n`` complete pairs and sample Pearson ``r`` (NULL when undefined)."""
    require_columns(df, [x, y], "correlation columns")
    cx, cy = F.col(x), F.col(y)
    return df.agg(pair_count(cx, cy).alias("n"), pearson(cx, cy).alias("r"))


def correlation_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]],
                      with_strength: bool = False) -> DataFrame:
    """One row per ``(x, y)`` pair with ``n`` and ``r``, all pairs from a single scan.

    Every pair's statistics are aggregates of the same pass; the one-row result is then turned
    into one row per pair.
    """
    cols = sorted({c for p in pairs for c in p})
    require_columns(df, cols, "correlation columns")
    aggs = []
    for i, (x, y) in enumerate(pairs):
        aggs.append(pair_count(F.col(x), F.col(y)).alias(f"n{i}"))
        aggs.append(pearson(F.col(x), F.col(y)).alias(f"r{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").alias("n"),
                 F.col(f"r{i}").alias("r"))
        for i, (x, y) in enumerate(pairs)
    ])
    out = wide.select(F.inline(rows))
    if with_strength:
        out = out.withColumn("strength", strength_label(F.col("r")))
    return out


def scatter_summary(df: DataFrame, x: str, y: str, names: dict[str, str]) -> DataFrame:
    """One-row summary of an x-y scatter over complete pairs.

    Columns: n, r, strength, the two unrounded means and the pair with the largest y (ties to
    the smallest id). ``names`` renames ``mean_x``, ``mean_y``, ``top_x`` and ``top_y``.
    """
    pairs = complete_pairs(df, x, y)
    cx, cy = F.col(x), F.col(y)
    top = F.max_by(F.struct(F.col("id"), cx.alias("tx"), cy.alias("ty")),
                   F.struct(cy, -F.col("id")))
    summary = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        pearson(cx, cy).alias("r"),
        F.avg(cx).alias(names.get("mean_x", "mean_x")),
        F.avg(cy).alias(names.get("mean_y", "mean_y")),
        top.alias("_top"),
    )
    return summary.select(
        "n", "r", strength_label(F.col("r")).alias("strength"),
        names.get("mean_x", "mean_x"), names.get("mean_y", "mean_y"),
        F.col("_top.id").alias("top_id"),
        F.col("_top.tx").alias(names.get("top_x", "top_x")),
        F.col("_top.ty").alias(names.get("top_y", "top_y")),
    )


def highest_point(df: DataFrame, x: str, y: str, columns: Sequence[str]) -> DataFrame:
    """The complete pair with the largest ``y``, ties to the smallest id; no row if none."""
    pairs = complete_pairs(df, x, y)
    top = pairs.agg(F.max_by(F.struct(*[F.col(c) for c in columns]),
                             F.struct(F.col(y), -F.col("id"))).alias("_top"))
    return top.filter(F.col("_top").isNotNull()).select("_top.*")


def mean_quadrants(df: DataFrame, x: str, y: str, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Place each complete pair in a quadrant split at the two means (high means >= mean).

    The comparison is exact: ``value >= sum / n`` is tested as ``value * n >= sum`` in decimals,
    so a value equal to the mean is never misplaced by floating-point rounding.
    """
    pairs = complete_pairs(df, x, y)
    stats = pairs.agg(F.sum(F.col(x).cast(_EXACT)).alias("sx"),
                      F.sum(F.col(y).cast(_EXACT)).alias("sy"),
                      F.count(F.lit(1)).alias("n"))
    sx = stats.select("sx").scalar()
    sy = stats.select("sy").scalar()
    n = stats.select("n").scalar()
    high_x = F.col(x).cast(_EXACT) * n >= sx
    high_y = F.col(y).cast(_EXACT) * n >= sy
    quadrant = (F.when(high_x & high_y, F.lit(STRONG_PERFORMERS))
                .when(~high_x & high_y, F.lit(EFFICIENT))
                .when(high_x & ~high_y, F.lit(UNDERPERFORMERS))
                .otherwise(F.lit(WEAK_PERFORMERS)))
    return pairs.select(*keep, x, y, quadrant.alias("quadrant"))


def yearly_mean(df: DataFrame, date_col: str, value_col: str,
                by: Sequence[str] = ()) -> DataFrame:
    """Count and unrounded mean of ``value_col`` per calendar year (and ``by`` columns).

    Only rows with both the date and the value known; years without rows are absent.
    """
    require_columns(df, [date_col, value_col, *by], "trend columns")
    known = df.filter(F.col(date_col).isNotNull() & F.col(value_col).isNotNull()
                      & ~F.isnan(F.col(value_col)))
    keys = [F.year(date_col).alias("release_year"), *[F.col(b) for b in by]]
    return known.groupBy(*keys).agg(F.count(F.lit(1)).alias("movies"),
                                    F.avg(value_col).alias(f"mean_{value_col}"))


def peak_and_low(yearly: DataFrame, value: str, key: str = "release_year") -> DataFrame:
    """One row with the key and value of the largest and smallest ``value``; ties to the
    smallest key. No row when ``yearly`` is empty."""
    v, k = F.col(value), F.col(key)
    out = yearly.agg(
        F.max_by(F.struct(k.alias("k"), v.alias("v")), F.struct(v, -k)).alias("_peak"),
        F.min_by(F.struct(k.alias("k"), v.alias("v")), F.struct(v, k)).alias("_low"),
    )
    return out.filter(F.col("_peak").isNotNull()).select(
        F.col("_peak.k").alias("peak_year"), F.col("_peak.v").alias("peak_mean"),
        F.col("_low.k").alias("low_year"), F.col("_low.v").alias("low_mean"))


def minmax_normalize(df: DataFrame, value: str, out: str = "normalized",
                     epsilon: float = 1e-6) -> DataFrame:
    """Add ``(v - min) / (max - min + epsilon)`` with min and max over ``df``'s rows."""
    require_columns(df, [value], "normalize column")
    bounds = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    return df.withColumn(out, (F.col(value) - lo) / (hi - lo + F.lit(epsilon)))


def as_quadrant_counts(quadrants: DataFrame) -> DataFrame:
    """Movies per quadrant (only quadrants that have movies)."""
    return quadrants.groupBy("quadrant").agg(F.count(F.lit(1)).alias("movies"))


