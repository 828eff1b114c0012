"""Group-by reports: one dimension, several metrics, computed in one pass.

Every metric is a mergeable aggregate, so Spark combines rows inside each map task before the
shuffle; a dimension value that holds a third of the table costs one partial row per task, not a
third of the table in one reducer. Sums and means of stored values are exact decimals; the median
is a bounded-memory quantile sketch whose rank error is at most ``n / accuracy``. Medians of whole
numbers are exact, as the sketch would turn them into doubles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.rounding import (
    exact_mean_rounded,
    exact_sum_rounded,
    round_half_up,
    round_stored_half_up,
)
from marquee.operators._util import require_columns
from marquee.operators.median import lower_median

AGGREGATES = ("mean", "sum", "count", "median", "min", "max")
MEDIAN_ACCURACY = 10000
_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


@dataclass(frozen=True)
class Metric:
    """One output column: ``agg`` over ``column``, named ``alias`` (default ``{agg}_{column}``).

    ``round`` is the number of decimal places for non-count results; None keeps full precision.
    ``column='*'`` is accepted for ``count`` and counts rows.
    """

    column: str
    agg: str
    alias: str | None = None
    round: int | None = 2

    @property
    def name(self) -> str:
        col = "rows" if self.column == "*" else self.column
        return self.alias or f"{self.agg}_{col}"


def _as_metric(spec: Metric | Mapping) -> Metric:
    if isinstance(spec, Metric):
        return spec
    if not isinstance(spec, Mapping) or "column" not in spec or "agg" not in spec:
        raise ValueError(f"metric needs 'column' and 'agg': {spec!r}")
    return Metric(spec["column"], spec["agg"], spec.get("alias"), spec.get("round", 2))


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def metric_column(df: DataFrame, m: Metric, median_accuracy: int = MEDIAN_ACCURACY) -> Column:
    """The aggregate expression for one metric, already aliased."""
    if m.agg == "count":
        expr = F.count(F.lit(1)) if m.column == "*" else F.count(F.col(m.column))
        return expr.alias(m.name)
    dtype = df.schema[m.column].dataType
    # Whole numbers have nothing to round; their sum, median, min and max stay whole.
    whole = isinstance(dtype, _WHOLE)
    numeric = isinstance(dtype, _NUMERIC) and (not whole or m.agg == "mean")
    col = F.col(m.column)
    value = F.when(~F.isnan(col), col) if _is_floating(dtype) else col
    if m.agg == "sum":
        expr = exact_sum_rounded(col, m.round) if m.round is not None and numeric \
            else F.sum(value)
    elif m.agg == "mean":
        expr = exact_mean_rounded(col, m.round) if m.round is not None and numeric \
            else F.avg(value)
    elif m.agg == "median":
        expr = F.percentile_approx(value, 0.5, median_accuracy)
        if m.round is not None and numeric:
            expr = round_half_up(expr.cast("double"), m.round)
    else:
        expr = F.min(value) if m.agg == "min" else F.max(value)
        if m.round is not None and numeric:
            expr = round_stored_half_up(expr, m.round)
    return expr.alias(m.name)


def aggregate_by_dimension(df: DataFrame, dimension: str,
                           metrics: Sequence[Metric | Mapping],
                           min_count: int | None = None, order_by: str | None = None,
                           ascending: bool = False,
                           median_accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Group on ``dimension`` and compute every metric in one aggregation.

    Rows whose dimension is NULL are dropped; '' is a group of its own. ``min_count`` keeps only
    groups with at least that many rows, whatever their NULLs. ``order_by`` sorts on a result
    column (NULLs last), with the dimension as the tie-break.
    """
    if dimension not in df.columns:
        raise ValueError(f"unknown dimension: {dimension}")
    if not metrics:
        raise ValueError("metrics must not be empty")
    if min_count is not None and min_count < 1:
        raise ValueError("min_count must be at least 1")
    specs = [_as_metric(s) for s in metrics]
    for m in specs:
        if m.agg not in AGGREGATES:
            raise ValueError(f"unknown aggregate {m.agg!r}; expected one of {AGGREGATES}")
        if m.column == "*" and m.agg != "count":
            raise ValueError("'*' is only valid with count")
        if m.column != "*":
            require_columns(df, [m.column], "metric columns")
    names = [m.name for m in specs]
    if len(set(names)) != len(names):
        raise ValueError(f"metric names repeat: {names}")
    if order_by is not None and order_by not in names and order_by != dimension:
        raise ValueError(f"order_by {order_by!r} is not a result column")
    exact = [m for m in specs if m.agg == "median" and isinstance(df.schema[m.column].dataType, _WHOLE)]
    of_group = [metric_column(df, m, median_accuracy) for m in specs if m not in exact]
    rows = F.count(F.lit(1)).alias("_rows")
    grouped = df.filter(F.col(dimension).isNotNull())
    out = grouped.groupBy(dimension).agg(rows, *of_group).where(F.col("_rows") >= (min_count or 1))
    for m in exact:
        out = out.join(lower_median(grouped, dimension, m.column, m.name), dimension, "left")
    out = out.select(dimension, *names)
    if order_by is not None:
        key = F.col(order_by)
        first = key.asc_nulls_last() if ascending else key.desc_nulls_last()
        out = out.orderBy(first, F.col(dimension).asc())
    return out


def split_dimension(df: DataFrame, column: str, separator: str, alias: str) -> DataFrame:
    """One row per distinct name in a joined-name column, per input row.

    ``''`` yields no row; a name repeated inside one value counts once. Names are kept exactly
    (no trimming or case folding). ``separator`` is literal text.
    """
    require_columns(df, [column], "split column")
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in separator)
    names = F.when(F.col(column) == "", F.array().cast("array<string>")) \
        .otherwise(F.array_distinct(F.split(F.col(column), pattern, -1)))
    return df.withColumn(alias, F.explode(names))
