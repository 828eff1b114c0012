"""Ranking: top-N lists and numbered whole-table orders.

A top-N list is a sort plus a limit, which Spark runs as a per-partition top-N followed by a merge
of at most N rows per partition (``TakeOrderedAndProject``); it never sorts the whole table.

Numbering every row of a large table cannot use a window without a partition key: that would pull
every row into one task. :func:`with_positions` instead range-partitions on the order, sorts each
partition, counts the rows per partition (one small row per partition), turns the counts into
offsets and adds each row's index inside its partition. The only data that moves is the single
range shuffle; the sorted ranges are checkpointed once so every later step reads the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators._util import require_columns
from marquee.session import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sort_key(df: DataFrame, metric: str) -> Column:
    """The column to sort on: NaN in a floating column sorts as NULL (an unknown value)."""
    dtype = df.schema[metric].dataType
    col = F.col(metric)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def metric_order(df: DataFrame, metric: str, ascending: bool = False,
                 nulls_last: bool = True, tie_keys: Sequence[str] = ("id",)) -> list[Column]:
    """Sort orders for one metric with NULL placement and ascending tie-break keys."""
    require_columns(df, [metric, *tie_keys], "ranking columns")
    key = sort_key(df, metric)
    if ascending:
        first = key.asc_nulls_last() if nulls_last else key.asc_nulls_first()
    else:
        first = key.desc_nulls_last() if nulls_last else key.desc_nulls_first()
    return [first, *[F.col(k).asc() for k in tie_keys]]


def top_n(df: DataFrame, orders: Sequence[Column], n: int,
          position_col: str | None = "position") -> DataFrame:
    """The first ``n`` rows in ``orders``, numbered from 1 in ``position_col`` (an int)."""
    if n is None or n <= 0:
        raise ValueError("top_n must be a positive integer")
    top = df.orderBy(*orders).limit(n)
    if position_col is None:
        return top
    numbered = top.withColumn(position_col, F.row_number().over(Window.orderBy(*orders)))
    return numbered.select(position_col, *df.columns).orderBy(position_col)


def with_positions(df: DataFrame, orders: Sequence[Column], position_col: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """Number every row from 1 in ``orders`` without gathering the table in one task.

    ``orders`` must end in a unique key so the order is total. The result keeps the sorted
    range partitions, so it also comes out in position order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *orders).sortWithinPartitions(*orders)
    # Materialise the sorted ranges once in the shared checkpoint folder: the per-partition
    # counts and the rows must see exactly the same partitions, and the stored copy also
    # survives the loss of the executors that computed it.
    tagged = ranged.withColumn("_rowid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumns({
        "_part": F.shiftright(F.col("_rowid"), _INDEX_BITS),
        "_idx": F.col("_rowid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)),
    })
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_idx") + F.lit(1)).alias(position_col)
    return numbered.select(position, *df.columns)


def rank_by_metric(df: DataFrame, metric: str, ascending: bool = False,
                   filter_condition: Column | None = None, top: int | None = None,
                   nulls_last: bool = True, tie_keys: Sequence[str] = ("id",),
                   position_col: str = "position") -> DataFrame:
    """Order rows on one metric and number them.

    Optional ``filter_condition`` applies first. With ``top`` the first ``top`` rows are kept
    (int positions); without it every row is numbered (bigint positions). Ties break on
    ``tie_keys`` ascending; NaN sorts as NULL.
    """
    if top is not None and top <= 0:
        raise ValueError("top_n must be a positive integer")
    orders = metric_order(df, metric, ascending, nulls_last, tie_keys)
    rows = df if filter_condition is None else df.filter(filter_condition)
    if top is not None:
        return top_n(rows, orders, top, position_col)
    return with_positions(rows, orders, position_col)
