"""Exact medians of whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values to each doubling, so that even a group that holds most rows is cut into many.
RANGES = 64


def lower_median(df: DataFrame, group: str, value: str, name: str = "median") -> DataFrame:
    """``group`` and the lower median of its whole numbers: the value at position ceil(n / 2), never
    interpolated and exact over 64 bits. NULL values are ignored; a group without others has no row.

    Equal values are counted first. Counts of ranges of values tell in which range the median lies, and
    only the values of that range are put in order.
    """
    values = df.filter(F.col(value).isNotNull()) \
        .select(F.col(group).alias("group"), F.col(value).alias("value"))
    number = F.col("value").cast("double")
    counts = values.groupBy("group", "value").agg(F.count("*").alias("n")) \
        .withColumn("range", F.floor(F.signum(number) * F.log2(F.abs(number) + 1) * RANGES))
    ranges = Window.partitionBy("group").orderBy("range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rank = F.ceil(F.sum("n").over(Window.partitionBy("group")) / 2)
    middle = counts.groupBy("group", "range").agg(F.sum("n").alias("n")) \
        .select("group", "range", (rank - F.sum("n").over(ranges) + F.col("n")).alias("rank"), "n") \
        .filter((F.col("rank") > 0) & (F.col("rank") <= F.col("n"))).drop("n")
    upto = Window.partitionBy("group").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return counts.join(middle, ["group", "range"]) \
        .withColumn("upto", F.sum("n").over(upto)).filter("upto >= rank") \
        .groupBy(F.col("group").alias(group)).agg(F.min("value").alias(name))
