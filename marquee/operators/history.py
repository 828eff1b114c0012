"""The history of keyed records: one row for each period in which the tracked fields stayed the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def record_history(records: DataFrame, tracked: Sequence[str], key: str = "id",
                   time: str = "fetched_at", tie: str = "response_id",
                   part: str = "day") -> DataFrame:
    """``key``, ``version`` (1, 2, ...), the tracked fields, ``snapshots`` (records in the version),
    ``valid_from`` and ``valid_to`` (NULL for the current version).

    Records are ordered by ``time``, then ``tie``. A version begins with the first record and with
    each one that differs from the record before it; NULL equals NULL. Records without key or time
    are ignored.

    Each key's records are compared within parts of the time axis (``part``, a unit of date_trunc),
    and only one summary row of each part is put in order for the whole key. So a key that holds a
    tenth of all records is spread over as many tasks as there are parts.
    """
    values = F.struct(*tracked)
    parts = records.filter(F.col(key).isNotNull() & F.col(time).isNotNull()) \
        .select(key, F.date_trunc(part, time).alias("part"), F.col(time).alias("time"),
                F.col(tie).alias("tie"), values.alias("values"))
    within = Window.partitionBy(key, "part").orderBy("time", "tie")
    across = Window.partitionBy(key).orderBy("part")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)

    summary = parts.groupBy(key, "part").agg(
        F.count("*").alias("n"), F.max_by("values", F.struct("time", "tie")).alias("last"))
    summary = summary.select(
        key, "part", F.lag("last").over(across).alias("before_part"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy(key)).alias("total"))

    numbered = parts.select("*", F.row_number().over(within).alias("place"),
                            F.lag("values").over(within).alias("before"))
    starts = numbered.filter((F.col("place") == 1) | ~F.col("values").eqNullSafe(F.col("before"))) \
        .join(summary, [key, "part"]) \
        .filter((F.col("place") > 1) | ~F.col("values").eqNullSafe(F.col("before_part"))) \
        .select(key, "part", "values", "total",
                F.struct((F.col("offset") + F.col("place")).alias("place"), "time").alias("start"))

    first = starts.groupBy(key, "part").agg(F.count("*").alias("n"), F.min("start").alias("first"))
    first = first.select(key, "part", F.lead("first").over(across).alias("after_part"),
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions"))
    by_start = Window.partitionBy(key, "part").orderBy("start.place")
    following = F.coalesce(F.lead("start").over(by_start), "after_part")
    return starts.join(first, [key, "part"]) \
        .withColumns({"version": F.col("versions") + F.row_number().over(by_start), "next": following}) \
        .select(key, "version", "values.*",
                (F.coalesce("next.place", F.col("total") + 1) - F.col("start.place")).alias("snapshots"),
                F.col("start.time").alias("valid_from"), F.col("next.time").alias("valid_to"))


def utc_month(time: str) -> Column:
    """The first day of a time's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")), "month")


def monthly_values(records: DataFrame, values: Sequence[str], last_month: Column, key: str = "id",
                   time: str = "fetched_at", tie: str = "response_id") -> DataFrame:
    """``key``, ``month``, ``until``, ``fetches`` and the last known ``values`` for every month with
    records; they hold up to the month ``until``, the one before the next record or ``last_month``.

    Records are reduced to one row for each key and month before any key is put in order.
    """
    order, by_month = F.struct(time, tie), Window.partitionBy(key).orderBy("month")
    months = records.filter(F.col(key).isNotNull() & F.col(time).isNotNull()) \
        .groupBy(key, utc_month(time).alias("month")).agg(
            F.count("*").alias("fetches"),
            *[F.max_by(v, F.when(F.col(v).isNotNull(), order)).alias(v) for v in values])
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    return months.select(key, "month", until.alias("until"), "fetches",
                         *[F.last(v, ignorenulls=True).over(by_month).alias(v) for v in values])
