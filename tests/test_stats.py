"""Correlations, quadrants and trends on small rows with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import stats as labels
from marquee.operators import stats


def points(spark, *pairs):
    rows = [(i, None if x is None else float(x), None if y is None else float(y))
            for i, (x, y) in enumerate(pairs, 1)]
    return spark.createDataFrame(rows, "id long, x double, y double")


@pytest.mark.parametrize("pairs, n, r", [
    ([], 0, None),
    ([(1, 2)], 1, None),
    ([(3, 1), (3, 2), (3, 5)], 3, None),  # constant x
    ([(1, 2), (2, 4), (3, 6), (None, 1), (4, float("nan"))], 3, 1.0),
    ([(1, 3), (2, 2), (3, 1)], 3, -1.0),
    ([(1, 1), (2, 3), (3, 2)], 3, 0.5),
])
def test_correlation(spark, pairs, n, r):
    row = stats.correlation(points(spark, *pairs), "x", "y").first()
    assert row.n == n and row.r == (None if r is None else pytest.approx(r))


def test_strength_labels_at_their_limits(spark):
    values = [0.7, 0.3, 0.29, -0.29, -0.3, -0.69, -0.7, None]
    found = spark.createDataFrame([(v,) for v in values], "r double").coalesce(1) \
        .select(labels.strength_label(F.col("r"))).collect()
    assert [r[0] for r in found] == [
        labels.STRONG_POSITIVE, labels.MODERATE_POSITIVE, labels.WEAK_OR_NONE, labels.WEAK_OR_NONE,
        labels.MODERATE_NEGATIVE, labels.MODERATE_NEGATIVE, labels.STRONG_NEGATIVE, None]


def test_a_value_on_the_mean_is_high(spark):
    # Means: 0.2 and 2. The sum of the three x in floating point is above 0.6.
    df = points(spark, (0.1, 1), (0.2, 2), (0.3, 3), (None, 9))
    found = {r.id: r.quadrant for r in stats.mean_quadrants(df, "x", "y").collect()}
    assert found == {1: stats.WEAK_PERFORMERS, 2: stats.STRONG_PERFORMERS, 3: stats.STRONG_PERFORMERS}
    assert stats.mean_quadrants(df.limit(0), "x", "y").count() == 0


def test_highest_point_takes_the_smallest_id_of_ties(spark):
    df = points(spark, (1, 5), (2, 7), (3, 7), (None, 8))
    assert [tuple(r) for r in stats.highest_point(df, "x", "y", ["id", "y"]).collect()] == [(2, 7.0)]
    assert stats.highest_point(df.limit(0), "x", "y", ["id"]).count() == 0


def test_years_and_their_peak(spark):
    rows = [(dt.date(y, 1, 1), v) for y, v in
            [(2001, 4.0), (2001, 6.0), (2002, 5.0), (2003, 1.0), (2004, 1.0), (2005, None)]]
    yearly = stats.yearly_mean(spark.createDataFrame([*rows, (None, 99.0)], "day date, v double"), "day", "v")
    assert {tuple(r) for r in yearly.collect()} == {(2001, 2, 5.0), (2002, 1, 5.0), (2003, 1, 1.0), (2004, 1, 1.0)}
    assert tuple(stats.peak_and_low(yearly, "mean_v").first()) == (2001, 5.0, 2003, 1.0)
    assert stats.peak_and_low(yearly.filter("movies > 9"), "mean_v").count() == 0


def test_scaling_to_the_range(spark):
    found = stats.minmax_normalize(points(spark, (2, 0), (4, 0), (6, 0), (None, 0)), "x", epsilon=0.0)
    assert [r.normalized for r in found.orderBy("id").collect()] == [0.0, 0.5, 1.0, None]
    (row,) = stats.minmax_normalize(points(spark, (2, 0)), "x").collect()
    assert row.normalized == 0.0
