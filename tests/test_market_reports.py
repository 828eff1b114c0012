"""Market reports and exact medians on hand-made movies."""

import datetime as dt
import random

from marquee.operators.aggregate import Metric, aggregate_by_dimension
from marquee.operators.median import lower_median
from marquee.schemas import CLEAN_MOVIE_SCHEMA

BIG = 9007199254740993  # the first whole number that no double holds


def movies(spark, *rows):
    base = {"title": "T", "genres": "", "cast": "", "director": "", "cast_size": 0, "crew_size": 0,
            "release_date": dt.date(2005, 1, 1)}
    full = [{"id": i} | base | row for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in CLEAN_MOVIE_SCHEMA) for r in full],
                                 CLEAN_MOVIE_SCHEMA)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_medians_of_whole_numbers_are_exact(spark):
    rng = random.Random(7)
    values = {"a": [BIG, BIG + 2, BIG - 1], "b": [-(2**63), 2**63 - 1, None], "c": [0],
              "d": [rng.randrange(-50, 50) for _ in range(301)],
              "e": [rng.randrange(10**6) for _ in range(500)], "f": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v long")
    want = {}
    for group, found in values.items():
        known = sorted(v for v in found if v is not None)
        want[group] = known[(len(known) + 1) // 2 - 1] if known else None
    assert dict(lower_median(df, "g", "v").collect()) == {g: v for g, v in want.items() if v is not None}
    report = aggregate_by_dimension(df, "g", [Metric("v", "median"), Metric("v", "count", "n")])
    assert report.columns == ["g", "median_v", "n"]
    assert {r.g: r.median_v for r in report.collect()} == want
