"""Revenue prediction: error against the constant prediction, and odd rows."""

import math
import os

import pytest

from marquee.plans.revenue_model import predicted_revenue, prediction_errors
from marquee.sources.tables import read_catalog
from test_market_reports import movies


def test_error_is_well_below_the_constant_prediction(spark):
    catalog = read_catalog(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "movie_catalog.parquet"))
    errors = prediction_errors(predicted_revenue(catalog)).first()
    assert errors.movies >= 200 and errors.error <= 0.75 * errors.constant_error


def test_splits_and_odd_values(spark):
    nan, inf = math.nan, math.inf
    rows = [{"budget_musd": 10.0 + i, "revenue_musd": 20.0 + 2 * i} for i in range(12)]
    rows += [{"budget_musd": 1e308, "popularity": nan, "runtime": inf, "vote_count": -3},
             {"budget_musd": 5.0, "revenue_musd": nan}, {"budget_musd": 5.0, "revenue_musd": -1.0},
             {"budget_musd": nan, "revenue_musd": 3.0}, {"budget_musd": 0.0}, {"revenue_musd": 3.0}]
    got = {r.id: r for r in predicted_revenue(movies(spark, *rows)).collect()}
    assert sorted(got) == list(range(15))
    assert [got[i].split for i in (0, 1, 5, 12, 13, 14)] == ["test", "train", "test", "new", "new", "new"]
    assert all(0 < r.predicted_revenue_musd < inf for r in got.values())
    assert got[5].predicted_revenue_musd == pytest.approx(30, rel=0.1)


def test_nothing_to_learn_from(spark):
    got = predicted_revenue(movies(spark, {"budget_musd": 1.0, "revenue_musd": 2.0})).collect()
    assert [(r.split, r.predicted_revenue_musd) for r in got] == [("test", None)]
