"""Argument checks and ordering rules of the generic verbs, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from marquee.operators.aggregate import Metric, aggregate_by_dimension, split_dimension
from marquee.operators.ranking import metric_order, rank_by_metric, with_positions
from marquee.operators.search import filter_movies


@pytest.fixture()
def movies(spark):
    rows = [
        (1, "A", "Science Fiction|Action", "Joann Leeds, Bo", "X", "en", 2.0, 10.0, 40.0, "F1"),
        (2, "B", "Drama", "Ann Lee", "X, Z", "fr", None, 5.0, None, None),
        (3, "C", "Action|Drama", "Bo", "", "en", 1.0, 130.0, 40.0, ""),
        (4, "D", "", "", "Z", None, float("nan"), None, 0.5, "F1"),
    ]
    return spark.createDataFrame(rows, "id long, title string, genres string, cast string, "
                                 "director string, original_language string, vote_average double, "
                                 "revenue_musd double, budget_musd double, "
                                 "belongs_to_collection string")


def ids(df):
    return [r.id for r in df.collect()]


def test_search_is_case_insensitive_substring(movies):
    assert sorted(ids(filter_movies(movies, genres=["fiction"]))) == [1]
    assert sorted(ids(filter_movies(movies, actors=["ann lee"]))) == [1, 2]
    assert sorted(ids(filter_movies(movies, director="x"))) == [1, 2]


def test_extra_terms_never_add_rows(movies):
    one = set(ids(filter_movies(movies, genres=["action"])))
    two = set(ids(filter_movies(movies, genres=["action", "drama"])))
    assert two <= one


def test_equality_with_none_matches_nothing(movies):
    assert ids(filter_movies(movies, where={"original_language": None})) == []
    assert sorted(ids(filter_movies(movies, where={"original_language": "en"}))) == [1, 3]


def test_search_rejects_unknown_columns(movies):
    with pytest.raises(ValueError):
        filter_movies(movies, where={"nope": 1})
    with pytest.raises(ValueError):
        filter_movies(movies, sort_by="nope")


def test_no_conditions_returns_input(movies):
    assert filter_movies(movies).count() == 4


def test_rank_orders_nan_and_null_last_and_breaks_ties_on_id(movies):
    ranked = rank_by_metric(movies, "vote_average", ascending=False, top=4)
    assert [r.id for r in ranked.orderBy("position").collect()] == [1, 3, 2, 4]
    ranked = rank_by_metric(movies, "vote_average", ascending=True, nulls_last=False, top=4)
    assert [r.id for r in ranked.orderBy("position").collect()] == [2, 4, 3, 1]


def test_rank_rejects_bad_arguments(movies):
    with pytest.raises(ValueError):
        rank_by_metric(movies, "nope")
    with pytest.raises(ValueError):
        rank_by_metric(movies, "vote_average", top=0)


def test_positions_cover_every_row_in_order(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 37).cast("double").alias("v"))
    for parts in (1, 3, 16):
        out = with_positions(df.repartition(7), metric_order(df, "v", False), "position",
                             parts).collect()
        by_pos = sorted(out, key=lambda r: r.position)
        assert [r.position for r in by_pos] == list(range(1, 5001))
        keys = [(-r.v, r.id) for r in by_pos]
        assert keys == sorted(keys)


def test_top_n_is_a_prefix_of_the_full_ranking(movies):
    full = rank_by_metric(movies, "revenue_musd").orderBy("position").collect()
    top = rank_by_metric(movies, "revenue_musd", top=2).orderBy("position").collect()
    assert [r.id for r in top] == [r.id for r in full[:2]]


def test_aggregate_drops_null_keys_keeps_empty(movies):
    out = aggregate_by_dimension(movies, "belongs_to_collection", [Metric("*", "count", "n")])
    assert {r[0]: r[1] for r in out.collect()} == {"F1": 2, "": 1}


def test_aggregate_min_count_counts_rows_whatever_their_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0)], "k string, x double")
    out = aggregate_by_dimension(df, "k", [Metric("x", "count"), Metric("x", "sum")],
                                 min_count=2).collect()
    assert [tuple(r) for r in out] == [("a", 0, None)]


def test_lower_median_is_never_interpolated(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4)], "k string, x double")
    out = aggregate_by_dimension(df, "k", [Metric("x", "median", "m")]).first()
    assert out.m == 2.0


@pytest.mark.parametrize("kwargs", [
    dict(dimension="nope", metrics=[Metric("id", "count")]),
    dict(dimension="genres", metrics=[]),
    dict(dimension="genres", metrics=[Metric("id", "count")], min_count=0),
    dict(dimension="genres", metrics=[{"column": "id"}]),
    dict(dimension="genres", metrics=[Metric("nope", "sum")]),
    dict(dimension="genres", metrics=[Metric("id", "mode")]),
    dict(dimension="genres", metrics=[Metric("id", "count", "a"), Metric("id", "sum", "a")]),
    dict(dimension="genres", metrics=[Metric("id", "count")], order_by="nope"),
    dict(dimension="genres", metrics=[Metric("*", "sum")]),
])
def test_aggregate_argument_errors(movies, kwargs):
    with pytest.raises(ValueError):
        aggregate_by_dimension(movies, **kwargs)


def test_split_dimension_counts_repeats_once_and_skips_empty(spark):
    df = spark.createDataFrame([(1, "A|B|A"), (2, ""), (3, "B")], "id long, genres string")
    out = split_dimension(df, "genres", "|", "genre").groupBy("genre").count().collect()
    assert {r.genre: r["count"] for r in out} == {"A": 1, "B": 2}
