"""Cleaning rules on raw records built here; each case changes one valid, released movie."""

import json

import pytest

from marquee.operators.cleaning import clean_movies, drop_columns, new_stage_counts
from marquee.schemas import CLEAN_COLUMNS, RAW_MOVIE_SCHEMA

BASE = {
    "id": 1, "title": "Base", "status": "Released", "budget": 40000000, "revenue": 130000000,
    "runtime": 100, "release_date": "2019-05-01", "overview": "Plot", "tagline": "Tag",
    "vote_count": 10, "vote_average": 7.0, "popularity": 1.5, "original_language": "en",
    "poster_path": "/p.jpg", "genres": [{"id": 1, "name": "Drama"}],
    "belongs_to_collection": {"id": 9, "name": "Saga"},
    "production_companies": [{"id": 1, "name": "Co"}],
    "production_countries": [{"iso_3166_1": "US", "name": "United States"}],
    "spoken_languages": [{"english_name": "English", "iso_639_1": "en", "name": "English"}],
    "credits": {"cast": [{"name": "Ann"}], "crew": [{"name": "Dee", "job": "Director"}]},
}


def raw_df(spark, records):
    lines = [json.dumps(r) for r in records]
    return spark.read.schema(RAW_MOVIE_SCHEMA).json(spark.sparkContext.parallelize(lines, 2))


def clean_one(spark, **changes):
    rec = dict(BASE, **changes)
    rows = clean_movies(raw_df(spark, [rec])).collect()
    return rows[0] if rows else None


def test_money_in_millions(spark):
    r = clean_one(spark)
    assert (r.budget_musd, r.revenue_musd) == (40.0, 130.0)


@pytest.mark.parametrize("budget,expected", [(0, None), (-1000000, None), (4999, None),
                                             (5000, 0.01), (11185000, 11.19),
                                             (35175000, 35.18), (1005000, 1.01),
                                             (9223372036854775807, 9223372036854.78)])
def test_budget_nulls_after_rounding(spark, budget, expected):
    assert clean_one(spark, budget=budget).budget_musd == expected


def test_zero_revenue_and_runtime_are_unknown(spark):
    r = clean_one(spark, revenue=0, runtime=0)
    assert r.revenue_musd is None and r.runtime is None


@pytest.mark.parametrize("genres,expected", [(None, ""), ([], ""),
                                             ([{"name": "A"}, None, {"name": "B"}], "A|B")])
def test_joined_names(spark, genres, expected):
    assert clean_one(spark, genres=genres).genres == expected


@pytest.mark.parametrize("coll,expected", [(None, None), ({"name": None}, None),
                                           ({"name": ""}, "")])
def test_collection_name(spark, coll, expected):
    assert clean_one(spark, belongs_to_collection=coll).belongs_to_collection == expected


def test_directors_and_sizes(spark):
    crew = [{"name": "X", "job": "Director"}, {"name": "Y", "job": "director"},
            {"name": "Z", "job": "Director"}]
    r = clean_one(spark, credits={"cast": [{"name": "A"}, {"name": None}], "crew": crew})
    assert (r.director, r.crew_size, r.cast, r.cast_size) == ("X, Z", 3, "A", 2)


def test_missing_and_empty_credits(spark):
    r = clean_one(spark, credits=None)
    assert (r.cast, r.director, r.cast_size, r.crew_size) == ("", "", -1, -1)
    r = clean_one(spark, credits={"cast": [], "crew": []})
    assert (r.cast, r.director, r.cast_size, r.crew_size) == ("", "", 0, 0)


@pytest.mark.parametrize("text,expected", [("", None), ("2019-02-30", None),
                                           ("2019", "2019-01-01")])
def test_release_dates(spark, text, expected):
    r = clean_one(spark, release_date=text)
    assert (None if r.release_date is None else r.release_date.isoformat()) == expected


@pytest.mark.parametrize("text,expected", [("", None), ("No Data", None),
                                           ("no data", "no data"), (" ", " ")])
def test_placeholders(spark, text, expected):
    assert clean_one(spark, overview=text).overview == expected


@pytest.mark.parametrize("status", ["released", "Rumored", None, " Released"])
def test_only_exactly_released(spark, status):
    assert clean_one(spark, status=status) is None


def test_required_id_and_title(spark):
    assert clean_one(spark, id=None) is None
    assert clean_one(spark, title=None) is None
    assert clean_one(spark, title="").title == ""


def test_survivor_prefers_titled_released_complete_then_votes(spark):
    recs = [dict(BASE, title=None, vote_count=999),
            dict(BASE, status="Rumored", vote_count=998),
            dict(BASE, tagline=None, vote_count=997),
            dict(BASE, vote_count=5),
            dict(BASE, vote_count=50)]
    rows = clean_movies(raw_df(spark, recs)).collect()
    assert len(rows) == 1 and rows[0].vote_count == 50


def test_one_row_per_id_and_deterministic(spark):
    recs = [dict(BASE, id=i % 3, vote_count=7, popularity=1.0, title=f"T{i}") for i in range(30)]
    first = sorted(tuple(r) for r in clean_movies(raw_df(spark, recs)).collect())
    again = sorted(tuple(r) for r in clean_movies(raw_df(spark, recs).repartition(5)).collect())
    assert len(first) == 3 and first == again


def test_stage_counts_and_columns(spark):
    recs = [BASE, dict(BASE, id=2, status="Rumored"), dict(BASE, id=3, title=None),
            dict(BASE, id=None)]
    counts = new_stage_counts()
    out = clean_movies(raw_df(spark, recs), counts=counts)
    assert out.columns == CLEAN_COLUMNS
    assert out.count() == 1
    assert counts.as_dict() == {"loaded": 4, "identified": 2, "released": 1}


def test_completeness_threshold_bites_when_raised(spark):
    sparse = {"id": 5, "title": "S", "status": "Released"}
    assert clean_movies(raw_df(spark, [sparse])).count() == 1
    assert clean_movies(raw_df(spark, [sparse]), min_filled=24).count() == 0


def test_mistyped_field_reads_as_null(spark):
    lines = ['{"id": 1, "title": "T", "status": "Released", "budget": "abc"}', "not json", ""]
    df = spark.read.schema(RAW_MOVIE_SCHEMA).json(spark.sparkContext.parallelize(lines, 1))
    rows = df.collect()
    assert len(rows) == 2 and rows[0].budget is None and rows[1].id is None


def test_drop_columns(spark):
    df = raw_df(spark, [BASE])
    assert "homepage" not in drop_columns(df).columns
    with pytest.raises(TypeError):
        drop_columns(df, "homepage")
