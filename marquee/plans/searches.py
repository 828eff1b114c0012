"""Movie searches: genre, actor and director terms plus exact and caller-given conditions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import metric_order, with_positions
from marquee.operators.search import filter_movies
from marquee.sources.tables import Tables

# Search terms of the standing queries.
SCI_FI_ACTION = ("science fiction", "action")
FEATURED_ACTOR = "wynwyn torny"
ACTOR_TERMS = ("wynwyn torny", "yarel")
DIRECTOR_TERM = "novquinvanov"
PAIR_ACTOR = "yarel loros"
PAIR_DIRECTOR = "jordunfa novquinvanov"


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).catalog()


def _lc(col: str) -> str:
    return f"lower(coalesce({col}, ''))"


def search_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose genres contain both 'science fiction' and 'action'."""
    found = filter_movies(_catalog(spark, tables_dir), genres=SCI_FI_ACTION)
    return found.select("id", "title", "genres")


SEARCH_GENRES_SQL = f"""
SELECT id, title, genres FROM movie_catalog
WHERE contains({_lc('genres')}, 'science fiction') AND contains({_lc('genres')}, 'action')
"""


def search_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose cast contains every actor term."""
    found = filter_movies(_catalog(spark, tables_dir), actors=ACTOR_TERMS)
    return found.select("id", "title", "cast")


SEARCH_ACTORS_SQL = f"""
SELECT id, title, "cast" FROM movie_catalog
WHERE contains({_lc('"cast"')}, 'wynwyn torny') AND contains({_lc('"cast"')}, 'yarel')
"""


def search_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose director string contains the term."""
    found = filter_movies(_catalog(spark, tables_dir), director=DIRECTOR_TERM)
    return found.select("id", "title", "director")


SEARCH_DIRECTOR_SQL = f"""
SELECT id, title, director FROM movie_catalog WHERE contains({_lc('director')}, 'novquinvanov')
"""


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose original language is exactly 'fr'."""
    found = filter_movies(_catalog(spark, tables_dir), where={"original_language": "fr"})
    return found.select("id", "title", "original_language")


FILTER_EQUALS_SQL = """
SELECT id, title, original_language FROM movie_catalog WHERE original_language = 'fr'
"""


def filter_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies released in the 2010s (both ends included)."""
    lo, hi = dt.date(2010, 1, 1), dt.date(2019, 12, 31)
    found = filter_movies(_catalog(spark, tables_dir),
                          predicates={"release_date": lambda c: c.between(lo, hi)})
    return found.select("id", "title", "release_date")


FILTER_PREDICATE_SQL = """
SELECT id, title, release_date FROM movie_catalog
WHERE release_date BETWEEN DATE '2010-01-01' AND DATE '2019-12-31'
"""


def _numbered(found: DataFrame, metric: str, ascending: bool, nulls_last: bool,
              columns: list[str]) -> DataFrame:
    found = found.select(*columns)
    orders = metric_order(found, metric, ascending=ascending, nulls_last=nulls_last)
    numbered = with_positions(found, orders)
    return numbered.select(F.col("position").cast("int").alias("position"), *columns)


def search_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drama with Wynwyn Torny, a director containing 'a', in English, 10+ votes; best rated
    first and numbered."""
    found = filter_movies(
        _catalog(spark, tables_dir), genres=["drama"], actors=[FEATURED_ACTOR], director="a",
        where={"original_language": "en"},
        predicates={"vote_count": lambda c: c >= 10})
    return _numbered(found, "vote_average", False, True,
                     ["id", "title", "genres", "cast", "director", "vote_average"])


SEARCH_MOVIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id))::INT AS position,
       id, title, genres, "cast", director, vote_average
FROM movie_catalog
WHERE contains({_lc('genres')}, 'drama') AND contains({_lc('"cast"')}, 'wynwyn torny')
  AND contains({_lc('director')}, 'a') AND original_language = 'en' AND vote_count >= 10
"""


def best_rated_by_genres_actor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Science fiction action movies with the featured actor, best rated first."""
    found = filter_movies(_catalog(spark, tables_dir), genres=SCI_FI_ACTION,
                          actors=[FEATURED_ACTOR])
    return _numbered(found, "vote_average", False, True,
                     ["id", "title", "genres", "cast", "director", "vote_average"])


BEST_RATED_BY_GENRES_ACTOR_SQL = f"""
SELECT (row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id))::INT AS position,
       id, title, genres, "cast", director, vote_average
FROM movie_catalog
WHERE contains({_lc('genres')}, 'science fiction') AND contains({_lc('genres')}, 'action')
  AND contains({_lc('"cast"')}, 'wynwyn torny')
"""


def by_actor_and_director(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies with a given actor and director, lowest rated first (unrated first of all)."""
    found = filter_movies(_catalog(spark, tables_dir), actors=[PAIR_ACTOR],
                          director=PAIR_DIRECTOR)
    return _numbered(found, "vote_average", True, False,
                     ["id", "title", "cast", "director", "vote_average"])


BY_ACTOR_AND_DIRECTOR_SQL = f"""
SELECT (row_number() OVER (ORDER BY vote_average ASC NULLS FIRST, id))::INT AS position,
       id, title, "cast", director, vote_average
FROM movie_catalog
WHERE contains({_lc('"cast"')}, 'yarel loros') AND contains({_lc('director')}, 'jordunfa novquinvanov')
"""
