"""Franchise, director, genre and type reports over the clean catalog.

Each dimension has one scorecard computed in a single aggregation; the single-metric reports
select from it, and Catalyst prunes the aggregates a report does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.metrics import movie_type_col, roi_col

from marquee.operators.aggregate import Metric, aggregate_by_dimension, split_dimension
from marquee.operators.metrics import add_financial_metrics
from marquee.operators.ranking import top_n
from marquee.operators.stats import minmax_normalize as normalize_column
from marquee.plans import sqlparts as q
from marquee.schemas import CLEAN_COLUMNS, PREPARED_COLUMNS
from marquee.sources.tables import Tables

FRANCHISE = "belongs_to_collection"
DIRECTOR = "director"


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).catalog()


def ranked_metric(card: DataFrame, metric: str, key: str) -> DataFrame:
    """One metric of a scorecard, largest first."""
    return card.select(key, metric).orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc())


# ---------------------------------------------------------------- prepared table and overview

def prepare(catalog: DataFrame) -> DataFrame:
    """The catalog with profit, roi and movie_type added."""
    return add_financial_metrics(catalog).select(*PREPARED_COLUMNS)


def prepare_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog movie with profit, return on investment and franchise/standalone type."""
    return prepare(_catalog(spark, tables_dir))


PREPARE_MOVIES_SQL = f"""
SELECT *, {q.profit()} AS profit, {q.roi()} AS roi, {q.movie_type()} AS movie_type
FROM movie_catalog
"""


def overview(df: DataFrame) -> DataFrame:
    """One row: row count, column count and whether the table is empty."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("row_count"), F.lit(len(df.columns)).alias("column_count"),
                  (n == 0).alias("is_empty"))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and emptiness of the catalog."""
    return overview(_catalog(spark, tables_dir))


DATASET_OVERVIEW_SQL = """
SELECT count(*) AS row_count, 22 AS column_count, count(*) = 0 AS is_empty FROM movie_catalog
"""


def filled_columns(df: DataFrame, threshold: int, columns: list[str] | None = None,
                   keep: tuple[str, ...] = ("id", "title")) -> DataFrame:
    """Rows with at least ``threshold`` non-NULL values among ``columns`` (all by default).

    '' and -1 count as filled, and so does NaN: only NULL is missing.
    """
    cols = columns or df.columns
    filled = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return (df.select(*keep, filled.alias("filled"))
            .filter(F.col("filled") >= threshold))


def min_non_null_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog movies with at least 20 of their 22 columns filled."""
    return filled_columns(_catalog(spark, tables_dir), 20, CLEAN_COLUMNS)


MIN_NON_NULL_FILTER_SQL = "SELECT id, title, filled FROM (SELECT id, title, (" + " + ".join(
    f"({c} IS NOT NULL)::INT" for c in ['id', 'title', 'tagline', 'release_date', 'genres',
                                          'belongs_to_collection', 'original_language',
                                          'budget_musd', 'revenue_musd', 'production_companies',
                                          'production_countries', 'vote_count', 'vote_average',
                                          'popularity', 'runtime', 'overview',
                                          'spoken_languages', 'poster_path', '"cast"',
                                          'cast_size', 'director', 'crew_size']
) + ") AS filled FROM movie_catalog) WHERE filled >= 20"


# ---------------------------------------------------------------- franchise vs standalone

def type_comparison(catalog: DataFrame) -> DataFrame:
    """Per movie type: count, median roi and rounded means of revenue, budget, popularity and
    rating."""
    prepared = add_financial_metrics(catalog)
    return aggregate_by_dimension(prepared, "movie_type", [
        Metric("*", "count", "total_movies"),
        Metric("revenue_musd", "mean", "mean_revenue"),
        Metric("roi", "median", "median_roi"),
        Metric("budget_musd", "mean", "mean_budget"),
        Metric("popularity", "mean", "mean_popularity"),
        Metric("vote_average", "mean", "mean_rating"),
    ])


def franchise_vs_standalone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do franchise movies outperform standalone ones? One row per movie type."""
    return type_comparison(_catalog(spark, tables_dir))


FRANCHISE_VS_STANDALONE_SQL = f"""
SELECT movie_type, count(*) AS total_movies, {q.exact_mean2('revenue_musd')} AS mean_revenue,
       round({q.lower_median('roi')}, 2) AS median_roi,
       {q.exact_mean2('budget_musd')} AS mean_budget,
       {q.exact_mean2('popularity')} AS mean_popularity,
       {q.exact_mean2('vote_average')} AS mean_rating
FROM (SELECT *, {q.roi()} AS roi, {q.movie_type()} AS movie_type FROM movie_catalog)
GROUP BY movie_type
"""


def type_means(catalog: DataFrame) -> DataFrame:
    """Unrounded means of revenue, budget, rating and roi per movie type, ordered by type."""
    prepared = catalog.withColumns({"ROI": roi_col(), "movie_type": movie_type_col()})
    means = [Metric(c, "mean", c, None) for c in
             ("revenue_musd", "budget_musd", "vote_average", "ROI")]
    return aggregate_by_dimension(prepared, "movie_type", means).orderBy("movie_type")


def movie_type_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart input: unrounded franchise vs standalone means."""
    return type_means(_catalog(spark, tables_dir))


MOVIE_TYPE_MEANS_SQL = f"""
SELECT movie_type, avg(revenue_musd) AS revenue_musd, avg(budget_musd) AS budget_musd,
       avg(vote_average) AS vote_average, avg(roi) AS "ROI"
FROM (SELECT *, {q.roi()} AS roi, {q.movie_type()} AS movie_type FROM movie_catalog)
GROUP BY movie_type ORDER BY movie_type
"""


# ---------------------------------------------------------------- franchise reports

def franchise_card(catalog: DataFrame) -> DataFrame:
    """Per franchise: count, total and mean revenue and budget, and mean rating."""
    return aggregate_by_dimension(catalog, FRANCHISE, [
        Metric("*", "count", "total_movies"),
        Metric("revenue_musd", "sum", "total_revenue_musd"),
        Metric("revenue_musd", "mean", "mean_revenue_musd"),
        Metric("budget_musd", "sum", "total_budget_musd"),
        Metric("budget_musd", "mean", "mean_budget_musd"),
        Metric("vote_average", "mean", "mean_rating"),
    ])


def franchise_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All franchise metrics in one table."""
    return franchise_card(_catalog(spark, tables_dir))


def _franchise_report(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    return ranked_metric(franchise_card(_catalog(spark, tables_dir)), metric, FRANCHISE)


def franchise_movie_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies per franchise, largest first."""
    return _franchise_report(spark, tables_dir, "total_movies")


def franchise_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue per franchise, largest first."""
    return _franchise_report(spark, tables_dir, "total_revenue_musd")


def franchise_mean_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue per movie of each franchise, largest first."""
    return _franchise_report(spark, tables_dir, "mean_revenue_musd")


def franchise_total_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total budget per franchise, largest first."""
    return _franchise_report(spark, tables_dir, "total_budget_musd")


def franchise_mean_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean budget per movie of each franchise, largest first."""
    return _franchise_report(spark, tables_dir, "mean_budget_musd")


def franchise_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating (each movie once, not weighted by votes) per franchise, highest first."""
    return _franchise_report(spark, tables_dir, "mean_rating")


FRANCHISE_SCORECARD_SQL = f"""
SELECT belongs_to_collection, count(*) AS total_movies,
       {q.exact_sum2('revenue_musd')} AS total_revenue_musd,
       {q.exact_mean2('revenue_musd')} AS mean_revenue_musd,
       {q.exact_sum2('budget_musd')} AS total_budget_musd,
       {q.exact_mean2('budget_musd')} AS mean_budget_musd,
       {q.exact_mean2('vote_average')} AS mean_rating
FROM movie_catalog WHERE belongs_to_collection IS NOT NULL GROUP BY belongs_to_collection
"""


def _single_metric_sql(card_sql: str, key: str, metric: str) -> str:
    return f"SELECT {key}, {metric} FROM ({card_sql}) ORDER BY {metric} DESC NULLS LAST, {key}"


FRANCHISE_MOVIE_COUNT_SQL = _single_metric_sql(FRANCHISE_SCORECARD_SQL, FRANCHISE,
                                               "total_movies")
FRANCHISE_TOTAL_REVENUE_SQL = _single_metric_sql(FRANCHISE_SCORECARD_SQL, FRANCHISE,
                                                 "total_revenue_musd")
FRANCHISE_MEAN_REVENUE_SQL = _single_metric_sql(FRANCHISE_SCORECARD_SQL, FRANCHISE,
                                                "mean_revenue_musd")
FRANCHISE_TOTAL_BUDGET_SQL = _single_metric_sql(FRANCHISE_SCORECARD_SQL, FRANCHISE,
                                                "total_budget_musd")
FRANCHISE_MEAN_BUDGET_SQL = _single_metric_sql(FRANCHISE_SCORECARD_SQL, FRANCHISE,
                                               "mean_budget_musd")
FRANCHISE_MEAN_RATING_SQL = _single_metric_sql(FRANCHISE_SCORECARD_SQL, FRANCHISE,
                                               "mean_rating")


# ---------------------------------------------------------------- director reports

def director_card(catalog: DataFrame) -> DataFrame:
    """Per director string ('A, B' is its own group; '' is no director): count, total revenue
    and mean rating."""
    return aggregate_by_dimension(catalog, DIRECTOR, [
        Metric("*", "count", "total_movies"),
        Metric("revenue_musd", "sum", "total_revenue_musd"),
        Metric("vote_average", "mean", "mean_rating"),
    ])


def director_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All director-string metrics in one table."""
    return director_card(_catalog(spark, tables_dir))


def _director_report(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    return ranked_metric(director_card(_catalog(spark, tables_dir)), metric, DIRECTOR)


def director_movie_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies per director string, most first."""
    return _director_report(spark, tables_dir, "total_movies")


def director_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue per director string, largest first."""
    return _director_report(spark, tables_dir, "total_revenue_musd")


def director_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per director string, highest first."""
    return _director_report(spark, tables_dir, "mean_rating")


DIRECTOR_SCORECARD_SQL = f"""
SELECT director, count(*) AS total_movies, {q.exact_sum2('revenue_musd')} AS total_revenue_musd,
       {q.exact_mean2('vote_average')} AS mean_rating
FROM movie_catalog WHERE director IS NOT NULL GROUP BY director
"""
DIRECTOR_MOVIE_COUNT_SQL = _single_metric_sql(DIRECTOR_SCORECARD_SQL, DIRECTOR, "total_movies")
DIRECTOR_TOTAL_REVENUE_SQL = _single_metric_sql(DIRECTOR_SCORECARD_SQL, DIRECTOR,
                                                "total_revenue_musd")
DIRECTOR_MEAN_RATING_SQL = _single_metric_sql(DIRECTOR_SCORECARD_SQL, DIRECTOR, "mean_rating")


def per_director(catalog: DataFrame) -> DataFrame:
    """Per individual director name, crediting every co-director in full."""
    people = split_dimension(catalog, DIRECTOR, ", ", "director_name")
    return aggregate_by_dimension(people, "director_name", [
        Metric("*", "count", "movies"),
        Metric("revenue_musd", "sum", "total_revenue_musd"),
        Metric("vote_average", "mean", "mean_rating"),
    ])


def director_person_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies directed, total revenue and mean rating per individual director."""
    return per_director(_catalog(spark, tables_dir))


DIRECTOR_PERSON_REPORT_SQL = f"""
WITH names AS (
  SELECT DISTINCT id, unnest(string_split(director, ', ')) AS director_name,
         revenue_musd, vote_average
  FROM movie_catalog WHERE director <> '')
SELECT director_name, count(*) AS movies, {q.exact_sum2('revenue_musd')} AS total_revenue_musd,
       {q.exact_mean2('vote_average')} AS mean_rating
FROM names GROUP BY director_name
"""


# ---------------------------------------------------------------- genre reports

def per_genre(catalog: DataFrame) -> DataFrame:
    """Per single genre: movies, mean roi and total revenue; a movie counts under each genre."""
    genres = split_dimension(catalog.withColumn("roi", roi_col()), "genres", "|", "genre")
    return aggregate_by_dimension(genres, "genre", [
        Metric("*", "count", "movies"),
        Metric("roi", "mean", "mean_roi"),
        Metric("revenue_musd", "sum", "total_revenue_musd"),
    ])


def genre_split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie count, mean return on investment and total revenue per single genre."""
    return per_genre(_catalog(spark, tables_dir))


GENRE_SPLIT_REPORT_SQL = f"""
WITH g AS (
  SELECT DISTINCT id, unnest(string_split(genres, '|')) AS genre, roi, revenue_musd
  FROM (SELECT *, {q.roi()} AS roi FROM movie_catalog) WHERE genres <> '')
SELECT genre, count(*) AS movies, {q.exact_mean2('roi')} AS mean_roi,
       {q.exact_sum2('revenue_musd')} AS total_revenue_musd
FROM g GROUP BY genre
"""


def genre_medians(catalog: DataFrame) -> DataFrame:
    """Median roi per exact genre combination (order matters; '' is a group)."""
    return aggregate_by_dimension(catalog.withColumn("roi", roi_col()), "genres",
                                  [Metric("roi", "median", "median_roi")])


def median_roi_by_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median return on investment per genre combination."""
    return genre_medians(_catalog(spark, tables_dir))


MEDIAN_ROI_BY_GENRES_SQL = f"""
SELECT genres, round({q.lower_median('roi')}, 2) AS median_roi
FROM (SELECT *, {q.roi()} AS roi FROM movie_catalog) WHERE genres IS NOT NULL GROUP BY genres
"""


def top_genre_medians(catalog: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` genre combinations with the highest median roi, numbered from 1."""
    medians = genre_medians(catalog).filter(F.col("median_roi").isNotNull())
    ranked = top_n(medians, [F.col("median_roi").desc(), F.col("genres").asc()], n)
    return ranked.select("position", "genres", "median_roi")


def top_genres_by_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 genre combinations with the highest median return on investment."""
    return top_genre_medians(_catalog(spark, tables_dir))


TOP_GENRES_BY_ROI_SQL = f"""
SELECT (row_number() OVER (ORDER BY median_roi DESC, genres))::INT AS position, genres, median_roi
FROM ({MEDIAN_ROI_BY_GENRES_SQL}) WHERE median_roi IS NOT NULL
ORDER BY median_roi DESC, genres LIMIT 15
"""


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-15 genre medians scaled to [0, 1) for charting."""
    top = top_genre_medians(_catalog(spark, tables_dir)).select("genres", "median_roi")
    return normalize_column(top, "median_roi", "normalized")


MINMAX_NORMALIZE_SQL = f"""
SELECT genres, median_roi,
       (median_roi - min(median_roi) OVER ()) /
       (max(median_roi) OVER () - min(median_roi) OVER () + 0.000001) AS normalized
FROM ({TOP_GENRES_BY_ROI_SQL})
"""


# ---------------------------------------------------------------- generic aggregate presets

def language_report(catalog: DataFrame) -> DataFrame:
    """Group on original_language: count, mean rating, total revenue and longest runtime."""
    return aggregate_by_dimension(catalog, "original_language", [
        Metric("id", "count"),
        Metric("vote_average", "mean"),
        Metric("revenue_musd", "sum"),
        Metric("runtime", "max", round=None),
    ], order_by="count_id")


def aggregate_by_dimension_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Several metrics per original language in one pass, largest groups first."""
    return language_report(_catalog(spark, tables_dir))


AGGREGATE_BY_DIMENSION_SQL = f"""
SELECT original_language, count(id) AS count_id,
       {q.exact_mean2('vote_average')} AS mean_vote_average,
       {q.exact_sum2('revenue_musd')} AS sum_revenue_musd,
       max(runtime) AS max_runtime
FROM movie_catalog WHERE original_language IS NOT NULL GROUP BY original_language
ORDER BY count_id DESC, original_language
"""


def runtime_medians(catalog: DataFrame) -> DataFrame:
    """Rows and lower-median runtime per genre combination."""
    return aggregate_by_dimension(catalog, "genres", [
        Metric("*", "count", "movies"),
        Metric("runtime", "median", "median_runtime", None),
    ])


def agg_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median runtime per genre combination, never interpolated."""
    return runtime_medians(_catalog(spark, tables_dir))


AGG_MEDIAN_SQL = f"""
SELECT genres, count(*) AS movies, {q.lower_median('runtime')} AS median_runtime
FROM movie_catalog WHERE genres IS NOT NULL GROUP BY genres
"""


def franchise_ranges(catalog: DataFrame) -> DataFrame:
    """Earliest and latest release and lowest and highest rating per franchise."""
    return aggregate_by_dimension(catalog, FRANCHISE, [
        Metric("release_date", "min", "first_release", None),
        Metric("release_date", "max", "last_release", None),
        Metric("vote_average", "min", "min_rating"),
        Metric("vote_average", "max", "max_rating"),
    ])


def agg_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release and rating ranges per franchise."""
    return franchise_ranges(_catalog(spark, tables_dir))


AGG_MIN_MAX_SQL = f"""
SELECT belongs_to_collection, min(release_date) AS first_release,
       max(release_date) AS last_release,
       {q.stored_round2('min(vote_average)')} AS min_rating,
       {q.stored_round2('max(vote_average)')} AS max_rating
FROM movie_catalog WHERE belongs_to_collection IS NOT NULL GROUP BY belongs_to_collection
"""


def busy_director_budgets(catalog: DataFrame, min_movies: int = 3) -> DataFrame:
    """Budget count and total per director string with at least ``min_movies`` movies."""
    return aggregate_by_dimension(catalog, DIRECTOR, [
        Metric("budget_musd", "count"),
        Metric("budget_musd", "sum"),
    ], min_count=min_movies, order_by="sum_budget_musd")


def agg_min_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget count and total for directors with at least three movies."""
    return busy_director_budgets(_catalog(spark, tables_dir))


AGG_MIN_COUNT_SQL = f"""
SELECT director, count(budget_musd) AS count_budget_musd,
       {q.exact_sum2('budget_musd')} AS sum_budget_musd
FROM movie_catalog WHERE director IS NOT NULL GROUP BY director HAVING count(*) >= 3
ORDER BY sum_budget_musd DESC NULLS LAST, director
"""


