"""Correlations, quadrants and yearly trends behind the catalog's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.metrics import movie_type_col, profit_col
from marquee.operators import stats
from marquee.plans import sqlparts as q
from marquee.sources.tables import Tables

# Numeric measures of the catalog, in the order the correlation matrix lists them.
MEASURES = ("budget_musd", "revenue_musd", "runtime", "vote_count", "vote_average", "popularity")

# The column pairs whose correlation strength is reported.
STANDARD_PAIRS = (("budget_musd", "revenue_musd"), ("revenue_musd", "profit"),
                  ("popularity", "vote_average"))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).catalog()


def _known(x: str, y: str) -> str:
    return f"{x} IS NOT NULL AND {y} IS NOT NULL AND {q.not_nan(x)} AND {q.not_nan(y)}"


def _pair_sql(x: str, y: str, source: str = "movie_catalog") -> str:
    known = _known(x, y)
    return (f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {known}) AS n, "
            f"CASE WHEN stddev_samp({x}) FILTER (WHERE {known}) * "
            f"stddev_samp({y}) FILTER (WHERE {known}) <> 0 THEN "
            f"covar_samp({x}, {y}) FILTER (WHERE {known}) / (stddev_samp({x}) FILTER "
            f"(WHERE {known}) * stddev_samp({y}) FILTER (WHERE {known})) END AS r FROM {source}")


def _strength_sql(r: str) -> str:
    return (f"CASE WHEN {r} IS NULL THEN NULL WHEN {r} >= 0.7 THEN 'Strong Positive Correlation' "
            f"WHEN {r} >= 0.3 THEN 'Moderate Positive Correlation' "
            f"WHEN {r} > -0.3 THEN 'Weak / No Correlation' "
            f"WHEN {r} > -0.7 THEN 'Moderate Negative Correlation' "
            f"ELSE 'Strong Negative Correlation' END")


def pearson_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r between runtime and rating over movies where both are known."""
    return stats.correlation(_catalog(spark, tables_dir), "runtime", "vote_average")


PEARSON_CORRELATION_SQL = ("SELECT n, r FROM (" + _pair_sql("runtime", "vote_average") + ")")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlations between the six numeric measures (15 pairs)."""
    pairs = [(x, y) for i, x in enumerate(MEASURES) for y in MEASURES[i + 1:]]
    return stats.correlation_pairs(_catalog(spark, tables_dir), pairs)


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    _pair_sql(x, y) for i, x in enumerate(MEASURES) for y in MEASURES[i + 1:])


def correlation_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength and direction of correlation for the standard column pairs."""
    df = _catalog(spark, tables_dir).withColumn("profit", profit_col())
    return stats.correlation_pairs(df, list(STANDARD_PAIRS), with_strength=True)


CORRELATION_STRENGTH_SQL = ("SELECT x, y, n, r, " + _strength_sql("r") + " AS strength FROM ("
                            + "\nUNION ALL\n".join(
                                _pair_sql(x, y, f"(SELECT *, {q.profit()} AS profit "
                                                f"FROM movie_catalog)")
                                for x, y in STANDARD_PAIRS) + ")")


def mean_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie with known budget and revenue placed in a quadrant split at the means."""
    return stats.mean_quadrants(_catalog(spark, tables_dir), "budget_musd", "revenue_musd")


_PAIRS_BR = f"SELECT * FROM movie_catalog WHERE {_known('budget_musd', 'revenue_musd')}"
MEAN_QUADRANTS_SQL = f"""
WITH p AS ({_PAIRS_BR}),
m AS (SELECT sum(budget_musd::VARCHAR::DECIMAL(28,6)) AS sx,
             sum(revenue_musd::VARCHAR::DECIMAL(28,6)) AS sy, count(*) AS n FROM p)
SELECT id, budget_musd, revenue_musd,
  CASE WHEN hx AND hy THEN 'Strong Performers' WHEN NOT hx AND hy THEN 'Efficient / Overperformers'
       WHEN hx AND NOT hy THEN 'Underperformers' ELSE 'Weak Performers' END AS quadrant
FROM (SELECT p.*, budget_musd::VARCHAR::DECIMAL(28,6) * m.n >= m.sx AS hx,
             revenue_musd::VARCHAR::DECIMAL(28,6) * m.n >= m.sy AS hy FROM p, m)
"""


def quadrant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many movies fall into each budget-revenue quadrant."""
    quadrants = stats.mean_quadrants(_catalog(spark, tables_dir), "budget_musd", "revenue_musd")
    return stats.as_quadrant_counts(quadrants)


QUADRANT_COUNTS_SQL = f"""
SELECT quadrant, count(*) AS movies FROM ({MEAN_QUADRANTS_SQL}) GROUP BY quadrant
"""


def highest_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-grossing movie among those with budget and revenue known."""
    return stats.highest_point(_catalog(spark, tables_dir), "budget_musd", "revenue_musd",
                               ["id", "title", "budget_musd", "revenue_musd"])


HIGHEST_POINT_SQL = f"""
SELECT id, title, budget_musd, revenue_musd FROM ({_PAIRS_BR})
ORDER BY revenue_musd DESC, id LIMIT 1
"""


def budget_vs_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget versus revenue: correlation, its label, both means and the top-grossing point."""
    return stats.scatter_summary(_catalog(spark, tables_dir), "budget_musd", "revenue_musd", {
        "mean_x": "mean_budget", "mean_y": "mean_revenue",
        "top_x": "top_budget", "top_y": "top_revenue"})


def _summary_sql(pairs_sql: str, x: str, y: str, mx: str, my: str, tx: str, ty: str) -> str:
    return f"""
WITH p AS ({pairs_sql}),
s AS (SELECT count(*) AS n,
        CASE WHEN stddev_samp({x}) * stddev_samp({y}) <> 0
             THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS r,
        avg({x}) AS {mx}, avg({y}) AS {my} FROM p),
t AS (SELECT id AS top_id, {x} AS {tx}, {y} AS {ty} FROM p ORDER BY {y} DESC, id LIMIT 1)
SELECT n, r, {_strength_sql('r')} AS strength, {mx}, {my}, top_id, {tx}, {ty}
FROM s LEFT JOIN t ON true
"""


BUDGET_VS_REVENUE_SQL = _summary_sql(_PAIRS_BR, "budget_musd", "revenue_musd", "mean_budget",
                                     "mean_revenue", "top_budget", "top_revenue")


def popularity_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity versus rating over movies with at least ten votes."""
    voted = _catalog(spark, tables_dir).filter(F.col("vote_count") >= 10)
    return stats.scatter_summary(voted, "popularity", "vote_average", {
        "mean_x": "mean_popularity", "mean_y": "mean_rating",
        "top_x": "top_popularity", "top_y": "top_rating"})


POPULARITY_VS_RATING_SQL = _summary_sql(
    f"SELECT * FROM movie_catalog WHERE vote_count >= 10 AND {_known('popularity', 'vote_average')}",
    "popularity", "vote_average", "mean_popularity", "mean_rating", "top_popularity",
    "top_rating")


def yearly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean box-office revenue per release year, ordered by year."""
    return stats.yearly_mean(_catalog(spark, tables_dir), "release_date", "revenue_musd") \
        .orderBy("release_year")


YEARLY_REVENUE_TREND_SQL = """
SELECT year(release_date)::INT AS release_year, count(*) AS movies,
       avg(revenue_musd) AS mean_revenue_musd
FROM movie_catalog WHERE release_date IS NOT NULL AND revenue_musd IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def yearly_trend_by_movie_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue per release year, separately for franchise and standalone movies."""
    df = _catalog(spark, tables_dir).withColumn("movie_type", movie_type_col())
    return stats.yearly_mean(df, "release_date", "revenue_musd", by=["movie_type"]) \
        .orderBy("release_year", "movie_type")


YEARLY_TREND_BY_MOVIE_TYPE_SQL = f"""
SELECT year(release_date)::INT AS release_year, {q.movie_type()} AS movie_type,
       count(*) AS movies, avg(revenue_musd) AS mean_revenue_musd
FROM movie_catalog WHERE release_date IS NOT NULL AND revenue_musd IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def peak_and_low_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release years with the highest and the lowest mean revenue."""
    yearly = stats.yearly_mean(_catalog(spark, tables_dir), "release_date", "revenue_musd")
    return stats.peak_and_low(yearly, "mean_revenue_musd")


PEAK_AND_LOW_YEAR_SQL = f"""
WITH y AS ({YEARLY_REVENUE_TREND_SQL.replace('ORDER BY 1', '')}),
pk AS (SELECT release_year AS peak_year, mean_revenue_musd AS peak_mean FROM y
       ORDER BY mean_revenue_musd DESC, release_year LIMIT 1),
lw AS (SELECT release_year AS low_year, mean_revenue_musd AS low_mean FROM y
       ORDER BY mean_revenue_musd ASC, release_year LIMIT 1)
SELECT peak_year, peak_mean, low_year, low_mean FROM pk, lw
"""
