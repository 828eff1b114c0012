"""Ranked movie lists: top-20 presets and a numbered whole-catalog order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.metrics import profit_col, roi_col
from marquee.operators.ranking import rank_by_metric as rank_rows
from marquee.plans import sqlparts as q
from marquee.sources.tables import Tables

TOP = 20


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).catalog()


def _top(df: DataFrame, metric: str, columns: list[str], ascending: bool = False,
         top: int = TOP) -> DataFrame:
    ranked = rank_rows(df, metric, ascending=ascending, top=top)
    return ranked.select("position", *columns)


def _top_sql(metric_expr: str, columns: str, ascending: bool = False, where: str = "",
             extra: str = "") -> str:
    direction = "ASC" if ascending else "DESC"
    order = f"CASE WHEN {q.is_nan(metric_expr)} THEN NULL ELSE {metric_expr} END"
    return f"""
SELECT (row_number() OVER (ORDER BY {order} {direction} NULLS LAST, id))::INT AS position,
       {columns}
FROM (SELECT *{extra} FROM movie_catalog {where})
ORDER BY position LIMIT {TOP}
"""


def rank_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole catalog numbered by runtime, longest first (NULL runtimes last, ties by id)."""
    ranked = rank_rows(_catalog(spark, tables_dir).select("id", "title", "runtime"),
                       "runtime", ascending=False)
    return ranked.select("position", "id", "title", "runtime")


RANK_BY_METRIC_SQL = """
SELECT row_number() OVER (ORDER BY runtime DESC NULLS LAST, id) AS position, id, title, runtime
FROM movie_catalog
"""


def rank_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 by return on investment among movies with a budget of at least 10 million."""
    df = _catalog(spark, tables_dir).withColumn("roi", roi_col())
    ranked = rank_rows(df, "roi", ascending=False, top=TOP,
                       filter_condition=F.col("budget_musd") >= 10)
    return ranked.select("position", "id", "title", "budget_musd", "roi")


RANK_FILTERED_SQL = _top_sql("roi", "id, title, budget_musd, roi",
                             where="WHERE budget_musd >= 10", extra=f", {q.roi()} AS roi")


def highest_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest-grossing movies."""
    return _top(_catalog(spark, tables_dir), "revenue_musd", ["id", "title", "revenue_musd"])


HIGHEST_REVENUE_SQL = _top_sql("revenue_musd", "id, title, revenue_musd")


def highest_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 movies with the largest budgets."""
    return _top(_catalog(spark, tables_dir), "budget_musd", ["id", "title", "budget_musd"])


HIGHEST_BUDGET_SQL = _top_sql("budget_musd", "id, title, budget_musd")


def highest_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most profitable movies."""
    df = _catalog(spark, tables_dir).withColumn("profit", profit_col())
    return _top(df, "profit", ["id", "title", "profit"])


HIGHEST_PROFIT_SQL = _top_sql("profit", "id, title, profit", extra=f", {q.profit()} AS profit")


def lowest_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 movies that lost the most money (unknown profit is not a loss)."""
    df = _catalog(spark, tables_dir).withColumn("profit", profit_col())
    return _top(df, "profit", ["id", "title", "profit"], ascending=True)


LOWEST_PROFIT_SQL = _top_sql("profit", "id, title, profit", ascending=True,
                             extra=f", {q.profit()} AS profit")


def highest_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 movies with the highest return on investment, with no budget floor."""
    df = _catalog(spark, tables_dir).withColumn("roi", roi_col())
    return _top(df, "roi", ["id", "title", "roi"])


HIGHEST_ROI_SQL = _top_sql("roi", "id, title, roi", extra=f", {q.roi()} AS roi")


def lowest_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 movies with the lowest return on investment."""
    df = _catalog(spark, tables_dir).withColumn("roi", roi_col())
    return _top(df, "roi", ["id", "title", "roi"], ascending=True)


LOWEST_ROI_SQL = _top_sql("roi", "id, title, roi", ascending=True, extra=f", {q.roi()} AS roi")


def most_voted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 movies with the most votes."""
    return _top(_catalog(spark, tables_dir), "vote_count", ["id", "title", "vote_count"])


MOST_VOTED_SQL = _top_sql("vote_count", "id, title, vote_count")


def highest_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best-rated movies, with no minimum vote count."""
    return _top(_catalog(spark, tables_dir), "vote_average",
                ["id", "title", "vote_count", "vote_average"])


HIGHEST_RATED_SQL = _top_sql("vote_average", "id, title, vote_count, vote_average")


def lowest_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 worst-rated movies (a rating of 0 counts as a rating)."""
    return _top(_catalog(spark, tables_dir), "vote_average",
                ["id", "title", "vote_count", "vote_average"], ascending=True)


LOWEST_RATED_SQL = _top_sql("vote_average", "id, title, vote_count, vote_average",
                            ascending=True)


def most_popular(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most popular movies with their profit (NaN popularity sorts last)."""
    df = _catalog(spark, tables_dir).withColumn("profit", profit_col())
    return _top(df, "popularity", ["id", "title", "popularity", "profit"])


MOST_POPULAR_SQL = _top_sql("popularity", "id, title, popularity, profit",
                            extra=f", {q.profit()} AS profit")
