"""How the records of each movie changed from fetch to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.history import monthly_values, record_history, utc_month
from marquee.plans.fetching import _USABLE_SQL
from marquee.session import scratch_path
from marquee.sources.landing import parse_documents, usable_documents
from marquee.sources.tables import Tables

TRACKED = ("title", "status", "release_date", "budget", "revenue")


def write_history(responses: DataFrame, records_path: str, history_path: str) -> DataFrame:
    """Store the tracked fields of all usable responses in ``records_path``, and the history of every
    movie in ``history_path``, both as Parquet and replacing earlier output. Returns the history."""
    spark = responses.sparkSession
    documents = usable_documents(responses, keep=("fetched_at",))
    parse_documents(documents, keep=("response_id", "fetched_at")) \
        .select("id", "response_id", "fetched_at", *TRACKED) \
        .write.mode("overwrite").parquet(records_path)
    record_history(spark.read.parquet(records_path), TRACKED) \
        .write.mode("overwrite").parquet(history_path)
    return spark.read.parquet(history_path)


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, status, release date, budget and revenue of every fetched movie over time."""
    return write_history(Tables(spark, tables_dir).responses(), scratch_path(spark, "records"),
                         scratch_path(spark, "history"))


def _typed(field: str, kinds: str, dtype: str) -> str:
    return (f"CASE WHEN json_type(doc, '$.{field}') IN ({kinds}) "
            f"THEN try_cast(doc->>'$.{field}' AS {dtype}) END AS {field}")


_WHOLE, _TEXT = "'BIGINT', 'UBIGINT'", "'VARCHAR'"
CATALOG_HISTORY_SQL = f"""
WITH r AS (
  SELECT {_typed('id', _WHOLE, 'BIGINT')}, fetched_at, response_id,
         {_typed('title', _TEXT, 'VARCHAR')}, {_typed('status', _TEXT, 'VARCHAR')},
         {_typed('release_date', _TEXT, 'VARCHAR')}, {_typed('budget', _WHOLE, 'BIGINT')},
         {_typed('revenue', _WHOLE, 'BIGINT')}
  FROM (SELECT *, CASE WHEN {_USABLE_SQL} THEN body END AS doc FROM fetch_responses)),
s AS (SELECT *, {{'t': title, 's': status, 'd': release_date, 'b': budget, 'r': revenue}} AS v
      FROM r WHERE id IS NOT NULL),
c AS (SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS starts
      FROM s WINDOW w AS (PARTITION BY id ORDER BY fetched_at, response_id)),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (
        PARTITION BY id ORDER BY fetched_at, response_id ROWS UNBOUNDED PRECEDING) AS version FROM c),
g AS (SELECT id, version, any_value(v) AS v, count(*) AS snapshots, min(fetched_at) AS valid_from
      FROM n GROUP BY id, version)
SELECT id, version, v.t AS title, v.s AS status, v.d AS release_date, v.b AS budget, v.r AS revenue,
       snapshots, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to
FROM g
"""


# ---------------------------------------------------------------- attention by month

def attention_by_month(responses: DataFrame) -> DataFrame:
    """Fetches, popularity, votes and votes gained of every movie for each month since its first fetch.
    A month without a fetch repeats the last known values."""
    records = parse_documents(usable_documents(responses, keep=("fetched_at",)),
                              keep=("response_id", "fetched_at"))
    known = monthly_values(records, ("popularity", "vote_count"),
                           responses.select(F.max(utc_month("fetched_at"))).scalar())
    before = F.lag("vote_count").over(Window.partitionBy("id").orderBy("month"))
    months = known.withColumn("before", before).select(
        "*", F.explode(F.sequence("month", "until", F.make_ym_interval(F.lit(0), F.lit(1)))).alias("this"))
    fetched = F.col("this") == F.col("month")
    gained = F.try_subtract("vote_count", F.when(fetched, F.col("before")).otherwise(F.col("vote_count")))
    return months.select("id", F.col("this").alias("month"),
                         F.when(fetched, F.col("fetches")).otherwise(0).alias("fetches"),
                         "popularity", "vote_count", gained.alias("votes_gained"))


def monthly_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which titles gain or lose attention from month to month."""
    return attention_by_month(Tables(spark, tables_dir).responses())


_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"
MONTHLY_POPULARITY_SQL = f"""
WITH r AS (
  SELECT {_typed('id', _WHOLE, 'BIGINT')}, date_trunc('month', fetched_at)::DATE AS fetched, fetched_at, response_id,
         {_typed('popularity', _NUMBER, 'DOUBLE')}, {_typed('vote_count', _WHOLE, 'BIGINT')}
  FROM (SELECT *, CASE WHEN {_USABLE_SQL} THEN body END AS doc FROM fetch_responses)),
m AS (SELECT id, unnest(generate_series(min(fetched), (
        SELECT date_trunc('month', max(fetched_at))::DATE FROM fetch_responses), INTERVAL 1 MONTH))::DATE AS month
      FROM r WHERE id IS NOT NULL GROUP BY id),
v AS (SELECT id, month, count(*) FILTER (WHERE fetched = month) AS fetches,
             arg_max(popularity, (fetched_at, response_id)) AS popularity,
             arg_max(vote_count, (fetched_at, response_id)) AS vote_count
      FROM m JOIN r USING (id) WHERE fetched <= month GROUP BY id, month)
SELECT *, vote_count - lag(vote_count) OVER (PARTITION BY id ORDER BY month) AS votes_gained FROM v
"""
