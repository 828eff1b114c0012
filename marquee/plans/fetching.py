"""Fetch-run reports and the ingest of fetched documents into the clean catalog."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.field_inventory import inventory
from marquee.operators.fetch_reports import movies_to_refetch, request_outcomes, run_latency, run_summary
from marquee.plans.ingest import run_clean_job
from marquee.session import scratch_path
from marquee.sources.landing import (
    land_documents,
    parse_documents,
    quarantine,
    usable_documents,
    write_ndjson,
)
from marquee.sources.tables import Tables, read_catalog, read_raw_json

log = logging.getLogger(__name__)

_USABLE_SQL = ("(http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN "
               "json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END, false))")


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch request: attempts, last status and whether a usable record came back."""
    tables = Tables(spark, tables_dir)
    return request_outcomes(tables.requests(), tables.responses())


FETCH_OUTCOMES_SQL = f"""
WITH r AS (
  SELECT request_id, count(*) AS attempts,
         arg_max_null(http_status, (attempt, response_id)) AS final_status,
         bool_or(coalesce({_USABLE_SQL}, false)) AS usable
  FROM fetch_responses GROUP BY request_id)
SELECT q.request_id, q.run_id, q.movie_id, coalesce(r.attempts, 0) AS attempts,
       r.final_status::INT AS final_status, coalesce(r.usable, false) AS usable
FROM fetch_requests q LEFT JOIN r USING (request_id)
"""


def fetch_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: requests, distinct movies, usable and failed requests, attempts."""
    return run_summary(fetch_outcomes(spark, tables_dir))


FETCH_RUN_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS requests, count(DISTINCT movie_id) AS distinct_movies,
       count(*) FILTER (WHERE usable) AS usable, count(*) FILTER (WHERE NOT usable) AS failed,
       sum(attempts)::BIGINT AS attempts
FROM ({FETCH_OUTCOMES_SQL}) GROUP BY run_id
"""


def fetch_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: attempts by status class, retries, and how long requests took."""
    tables = Tables(spark, tables_dir)
    return run_latency(tables.requests(), tables.responses())


FETCH_LATENCY_REPORT_SQL = """
WITH r AS (
  SELECT request_id, count(*) AS n, max(fetched_at) AS answered_at,
         count(*) FILTER (WHERE http_status // 100 = 2) AS s2, count(*) FILTER (WHERE http_status // 100 = 4) AS s4,
         count(*) FILTER (WHERE http_status // 100 = 5) AS s5, count(*) FILTER (WHERE http_status IS NULL) AS s0,
         count(*) FILTER (WHERE http_status // 100 NOT IN (2, 4, 5)) AS rest
  FROM fetch_responses GROUP BY request_id)
SELECT run_id, count(*) AS requests, coalesce(sum(n), 0)::BIGINT AS attempts,
       coalesce(sum(s2), 0)::BIGINT AS succeeded, coalesce(sum(s4), 0)::BIGINT AS client_errors,
       coalesce(sum(s5), 0)::BIGINT AS server_errors, coalesce(sum(s0), 0)::BIGINT AS unanswered,
       coalesce(sum(rest), 0)::BIGINT AS other, count(*) FILTER (WHERE n > 1) AS retried,
       count(*) FILTER (WHERE n > 1) / count(*) AS retry_share,
       avg(epoch_us(answered_at) - epoch_us(requested_at)) / 1000000 AS mean_latency_s
FROM fetch_requests LEFT JOIN r USING (request_id) GROUP BY run_id
"""


def field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields and value types the service really sends, and whether the raw schema has them."""
    return inventory(usable_documents(Tables(spark, tables_dir).responses(), keep=("fetched_at",)))


def plan_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies that the next fetch run must ask for, because they are missing or stale."""
    tables = Tables(spark, tables_dir)
    return movies_to_refetch(tables.requests(), tables.responses(), tables.catalog())


PLAN_REFETCH_SQL = f"""
WITH r AS (
  SELECT movie_id, arg_max_null(http_status, (fetched_at, response_id)) AS latest,
         max(fetched_at) FILTER (WHERE {_USABLE_SQL}) AS last_fetched_at
  FROM fetch_responses GROUP BY movie_id),
k AS (
  SELECT movie_id, bool_or(c) AS in_catalog
  FROM (SELECT movie_id, false AS c FROM fetch_requests UNION ALL SELECT id, true FROM movie_catalog)
  GROUP BY movie_id)
SELECT movie_id, CASE WHEN last_fetched_at IS NULL THEN 'missing' ELSE 'stale' END AS reason,
       last_fetched_at, in_catalog
FROM k LEFT JOIN r USING (movie_id)
WHERE latest IS DISTINCT FROM 404 AND (last_fetched_at IS NULL
  OR epoch_us((SELECT max(fetched_at) FROM fetch_responses)) - epoch_us(last_fetched_at)
     > 90 * 86400000000)
"""


def land_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every usable fetched document as one NDJSON line in a fresh folder."""
    index, path = scratch_path(spark, "landed"), scratch_path(spark, "landing")
    # Bodies are judged once: the lines are written from the stored rows.
    usable_documents(Tables(spark, tables_dir).responses()).write.mode("overwrite").parquet(index)
    landed = spark.read.parquet(index)
    write_ndjson(landed, path)
    log.info("landed usable documents in %s", path)
    return landed


LAND_RESPONSES_SQL = f"""
SELECT response_id, movie_id, regexp_replace(body, '[\\r\\n]+', ' ', 'g') AS line
FROM fetch_responses WHERE {_USABLE_SQL}
"""


def quarantine_bad_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful fetches whose body is empty, unparsable, field-less or mistyped, with the
    reason; the rows are also written to their own folder and counted per reason."""
    responses = Tables(spark, tables_dir).responses()
    path = scratch_path(spark, "quarantine")
    counts = quarantine(responses, path)
    log.info("quarantined bodies in %s: %s", path,
             {r["reason"]: r["responses"] for r in counts.collect()})
    return spark.read.parquet(path).select("response_id", "movie_id", "reason")


def read_raw_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable fetched documents read with the raw movie schema, keyed by response id."""
    return parse_documents(usable_documents(Tables(spark, tables_dir).responses()))


def clean_landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole ingest: land usable bodies as NDJSON, read them with the raw schema, clean them
    into the catalog and write it as Parquet."""
    responses = Tables(spark, tables_dir).responses()
    landing = scratch_path(spark, "landing")
    land_documents(responses, landing)
    result = run_clean_job(read_raw_json(spark, landing), scratch_path(spark, "catalog"))
    log.info("ingested %s into %s: %s", landing, result.path, result.counts)
    return read_catalog(spark, result.path)
