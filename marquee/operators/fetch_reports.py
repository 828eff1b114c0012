"""Outcomes of scheduled fetch runs: per request and per run.

Responses are first reduced to one row per request (a mergeable aggregate, combined in each map
task), then joined to the requests on the request id, which is unique, so no key is hot however
often one movie is requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import usable_body


def request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per request: attempts made, status of the last attempt, and whether any attempt
    returned a usable movie record.

    The last attempt is the highest ``attempt``, ties to the highest ``response_id``. Requests
    without responses get 0 attempts, a NULL status and ``usable = false``.
    """
    # Bodies are judged before rows are grouped, so that none is sorted or shuffled.
    judged = responses.select("request_id", "response_id", "attempt", "http_status",
                              usable_body("http_status", "body").alias("usable"))
    per_request = judged.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.col("http_status"), F.struct("attempt", "response_id")).alias("final_status"),
        F.bool_or("usable").alias("usable"),
    )
    joined = requests.join(per_request, "request_id", "left")
    return joined.select(
        "request_id", "run_id", "movie_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("final_status").cast("int").alias("final_status"),
        F.coalesce(F.col("usable"), F.lit(False)).alias("usable"),
    )


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Per run: requests, distinct movies, usable and failed requests, and total attempts."""
    return outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("movie_id").alias("distinct_movies"),
        F.count_if("usable").alias("usable"),
        F.count_if(~F.col("usable")).alias("failed"),
        F.sum("attempts").cast("long").alias("attempts"),
    )


def run_latency(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: attempts by class of status, how many requests needed more than one, and the mean time
    from a request to its last answer. A run without any answer has a row as well."""
    status = F.col("http_status")
    classes = {"succeeded": status.between(200, 299), "client_errors": status.between(400, 499),
               "server_errors": status.between(500, 599), "unanswered": status.isNull()}
    per_request = responses.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("answered_at"),
        *[F.count_if(of_class).alias(name) for name, of_class in classes.items()])
    took = F.unix_micros("answered_at") - F.unix_micros("requested_at")
    runs = requests.join(per_request, "request_id", "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("attempts", *classes)],
        F.count_if(F.col("attempts") > 1).alias("retried"), (F.avg(took) / 1_000_000).alias("mean_latency_s"))
    other = F.col("attempts") - sum((F.col(c) for c in classes), F.lit(0))
    return runs.select("run_id", "requests", "attempts", *classes, other.cast("long").alias("other"), "retried",
                       (F.col("retried") / F.col("requests")).alias("retry_share"), "mean_latency_s")


def call_report(attempts: DataFrame) -> DataFrame:
    """Per request of a fetch (its stored attempts): calls made, seconds waited between them, the
    status of the last answer, and whether that answer is a usable movie record."""
    judged = attempts.select("request_id", "movie_id", "attempt", "http_status", "waited_s",
                             usable_body("http_status", "body").alias("usable"))
    return judged.groupBy("request_id", "movie_id").agg(
        F.count(F.lit(1)).cast("int").alias("calls"),
        F.max("waited_s").alias("waited_s"),
        F.max_by("http_status", "attempt").alias("final_status"),
        F.max_by("usable", "attempt").alias("saved"))


def movies_to_refetch(requests: DataFrame, responses: DataFrame, catalog: DataFrame,
                      max_age_days: int = 90) -> DataFrame:
    """Which movies, of those requested before or in the catalog, the next run must ask for.

    ``missing``: no usable response yet. ``stale``: the newest usable one is more than
    ``max_age_days`` older than the newest response of all. A movie whose latest response is 404 is
    unknown to the service and left out. One row per movie, with the time of its newest usable
    response and whether it is in the catalog.
    """
    judged = responses.select("movie_id", "response_id", "fetched_at", "http_status",
                              usable_body("http_status", "body").alias("usable"))
    states = judged.groupBy("movie_id").agg(
        F.max_by("http_status", F.struct("fetched_at", "response_id")).alias("latest_status"),
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_fetched_at"))
    known = requests.select("movie_id", F.lit(False).alias("in_catalog")) \
        .unionByName(catalog.select(F.col("id").alias("movie_id"), F.lit(True).alias("in_catalog"))) \
        .filter("movie_id IS NOT NULL") \
        .groupBy("movie_id").agg(F.bool_or("in_catalog").alias("in_catalog"))
    newest = responses.select(F.max(F.unix_micros("fetched_at"))).scalar()
    age = newest - F.unix_micros("last_fetched_at")
    reason = F.when(F.col("last_fetched_at").isNull(), "missing") \
        .when(age > max_age_days * 86_400_000_000, "stale")
    return known.join(states, "movie_id", "left") \
        .filter(F.coalesce(F.col("latest_status") != 404, F.lit(True))) \
        .select("movie_id", reason.alias("reason"), "last_fetched_at", "in_catalog") \
        .filter("reason IS NOT NULL")
