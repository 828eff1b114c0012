"""Fetching movie records from the movie-metadata web service, distributed over executors.

The id table is hash-partitioned by request id; each task opens one HTTP session and works
through its requests in turn, so the partition count bounds how many requests are in flight.
Every attempt becomes one output row, shaped like the stored fetch responses, so the same
landing, quarantine and outcome reports apply to a fresh fetch. Fetching is a side effect and
Spark may rerun a task, so callers write the attempts once (:func:`extract_movies`) and land
documents from that stored copy, never from a recomputation.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from email.utils import parsedate_to_datetime
from typing import Any, NamedTuple, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.landing import land_documents

ATTEMPT_SCHEMA = ("request_id long, movie_id long, attempt int, http_status int, error string, "
                  "fetched_at timestamp, body string, waited_s double")

#: Requests whose replies a task holds before it passes them on.
CHUNK = 32


@dataclass(frozen=True)
class FetchPolicy:
    """Where and how to fetch: ``GET {base_url}/{id}`` with a bearer token.

    Up to ``retries`` retries after the first attempt, on the ``retry_statuses`` and on
    connection errors and timeouts, waiting ``backoff_factor * 2 ** (attempt - 1)`` seconds, or
    as long as the service asks for in ``Retry-After``.
    """

    base_url: str
    token: str
    language: str = "en-US"
    append_to_response: str = "credits"
    timeout: float = 10.0
    retries: int = 3
    backoff_factor: float = 0.3
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)

    def validate(self) -> None:
        if not self.base_url or not self.base_url.strip():
            raise ValueError("the service URL must not be empty")
        if not self.token or not self.token.strip():
            raise ValueError("the access token must not be empty")
        if self.retries < 0:
            raise ValueError("retries must not be negative")

    def __repr__(self) -> str:
        return f"FetchPolicy(base_url={self.base_url!r}, token=<hidden>, retries={self.retries})"


class Answer(NamedTuple):
    """One reply: HTTP status (None when no answer came), body text, error text and the seconds
    the service asks to wait before a retry."""

    status: int | None
    body: str | None
    error: str | None
    retry_after: float | None = None


def seconds_to_wait(retry_after: str | None) -> float | None:
    """The wait a ``Retry-After`` header asks for, as seconds or as a date; None if unreadable."""
    value = (retry_after or "").strip()
    if value.isascii() and value.isdigit():
        return float(value)
    try:
        until = parsedate_to_datetime(value)
    except ValueError:
        return None
    if until.tzinfo is None:
        until = until.replace(tzinfo=dt.timezone.utc)
    return max(0.0, (until - dt.datetime.now(dt.timezone.utc)).total_seconds())


class MovieClient(Protocol):
    def get(self, movie_id: int, attempt: int, request: Mapping[str, Any]) -> Answer: ...

    def close(self) -> None: ...


class HttpMovieClient:
    """The real service client (one ``requests`` session per task)."""

    def __init__(self, policy: FetchPolicy):
        import requests

        self._requests = requests
        self.policy = policy
        self.session = requests.Session()
        self.session.headers.update({"Authorization": f"Bearer {policy.token}",
                                     "Accept": "application/json"})

    def get(self, movie_id: int, attempt: int, request: Mapping[str, Any]) -> Answer:
        p = self.policy
        url = f"{p.base_url.rstrip('/')}/{int(movie_id)}"
        params = {"language": p.language, "append_to_response": p.append_to_response}
        try:
            r = self.session.get(url, params=params, timeout=p.timeout)
        except self._requests.RequestException as exc:
            return Answer(None, None, type(exc).__name__)
        return Answer(r.status_code, r.text, None if r.status_code == 200
                      else f"HTTP {r.status_code}", seconds_to_wait(r.headers.get("Retry-After")))

    def close(self) -> None:
        self.session.close()


ClientFactory = Callable[[FetchPolicy], MovieClient]


def _fetch_partition(policy: FetchPolicy, factory: ClientFactory,
                     sleep: Callable[[float], None]) -> Callable[[Iterator[pd.DataFrame]],
                                                                 Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = factory(policy)
        try:
            for pdf in (whole.iloc[i:i + CHUNK] for whole in batches
                        for i in range(0, len(whole), CHUNK)):
                rows = []
                for request in pdf.to_dict("records"):
                    waited = 0.0
                    for attempt in range(1, policy.retries + 2):
                        answer = client.get(int(request["movie_id"]), attempt, request)
                        rows.append((request["request_id"], request["movie_id"], attempt,
                                     answer.status, answer.error,
                                     dt.datetime.now(dt.timezone.utc), answer.body, waited))
                        retry = answer.status is None or answer.status in policy.retry_statuses
                        if not retry or attempt > policy.retries:
                            break
                        wait = policy.backoff_factor * 2 ** (attempt - 1) \
                            if answer.retry_after is None else answer.retry_after
                        sleep(wait)
                        waited += wait
                yield pd.DataFrame(rows, columns=["request_id", "movie_id", "attempt",
                                                  "http_status", "error", "fetched_at", "body",
                                                  "waited_s"])
        finally:
            client.close()
    return run


def fetch_movies(requests: DataFrame, policy: FetchPolicy,
                 client_factory: ClientFactory = HttpMovieClient,
                 num_partitions: int | None = None,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One row per HTTP attempt for every request (``request_id``, ``movie_id`` and any
    columns the client wants to see). ``waited_s`` adds up the waits of a request before the
    attempt; ``sleep`` does the waiting. Lazy: nothing is fetched until an action runs."""
    policy.validate()
    parts = num_partitions or requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.repartition(parts, "request_id")
    attempts = spread.mapInPandas(_fetch_partition(policy, client_factory, sleep),
                                  ATTEMPT_SCHEMA)
    return attempts.withColumn("http_status", F.col("http_status").cast("int"))


def extract_movies(requests: DataFrame, policy: FetchPolicy, attempts_path: str,
                   landing_path: str, client_factory: ClientFactory = HttpMovieClient,
                   num_partitions: int | None = None,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every request, store the attempts once as Parquet, then land the usable documents
    from that stored copy as NDJSON (replacing earlier output). Returns the stored attempts."""
    attempts = fetch_movies(requests, policy, client_factory, num_partitions, sleep)
    attempts.write.mode("overwrite").parquet(attempts_path)
    stored = requests.sparkSession.read.parquet(attempts_path)
    keyed = stored.withColumn(
        "response_id", F.xxhash64("request_id", "attempt"))
    land_documents(keyed, landing_path)
    return stored
