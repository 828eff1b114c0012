"""The distributed fetcher against a scripted client (no network)."""

import sys

import pandas as pd
import pytest
from pyspark import cloudpickle

from marquee.operators.fetch_reports import call_report
from marquee.sources import fetch
from marquee.sources.fetch import Answer, FetchPolicy, fetch_movies

# The scripted client lives in this test module, which the Python workers cannot import.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Made-up service replies per movie id, attempt by attempt.
SCRIPT = {
    1: [Answer(200, '{"id": 1, "title": "One"}', None)],
    2: [Answer(404, '{"code": 404}', "HTTP 404")],
    3: [Answer(429, '{"code": 429}', "HTTP 429"), Answer(200, '{"id": 3}', None)],
    4: [Answer(None, None, "timeout")] * 5,
    5: [Answer(200, '{"id": 5, "title": "Cut', None)],
    6: [Answer(503, "{}", "HTTP 503")] * 2 + [Answer(200, '{"id": 6}', None)],
}


class ScriptedClient:
    def __init__(self, policy):
        self.policy = policy

    def get(self, movie_id, attempt, request):
        return SCRIPT[movie_id][attempt - 1]

    def close(self):
        pass


def test_retries_and_outcomes(spark):
    requests = spark.createDataFrame([(100 + i, i) for i in SCRIPT], "request_id long, movie_id long")
    # Made-up endpoint and token; the scripted client never connects.
    policy = FetchPolicy("https://movies.invalid/3/movie", "token")
    waits = []
    rows = fetch_movies(requests, policy, ScriptedClient, num_partitions=3,
                        sleep=waits.append).collect()
    by_movie = {}
    for r in rows:
        by_movie.setdefault(r.movie_id, []).append((r.attempt, r.http_status))
    assert sorted(by_movie[1]) == [(1, 200)]
    assert sorted(by_movie[2]) == [(1, 404)]
    assert sorted(by_movie[3]) == [(1, 429), (2, 200)]
    assert sorted(by_movie[4]) == [(1, None), (2, None), (3, None), (4, None)]
    assert sorted(by_movie[5]) == [(1, 200)]
    assert sorted(by_movie[6]) == [(1, 503), (2, 503), (3, 200)]


@pytest.mark.parametrize("url,token", [("", "t"), ("https://x", ""), ("  ", "t")])
def test_policy_needs_url_and_token(spark, url, token):
    requests = spark.createDataFrame([(1, 1)], "request_id long, movie_id long")
    with pytest.raises(ValueError):
        fetch_movies(requests, FetchPolicy(url, token), ScriptedClient)


def test_policy_hides_the_token():
    assert "secret" not in repr(FetchPolicy("https://x", "secret"))


def test_waits_as_asked_and_passes_replies_on_in_chunks():
    class Throttled(ScriptedClient):
        def get(self, movie_id, attempt, request):
            if movie_id or attempt > 2:
                return Answer(200, "{}", None)
            return Answer(429, None, "HTTP 429", 7.0 if attempt == 1 else None)

    waits, policy = [], FetchPolicy("https://movies.invalid", "token")
    run = fetch._fetch_partition(policy, Throttled, waits.append)
    requests = pd.DataFrame({"request_id": range(100), "movie_id": range(100)})
    sizes = [len(out) for out in run(iter([requests]))]
    assert waits == [7.0, 0.6]
    assert sizes == [fetch.CHUNK + 2, fetch.CHUNK, fetch.CHUNK, 100 - 3 * fetch.CHUNK]


@pytest.mark.parametrize("header,seconds", [
    ("120", 120), (" 0 ", 0), ("Wed, 21 Oct 2015 07:28:00 GMT", 0), (None, None), ("soon", None)])
def test_retry_after_header(header, seconds):
    assert fetch.seconds_to_wait(header) == seconds


class AskingToWait(ScriptedClient):
    def get(self, movie_id, attempt, request):
        answer = super().get(movie_id, attempt, request)
        return answer._replace(retry_after=5.0 * attempt) if answer.status == 503 else answer


def test_calls_and_waits_per_request(spark):
    requests = spark.createDataFrame([(100 + i, i) for i in SCRIPT], "request_id long, movie_id long")
    policy = FetchPolicy("https://movies.invalid/3/movie", "token")
    report = call_report(fetch_movies(requests, policy, AskingToWait, sleep=lambda seconds: None))
    assert sorted(tuple(r) for r in report.collect()) == [
        (101, 1, 1, 0.0, 200, True), (102, 2, 1, 0.0, 404, False), (103, 3, 2, 0.3, 200, True),
        (104, 4, 4, pytest.approx(2.1), None, False), (105, 5, 1, 0.0, 200, False),
        (106, 6, 3, 15.0, 200, True)]
