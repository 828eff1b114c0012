"""Stored reports, catalog merges and fetch outcomes on hand-made rows."""

from marquee.operators.fetch_reports import request_outcomes, run_summary
from marquee.operators.merge import upsert_by_key
from marquee.sources.landing import usable_documents
from test_market_reports import movies


def test_upsert_replaces_adds_and_keeps(spark):
    catalog = movies(spark, {"id": 1, "title": "old"}, {"id": 2, "title": "kept"})
    updates = movies(spark, {"id": 1, "title": "new", "runtime": 90.0}, {"id": 3, "title": "added"})
    merged = upsert_by_key(catalog, updates)
    assert {(r.id, r.title, r.runtime) for r in merged.collect()} == {
        (1, "new", 90.0), (2, "kept", None), (3, "added", None)}
    assert upsert_by_key(merged, updates).exceptAll(merged).isEmpty()


def test_outcomes_of_requests_and_runs(spark):
    requests = spark.createDataFrame([(1, 7, 50), (2, 7, 50), (3, 7, 51), (4, 8, 0)],
                                     "request_id long, run_id long, movie_id long")
    responses = spark.createDataFrame(
        [(10, 1, 1, 500, "{}"), (11, 1, 2, 200, '{"id": 50}'), (12, 2, 1, 200, "{}"), (14, 2, 2, None, None),
         (13, 2, 2, 503, "{}"), (15, 3, 1, 200, '{"id": 51, "id": 52}')],
        "response_id long, request_id long, attempt int, http_status int, body string")
    outcomes = request_outcomes(requests, responses)
    assert {tuple(r) for r in outcomes.collect()} == {
        (1, 7, 50, 2, 200, True), (2, 7, 50, 3, None, False), (3, 7, 51, 1, 200, True),
        (4, 8, 0, 0, None, False)}
    assert {tuple(r) for r in run_summary(outcomes).collect()} == {(7, 3, 2, 2, 1, 6), (8, 1, 1, 0, 1, 0)}


def test_repeated_keys_are_valid_in_any_session(spark):
    plain = spark.newSession()
    plain.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    row = plain.createDataFrame([(1, 1, 200, '{"id": 1, "id": 2}')],
                                "response_id long, movie_id long, http_status int, body string")
    assert usable_documents(row).count() == 1
