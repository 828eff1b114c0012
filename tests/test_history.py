"""Record history and refetch planning on hand-made rows."""

import datetime as dt
import random

import pytest

from marquee.operators.fetch_reports import movies_to_refetch
from marquee.operators.history import record_history

START = dt.datetime(2026, 3, 1)


def at(hours):
    return START + dt.timedelta(hours=hours)


def plain_history(records):
    out = []
    for key in {r[0] for r in records if r[0] is not None and r[1] is not None}:
        rows = sorted((r[1:] for r in records if r[0] == key and r[1] is not None), key=lambda r: r[:2])
        versions = []
        for time, _, *values in rows:
            if not versions or versions[-1][0] != values:
                versions.append([values, 0, time])
            versions[-1][1] += 1
        ends = [v[2] for v in versions[1:]] + [None]
        out += [(key, i + 1, *v[0], v[1], v[2], end) for i, (v, end) in enumerate(zip(versions, ends))]
    return set(out)


@pytest.mark.parametrize("part", ["hour", "day", "year"])
def test_versions_of_records_in_any_storage_order(spark, part):
    rng = random.Random(4)
    records = [(rng.choice([1, 1, 1, 2, None]), at(rng.randrange(100) if rng.random() < .97 else 0), n,
                rng.choice(["a", "a", None]), rng.choice([5, 5, 5, None])) for n in range(400)]
    records += [(3, at(5), 900, None, None), (4, at(1), 901, "x", 1), (4, at(1), 902, "y", 1),
                (4, at(80), 903, "x", 1), (5, None, 904, "x", 1)]
    rng.shuffle(records)
    df = spark.createDataFrame([(*r, "extra") for r in records],
                               "id long, fetched_at timestamp, response_id long, title string, "
                               "budget long, version string").repartition(5)
    got = record_history(df, ["title", "budget"], part=part)
    assert got.columns == ["id", "version", "title", "budget", "snapshots", "valid_from", "valid_to"]
    assert {tuple(r) for r in got.collect()} == plain_history(records)


def test_refetch_missing_and_stale_movies(spark):
    usable, day = '{"id": 1}', 24
    responses = spark.createDataFrame([
        (1, 1, 200, at(0), usable), (2, 1, 500, at(100 * day), "{}"),     # stale, then failed
        (3, 2, 200, at(10 * day), usable),                               # exactly 90 days old
        (4, 3, 200, at(0), usable), (5, 3, 404, at(5), "{}"),            # gone from the service
        (6, 4, 404, at(1), "{}"), (7, 4, None, at(1), None),             # later response has no status
        (8, 5, 200, at(99 * day), "{}"),                                 # answered without a record
        (9, 9, 200, at(0), usable)],                                     # neither asked for nor known
        "response_id long, movie_id long, http_status int, fetched_at timestamp, body string")
    requests = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, 6)], "movie_id long")
    catalog = spark.createDataFrame([(1,), (7,), (3,)], "id long")
    got = {tuple(r) for r in movies_to_refetch(requests, responses, catalog).collect()}
    assert got == {(1, "stale", at(0), True), (4, "missing", None, False), (5, "missing", None, False),
                   (6, "missing", None, False), (7, "missing", None, True)}
    none = movies_to_refetch(requests.limit(0), responses.limit(0), catalog)
    assert {r.reason for r in none.collect()} == {"missing"}
