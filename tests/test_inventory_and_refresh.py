"""Field inventory, monthly values, careers and whole refreshes on hand-made rows."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.operators.fetch_reports import run_latency
from marquee.operators.field_inventory import inventory, value_kinds
from marquee.plans import refresh as job
from marquee.plans.history import attention_by_month
from marquee.plans.people import careers
from marquee.schemas import CLEAN_MOVIE_SCHEMA, FETCH_REQUESTS_SCHEMA, FETCH_RESPONSES_SCHEMA, RAW_MOVIE_SCHEMA
from marquee.sources.tables import Tables, read_catalog

JANUARY = dt.datetime(2026, 1, 31, 23, 59, 59)


def responses(spark, *rows):
    """Rows of (movie, status, time, body)."""
    return spark.createDataFrame([(i, i, movie, 1, status, None, time, body)
                                  for i, (movie, status, time, body) in enumerate(rows)], FETCH_RESPONSES_SCHEMA)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_kinds_of_values():
    assert value_kinds('{"a": [1, 1.0, [true], {"b": null}], "": {"a": "x"}, "c": -1e3, "d": ' + "9" * 5000 + "}") == {
        ("a", "array"), ("a[]", "integer"), ("a[]", "decimal"), ("a[]", "array"), ("a[][]", "boolean"),
        ("a[]", "object"), ("a[].b", "null"), ("", "object"), (".a", "string"), ("c", "decimal"), ("d", "integer")}


def test_inventory_counts_documents(spark):
    docs = spark.createDataFrame(
        [('{"id": 1, "genres": [{"name": "A"}, {"name": "B"}], "new": "\\ud800"}', JANUARY),
         ('{"id": 1.5, "genres": [], "\\ud800": 0}', JANUARY + dt.timedelta(1)), ('{"id": 2}', JANUARY + dt.timedelta(2))],
        "line string, fetched_at timestamp")
    got = {(r.path, r.json_type): (r.responses, (r.last_seen - r.first_seen).days, r.declared)
           for r in inventory(docs).collect()}
    assert got == {("id", "integer"): (2, 2, True), ("id", "decimal"): (1, 0, True), ("genres", "array"): (2, 1, True),
                   ("genres[]", "object"): (1, 0, True), ("genres[].name", "string"): (1, 0, True),
                   ("new", "string"): (1, 0, False), ("?", "integer"): (1, 0, False)}
    assert inventory(docs.limit(0)).count() == 0


def test_months_without_fetches_repeat_the_last_values(spark):
    later = JANUARY + dt.timedelta(seconds=1)
    got = rows(attention_by_month(responses(
        spark, (1, 200, JANUARY, '{"id": 1, "popularity": 2, "vote_count": 10}'),
        (1, 200, JANUARY - dt.timedelta(1), '{"id": 1, "popularity": 1.5, "vote_count": 12}'),
        (1, 200, dt.datetime(2026, 3, 5), '{"id": 1, "popularity": "9", "vote_count": 7}'),
        (2, 200, later, '{"id": 2}'), (3, 200, later, '{"title": "no id"}'),
        (4, 404, dt.datetime(2026, 4, 1), "{}"))))
    month = lambda m: dt.date(2026, m, 1)
    assert got == {(1, month(1), 2, 2.0, 10, None), (1, month(2), 0, 2.0, 10, 0), (1, month(3), 1, 2.0, 7, -3),
                   (1, month(4), 0, 2.0, 7, 0), *((2, month(m), int(m == 2), None, None, None) for m in (2, 3, 4))}


def test_careers_by_person_id(spark):
    person = lambda i, name, job=None: {"id": i, "name": name, "job": job}

    def record(movie, cast, crew, date="2001-02-03", status="Released"):
        record = {"id": movie, "title": "T", "status": status, "release_date": date,
                  "credits": {"cast": cast, "crew": crew}}
        return tuple(record.get(f) for f in RAW_MOVIE_SCHEMA.names)

    made = [record(1, [person(7, "Zoë"), person(None, "X")], [person(7, "Zoe", "Director"), person(8, None)]),
            record(1, [person(7, "Zoë")], None, "1999"), record(2, None, [person(7, "Zoe", "Co-Director")], ""),
            record(3, [person(7, "Zed")], [], status="Planned"), record(4, [person(9, "B"), person(9, "A")], [])]
    first, last = dt.date(1999, 1, 1), dt.date(2001, 2, 3)
    assert rows(careers(spark.createDataFrame(made, RAW_MOVIE_SCHEMA))) == {
        (7, "Zoe", 2, 2, 1, 1, first, last), (8, None, 0, 1, 0, 0, last, last), (9, "A", 2, 1, 1, 0, last, last)}


def test_latency_of_runs(spark):
    requests = spark.createDataFrame([(i, i // 3, 5, JANUARY) for i in range(4)], FETCH_REQUESTS_SCHEMA)
    answers = [(0, 503, 1.0), (0, 200, 2.5), (1, None, 0.5), (1, 302, 0.25), (9, 200, 9.0)]
    got = rows(run_latency(requests, spark.createDataFrame(
        [(i, r, 5, 1, status, None, JANUARY + dt.timedelta(seconds=s), None)
         for i, (r, status, s) in enumerate(answers)], FETCH_RESPONSES_SCHEMA)))
    assert got == {(0, 3, 4, 1, 0, 1, 1, 1, 2, 2 / 3, 1.5), (1, 1, 0, 0, 0, 0, 0, 0, 0, 0.0, None)}


def test_refresh_publishes_all_or_nothing(spark, tmp_path, monkeypatch):
    tables = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    base = str(tmp_path)
    assert job.published(spark, base) is None
    steps = {r.step: (r.rows_in, r.rows_out) for r in job.refresh(tables.responses(), tables.catalog(), base).collect()}
    assert steps["add"][1] + steps["replace"][1] == steps["clean"][1] > 0
    assert steps["publish"][1] == steps["publish"][0] + steps["add"][1] and steps["report"][1] == 10
    current = job.published(spark, base)
    catalog = read_catalog(spark, current.catalog)
    assert catalog.count() == steps["publish"][1]

    def fail(*_):
        raise OSError("reports cannot be written")

    with monkeypatch.context() as patch:
        patch.setattr(job, "write_reports", fail)
        with pytest.raises(OSError):
            job.refresh(tables.responses(), catalog, base)
    assert job.published(spark, base) == current
    again = {r.step: r.rows_out for r in job.refresh(tables.responses(), catalog, base).collect()}
    assert again["add"] == 0 and job.published(spark, base) != current


def test_refresh_counts_odd_rows_and_reads_responses_once_for_each_output(spark, tmp_path):
    movie = lambda i: json.dumps({
        "id": i, "title": "T", "status": "Released", "overview": "O", "tagline": "G", "release_date": "2001-02-03",
        "budget": 2000000, "revenue": 5000000, "vote_count": 3, "vote_average": 6.5, "popularity": 1.5,
        "runtime": 90, "original_language": "en"}, indent=1)
    made = responses(spark, (1, 200, JANUARY, movie(1)), (1, 200, JANUARY, movie(1)), (2, 200, JANUARY, movie(2)),
                     (3, 200, JANUARY, None), (4, 200, JANUARY, '{"id": "4"}'), (5, 404, JANUARY, "{}"),
                     (6, None, JANUARY, None)).collect()
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    received = spark.createDataFrame(spark.sparkContext.parallelize(made, 2).map(seen), FETCH_RESPONSES_SCHEMA)
    ids = StructType([StructField("id", LongType())])
    catalog = spark.createDataFrame([(1,), (1,), (7,), (7,), (None,)], ids)
    catalog = catalog.select(*[F.col("id") if f.name == "id" else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in CLEAN_MOVIE_SCHEMA])
    steps = lambda df: {r.step: (r.rows_in, r.rows_out) for r in df.collect()}
    assert steps(job.refresh(received, catalog, str(tmp_path / "odd"))) == {
        "land": (7, 4), "quarantine": (5, 2), "clean": (4, 2), "add": (2, 1), "replace": (2, 1),
        "publish": (5, 5), "report": (5, 10)}
    assert read.value == 2 * len(made)
    assert steps(job.refresh(received.limit(0), catalog.limit(0), str(tmp_path / "none"))) == {
        **dict.fromkeys(("land", "quarantine", "clean", "add", "replace", "publish"), (0, 0)), "report": (0, 10)}
