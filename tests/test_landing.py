"""Body validation, landing and report storage, on responses built here.

The bodies below are made up for the test, including the deliberately broken ones.
"""

import json

import pytest

from marquee.schemas import RAW_MOVIE_SCHEMA
from marquee.sources.landing import land_documents, parse_documents, quarantined, usable_documents
from marquee.sources.tables import Tables, read_raw_json

BODIES = {
    1: (200, '{"id": 1, "title": "Fine", "genres": [{"id": 1, "name": "Drama"}]}', None),
    2: (200, "", "empty"),
    3: (200, "   ", "empty"),
    4: (200, None, "empty"),
    5: (200, '{"id": 5, "title": "Cut', "unparsable"),
    6: (200, "{}", "no_fields"),
    7: (200, "null", "no_fields"),
    8: (200, "[1, 2]", "no_fields"),
    9: (200, '{"id": 9, "budget": "abc"}', "type_mismatch"),
    10: (200, '{"id": 10, "runtime": 95.5}', "type_mismatch"),
    11: (200, '{"id": 11, "vote_count": "12"}', "type_mismatch"),
    12: (200, '{"id": 12, "extra": {"x": 1}, "popularity": 3}', None),
    13: (200, '{\n  "id": 13,\n  "title": "Pretty"\n}', None),
    14: (404, '{"code": 404}', None),
    15: (None, None, None),
    16: (200, '{"id": 16, "genres": "Drama"}', "type_mismatch"),
    17: (200, '{"id": 17, "title": "Caf\\u00e9", "adult": null}', None),
    18: (200, '{"id": 18, "id2": 99999999999999999999999}', None),
    19: (200, '{"id": 99999999999999999999999}', "type_mismatch"),
    20: (200, '{"id": 20} trailing', "unparsable"),
}


@pytest.fixture()
def responses(spark):
    rows = [(rid, rid, status, body) for rid, (status, body, _) in BODIES.items()]
    return spark.createDataFrame(rows, "response_id long, movie_id long, http_status int, "
                                 "body string")


def test_quarantine_reasons(responses):
    got = {r.response_id: r.reason for r in quarantined(responses).collect()}
    want = {rid: reason for rid, (_, _, reason) in BODIES.items() if reason}
    assert got == want


def test_usable_documents_are_single_lines_with_equal_values(responses):
    docs = {r.response_id: r.line for r in usable_documents(responses).collect()}
    assert set(docs) == {1, 9, 10, 11, 12, 13, 16, 17, 18, 19}
    for rid, line in docs.items():
        assert "\n" not in line
        assert json.loads(line) == json.loads(BODIES[rid][1])


def test_landing_writes_ndjson_and_replaces(spark, responses, tmp_path):
    path = str(tmp_path / "landing")
    land_documents(responses, path)
    land_documents(responses, path)
    lines = spark.read.text(path).collect()
    assert len(lines) == 10


def files_of(path):
    return {f.parent.name: f.name for f in path.glob("bucket=*/*.parquet")}


def test_text_fields_take_text_only(spark, tmp_path):
    lines = ['{"id": 1, "title": 123, "status": true, "overview": {"a": 1}, "tagline": null}',
             '{"id": 2, "title": "123", "status": "Released", "overview": "a \\"b\\" \\u00e9"}', '{"id": 3, "ti']
    docs = spark.createDataFrame([(x,) for x in lines], "line string")
    docs.write.text(str(tmp_path / "landed"))
    columns = ["id", "title", "status", "overview", "tagline"]
    for df in (read_raw_json(spark, str(tmp_path / "landed")), parse_documents(docs)):
        assert df.schema == RAW_MOVIE_SCHEMA
        found = {tuple(r) for r in df.filter("id < 3").select(columns).collect()}
        assert found == {(1, None, None, None, None), (2, "123", "Released", 'a "b" é', None)}
        assert df.count() == 3


def test_bodies_are_parsed_once_for_landing(spark, sf0001):
    plan = usable_documents(Tables(spark, sf0001).responses())._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line.split("(")[0] and "parseJson" in line]
    assert "parseJson" in plan
