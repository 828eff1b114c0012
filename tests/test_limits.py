"""Values at and beyond the limits of decimals, and bodies that are almost one JSON document."""

import json

from pyspark.sql import functions as F

from marquee.functions.json import parsed
from marquee.functions.rounding import exact_mean_rounded, exact_sum_rounded, round_half_up
from marquee.operators.aggregate import Metric, aggregate_by_dimension
from marquee.operators.search import filter_movies


def test_large_values_are_kept(spark):
    df = spark.createDataFrame([(1e22,), (1.0,), (None,), (float("nan"),)], "x double")
    row = df.agg(exact_sum_rounded("x"), exact_mean_rounded("x")).first()
    assert tuple(row) == (1e22, 5e21)
    big = spark.createDataFrame([(1e17,), (float("inf"),), (-1e300,), (2.675,)], "x double")
    assert [r[0] for r in big.select(round_half_up("x")).collect()] == [1e17, float("inf"), -1e300, 2.67]


def test_whole_numbers_stay_whole(spark):
    df = spark.createDataFrame([("a", 2 ** 53 + 1), ("a", 2)], "k string, n long")
    metrics = [Metric("n", a) for a in ("min", "max", "sum", "median")]
    assert tuple(aggregate_by_dimension(df, "k", metrics).first()) == ("a", 2, 2 ** 53 + 1, 2 ** 53 + 3, 2)


def test_only_one_document_is_valid(spark):
    bodies = ['{"id":1}', ' {"id":1}\n', '{"id":1}{"id":2}', '{"id":1}}', '{"id":1} x {"b":2}',
              'null x', 'null', '"abc" def', '"abc"', '1,2', '[1,"#end"]', '"a","#end"', '{"a":', "",
              '{"a":1,"a":2}', '1]', '[1']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    for body, valid in rows.select("body", parsed("body").isNotNull()).collect():
        try:
            json.loads(body)
            want = True
        except ValueError:
            want = False
        assert valid == want, body


def test_search_conditions(spark):
    df = spark.createDataFrame([(1, "Drama|War", "A b", None), (2, "drama", None, "X"), (3, None, "a", "x")],
                               "id int, genres string, cast string, director string")
    ids = lambda **how: [r.id for r in filter_movies(df, sort_by="id", **how).collect()]
    assert ids() == [1, 2, 3] and ids(genres=["DRAMA"]) == [1, 2] and ids(genres=["drama", "war"]) == [1]
    assert ids(actors=["a"], director="x") == [3] and ids(where={"director": None}) == []
    assert ids(predicates={"id": lambda c: c > 1}, where={"director": "X"}) == [2]
