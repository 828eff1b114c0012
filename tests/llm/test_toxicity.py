import os
import random

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import toxicity


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity.toxicity_scores(spark, tables)
    labels = toxicity.read_table(spark, tables, "labels")
    rows = scores.filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count()
    n = {(r.toxic, r.predicted): r["count"] for r in rows.collect()}
    assert n[1, 1] >= 0.8 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.02 * n[0, 0]


def test_training_reads_whole_texts(spark):
    draw = random.Random(3)
    rows = [(i, " ".join([f"w{draw.randrange(500)}" for _ in range(2500)] + ["grumble"] * (i % 2)))
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    texts, toxic = toxicity.coded_texts(toxicity.sample_labelled(docs, labels, toxicity.Fit()).toArrow())
    assert [len(t) for t in texts] == [2500 + x for x in toxic]
    assert len(texts) > 100 and 0 < sum(toxic) < len(toxic)


def test_repeated_ids_count_once(spark):
    docs = spark.createDataFrame([(i, f"b{i}") for i in range(40)] + [(1, f"a{i}") for i in range(60)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    picked = labels.filter(~toxicity.held_out()).count()
    texts, toxic = toxicity.coded_texts(toxicity.sample_labelled(docs, labels, toxicity.Fit()).toArrow())
    assert len(texts) == len(toxic) == picked
    assert toxicity.sample_labelled(docs, labels, toxicity.Fit(documents=9)).count() == 9


def test_parts_of_texts_are_pooled():
    draw = np.random.default_rng(2)
    net = toxicity.Network.new(toxicity.Fit())
    laid = toxicity._lay_out([draw.integers(0, 1 << 34, n) for n in (1, 40, 0, 300, 7)])
    (top, best), (in_parts, places) = (net.strongest(*laid, part) for part in (1000, 9))
    assert np.allclose(top, in_parts, atol=1e-6) and (best == places).mean() > 0.99


def test_odd_rows(spark):
    draw = random.Random(1)
    word = lambda: f"w{draw.randrange(500)}"
    rows = [(i, " ".join([word() for _ in range(30)] + ["grumble"] * (i % 3 == 0)), 9.0)
            for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None, 1.0), (None, "", 1.0), (0, rows[0][1], 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    net = toxicity.fit_network(docs, labels)
    out = toxicity.score_documents(docs, net).collect()
    assert len(out) == 403 and all(0 <= r.score <= 1 for r in out)
    right = [r.predicted == (r.doc_id % 3 == 0) for r in out if r.doc_id is not None]
    assert np.mean(right) > 0.95
    left = toxicity.drop_toxic(docs, net)
    assert left.columns == docs.columns and left.count() == sum(r.predicted == 0 for r in out)
    none = toxicity.fit_network(docs, labels.limit(0))
    assert toxicity.score_documents(docs, none).agg(F.max("predicted")).first()[0] == 0
    assert toxicity.score_documents(docs.limit(0), net).count() == 0
