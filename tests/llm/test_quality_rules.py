"""Rule statistics against plain counting, and the forest on documents it was not fitted on."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import byte_words
from marquee.llm.quality_rules import COUNTS, count_statistics, grow_forest, judge_quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), len(re.findall(r"[A-Z]", text)),
            len(re.findall(r"[!?]", text))]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab Añ\n\t\r\v!#|　\xa0日😀"), max_size=60), max_size=6),
       st.sampled_from([1, 7, 1 << 20]))
def test_statistics_equal_plain_counts(texts, chunk):
    before, byte_words._CHUNK = byte_words._CHUNK, chunk
    try:
        got = count_statistics([t.encode() for t in texts])
    finally:
        byte_words._CHUNK = before
    for k, text in enumerate(texts):
        assert [int(got[c][k]) for c in COUNTS] == plain_counts(text)


def test_forest_finds_the_odd_rows():
    rng = np.random.default_rng(1)
    rows = np.vstack([rng.normal(0, 1, (3000, 3)), rng.normal(8, 1, (30, 3))])
    scores = grow_forest(rows).scores(rows)
    assert scores[3000:].min() > np.quantile(scores[:3000], 0.98)
    assert (grow_forest(np.zeros((1, 3))).scores(np.zeros((4, 3))) <= 1).all()


def documents(rng, n):
    """Made-up texts: plain sentences, and the same with a symbol after each word or all shouted."""
    words = [f"w{i}" for i in range(400)] + ["Once", "end."]
    for i in range(n):
        text = list(rng.choice(words, rng.integers(30, 300)))
        kind = i % 10
        if kind == 0:
            text = [w + "###" for w in text]
        if kind == 1:
            text = ["WORD" + w.upper() + "!!" for w in text]
        yield i, " ".join(text), int(kind > 1)


def test_verdicts_hold_for_unlabelled_documents(spark):
    rows = list(documents(np.random.default_rng(2), 600))
    odd = [(1000, None), (1001, ""), (1002, "nine words are too few for any document here"),
           (1003, "the same five words again " * 50), (1004, "word " * 9 + "w" * 200_000),
           (1005, rows[5][1]), (1005, rows[5][1]), (None, rows[5][1])]
    docs = spark.createDataFrame([(i, t, 7) for i, t, _ in rows] + [(i, t, 7) for i, t in odd],
                                 "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows if i % 3] + [(1, None, 0), (None, 1, 0)],
                                   "doc_id long, quality int, n_words int")
    judged = judge_quality(docs, labels).collect()
    assert len(judged) == docs.count()
    kept = {r.doc_id: r.kept for r in judged}
    unseen = [(i, bool(q)) for i, _, q in rows if i % 3 == 0]
    assert sum(kept[i] == q for i, q in unseen) >= 0.97 * len(unseen)
    assert [kept[i] for i in (1000, 1001, 1002, 1003, 1005, None)] == [False] * 4 + [True] * 2


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, None)]])
def test_without_both_labels_only_the_fixed_limits_reject(spark, labels):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(20))), (2, "### " * 40), (3, "no")],
                                 "doc_id long, text string")
    judged = judge_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert {r.doc_id: r.kept for r in judged.collect()} == {1: True, 2: False, 3: False}
    empty = judge_quality(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int"))
    assert empty.collect() == []
