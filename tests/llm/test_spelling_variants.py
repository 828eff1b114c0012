"""Spelling variants against a comparison of all pairs of words."""

import numpy as np
import pytest

from marquee.llm import spelling_variants as sv


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def all_pairs(counts):
    form, near = {}, {}
    for word, n in counts.items():
        others = sorted((-m, o) for o, m in counts.items() if differ_by_one(word, o))
        near[word] = len(others)
        form[word] = others[0][1] if others and -others[0][0] >= 10 * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, near[word], counts.get(form[word])))
    return out


@pytest.mark.parametrize("list_words", [1, 4, 64])
def test_equals_all_pairs(spark, monkeypatch, list_words):
    """Short lists divide every gap down to one character."""
    monkeypatch.setattr(sv, "LIST_WORDS", list_words)
    rng = np.random.default_rng(3)
    words = {"a" * k for k in range(1, 12)} | {"abababab", "babababa", "ababababa", "ñandúes", "ñandues"}
    for _ in range(25):
        word = "".join(rng.choice(list("abcé"), rng.integers(7, 12)))
        for _ in range(12):
            at = rng.integers(0, len(word))
            words |= {word, word[:at] + word[at + 1:], word[:at] + "é" + word[at + 1:],
                      word[:at] + "b" + word[at:]}
            word = word[:at] + "c" + word[at + 1:]
    counts = {w: int(10 ** rng.uniform(0.4, 5)) for w in sorted(words)}
    rows = spark.createDataFrame([(n, w, 0) for w, n in counts.items()] + [(5, None, 0), (None, "x", 0)],
                                 "n long, word string, gram int")
    got = sv.spelling_variants(rows)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == all_pairs(counts)
    assert got.count() == len(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame(
        [(1, "Président PRÉSIDENT président, pre-sident2presidents", "x"), (2, None, "x"), (3, "", "x"),
         (4, "presidents ЖПрезидент Presidents", "x")], "doc_id long, text string, word string")
    assert [r.word for r in sv.text_words(docs).filter("doc_id = 1").collect()] == [
        "président", "prÉsident", "président", "pre", "sident", "presidents"]
    assert {tuple(r) for r in sv.count_words(sv.text_words(docs)).collect()} == {
        ("président", 2), ("presidents", 3)}


def test_empty_table(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
