import random
from collections import Counter

import numpy as np

from marquee.llm import near_dedup
from marquee.llm.shingles import Hashes, shingles


def similarity(a, b):
    """Probability Jaccard by its definition, on the shingles themselves."""
    x, y = (Counter(tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))) for t in (a, b))
    union = set(x) | set(y)
    return sum(1 / sum(max(x[e] / x[d], y[e] / y[d]) for e in union) for d in set(x) & set(y))


def make_texts():
    draw = random.Random(3)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    texts = []
    for size in (6, 30, 120, 400, 900):
        base = words(size)
        texts.append(base)
        for edits in (0, 1, 2, 5, 9, 25):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = words(1)[0]
            texts.append(copy)
        texts.append(base + base[:3])
        texts.append(base * 2)
    return texts + [words(50) for _ in range(20)]


def test_classes_equal_those_of_all_pairs(spark):
    texts = make_texts()
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8 and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id string").repartition(5)
    out = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in out} == dict(enumerate(label))
    assert sorted(r.doc_id for r in out if r.is_kept) == sorted(set(label))
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(left.collect()) == sorted(r for r in rows if r[0] in set(label))


def test_blocks_join_what_all_pairs_join(spark, monkeypatch):
    draw = random.Random(4)
    base, rows = [f"w{i}" for i in range(60)], []
    for i in range(90):
        text = base[:]
        for _ in range(i % 5):
            text[draw.randrange(60)] = f"x{draw.randrange(10**6)}"
        rows.append((i % 3, i, text + text[:i % 4]))
    label = list(range(90))
    for i in range(90):
        for j in range(i % 3, i, 3):
            if similarity(rows[i][2], rows[j][2]) >= 0.8:
                label = [label[j] if x == label[i] else x for x in label]
    want = {frozenset(i for i in range(90) if label[i] == x) for x in label}
    hashes = Hashes()
    _, sketches = near_dedup.band_keys([shingles(hashes.of(" ".join(t))) for *_, t in rows])
    table = spark.createDataFrame(
        [(c, i, i, " ".join(t), s.tobytes()) for (c, i, t), s in zip(rows, sketches)],
        "cluster long, node long, label long, text string, sketch binary")
    for block in (256, 10):
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        found = list(range(90))
        for a, b in near_dedup.missing_links(table).collect():
            assert similarity(rows[a][2], rows[b][2]) >= 0.8 and a % 3 == b % 3
            found = [found[a] if x == found[b] else x for x in found]
        assert {frozenset(i for i in range(90) if found[i] == x) for x in found} == want
    assert 3 < len(want) < 90


def test_odd_rows(spark):
    rows = [(None, None), (None, None), (1, ""), (1, "!!"), (2, "a b"), (2, "a b"), (3, "A, b."),
            (None, "a b"), (4, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = near_dedup.near_duplicates(docs).collect()
    assert len(out) == 9 and sum(r.is_kept for r in out) == 6
    assert {r.class_id for r in out if r.doc_id in (2, 3)} == {2}
    assert near_dedup.drop_near_duplicates(docs).count() == 6
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_copies_of_texts_without_words(spark):
    texts = ["\U0001f642", "\U0001f642", "\U0001f642", "", "", "...", None, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    out = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in out} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7}
    assert near_dedup.drop_near_duplicates(docs).count() == 5


def test_signatures_estimate_the_similarity():
    hashes, texts = Hashes(), make_texts()[18:36]
    coded = [shingles(hashes.of(" ".join(t))) for t in texts]
    size, owner = 4000, np.repeat(np.arange(len(coded)), [len(np.unique(c)) for c in coded])
    element, weight = (np.concatenate(x) for x in zip(*[np.unique(c, return_counts=True)
                                                        for c in coded]))
    signs = near_dedup.signatures(owner, element, weight.astype(float), len(coded), size)
    for i in range(len(texts)):
        for j in range(i):
            exact = near_dedup.probability_jaccard(coded[i], coded[j])
            assert abs(exact - similarity(texts[i], texts[j])) < 1e-9
            assert abs((signs[i] == signs[j]).mean() - exact) < 0.05


def test_components_of_parts_and_of_the_whole(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(draw.randrange(100, 400), draw.randrange(100, 400))
                                                  for _ in range(200)]
    least = {n: n for link in links for n in link}
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    expected = {n: m for n, m in least.items() if n != m}
    edges = spark.createDataFrame(links, "a long, b long").repartition(7)
    for size in (1000, 40):
        rows = near_dedup.components(edges, size).collect()
        assert len(rows) == len(expected) and {r.node: r.label for r in rows} == expected
    assert near_dedup.components(edges.limit(0)).count() == 0


def test_long_chains_take_few_jobs(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    context = spark.sparkContext
    context.setJobGroup("long-chains", "components of a long chain")
    try:
        assert near_dedup.components(edges).filter("label = 0").count() == 300
        assert len(context.statusTracker().getJobIdsForGroup("long-chains")) <= 12
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
