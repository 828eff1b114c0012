import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import fuzzy_passages as job


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=12, unique=True))
def test_best_chain_equals_that_of_all_orders(matches):
    def score(chain):
        gaps = sum(b[0] - a[0] + b[1] - a[1] for a, b in zip(chain, chain[1:]))
        return job.SEED_WORDS * len(chain) - job.GAP_COST * gaps

    best = {}
    for m in sorted(matches):
        before = [best[p] + [m] for p in best if p[0] < m[0] and p[1] < m[1]]
        best[m] = max([[m], *before], key=score)
    found = [[matches[i] for i in chain] for chain in job.chains(matches)]
    assert sorted(m for c in found for m in c) == sorted(matches)
    assert all(a[0] < b[0] and a[1] < b[1] for c in found for a, b in zip(c, c[1:]))
    assert abs(max(map(score, found)) - max(map(score, best.values()))) < 1e-9


def test_every_stretch_has_a_seed_and_loops_have_few():
    draw = random.Random(2)
    for period in (1, 2, 7, 19, 33, 500):
        loop = [f"w{draw.randrange(1000)}" for _ in range(period)]
        _, at, *_ = job.seeds(" ".join((loop * 500)[:500]), job.Hashes())
        edges = [-1, *at, 500 - job.SEED_WORDS + 1]
        assert all(b - a <= job.SPACING for a, b in zip(edges, edges[1:]))
        assert len(at) < 80


def test_marks_lose_no_passage():
    draw, kept = np.random.default_rng(4), 0
    for _ in range(2000):
        a = draw.integers(0, 2**63, draw.integers(6, 300)).astype(np.uint64)
        at = int(draw.integers(0, len(a) - 5))
        lead, tail = draw.integers(0, 70, 2)
        b = np.where(draw.random(len(a)) < draw.choice([0, 0.1, 0.2]), a + np.uint64(1), a)
        b[:max(0, at - lead)] += np.uint64(1)
        b[at + 6 + tail:] += np.uint64(1)
        b[at:at + 6] = a[at:at + 6]
        marks = [np.pad((x % np.uint64(255) + np.uint64(1)).astype(np.uint8), job.AROUND)
                 [None, at:at + 2 * job.AROUND + 6] for x in (a, b)]
        first, end, *_ = job.align(a, b, [(at, at)])
        possible = bool(job.possible_passage(*marks)[0])
        assert possible or end - first < job.MIN_WORDS
        kept += possible
    assert 200 < kept < 1500


def test_planted_passages_are_found(spark):
    draw = random.Random(8)
    words = lambda n: [f"W{draw.randrange(10**6)}é" for _ in range(n)]
    passages, rows, where = [words(n) for n in (51, 60, 90, 400)], [], {}
    for i in range(60):
        passage = list(passages[i % 4])
        if i >= 20:
            for _ in range(len(passage) // 30):
                at = draw.randrange(len(passage))
                passage[at:at + 1] = words(draw.randrange(3))
        before = words(draw.randrange(300))
        text = " ".join(before + passage + words(draw.randrange(300)))
        start = len(" ".join(before)) + bool(before)
        where[i] = start, start + len(" ".join(passage))
        rows.append((i, text, 0))
    rows += [(100 + i, " ".join(words(400)), 0) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id int").repartition(3)
    out = job.fuzzy_passages(docs).collect()
    covered = defaultdict(set)
    for r in out:
        assert r.doc_id % 4 == r.other_id % 4 and max(r.doc_id, r.other_id) < 100
        for doc, start, end in ((r.doc_id, r.start, r.end), (r.other_id, r.other_start, r.other_end)):
            overlap = min(end, where[doc][1]) - max(start, where[doc][0])
            assert overlap >= 0.95 * (end - start)
            covered[doc].update(range(start, end))
    whole = {i for i, c in covered.items() if len(c) >= 0.8 * (where[i][1] - where[i][0])}
    assert whole >= set(range(20)) and len(whole) >= 54


def test_changed_passages_share_seeds():
    draw, hashes, lost = random.Random(5), job.Hashes(), 0
    words = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    for i in range(300):
        passage = words((51, 60, 100)[i % 3])
        copy = passage[:]
        for at in draw.sample(range(len(copy)), round(0.18 * len(copy))):
            copy[at] = words(1)[0]
        a, b = (job.seeds(" ".join(words(40) + p + words(40)), hashes, job.CLOSE)[0] for p in (passage, copy))
        lost += not len(np.intersect1d(a, b))
    assert lost <= 6
    loop = " ".join(words(19) * 100)
    assert len(job.seeds(loop, hashes, job.CLOSE)[0]) < len(job.seeds(loop, hashes)[0]) + 80


def test_changed_passages_are_found(spark):
    draw, rows = random.Random(6), []
    words = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    for i in range(120):
        passage = words((56, 70, 100)[i % 3])
        copy = passage[:]
        for at in draw.sample(range(3, len(copy) - 3), round(0.17 * len(copy))):
            copy[at] = words(1)[0]
        rows += [(2 * i + k, " ".join(words(40) + p + words(40))) for k, p in enumerate((passage, copy))]
    found = job.fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.doc_id // 2 == r.other_id // 2 for r in found)
    assert len({r.doc_id // 2 for r in found}) >= 108


def test_passage_whose_parts_stand_in_earlier_texts(spark):
    draw, rows = random.Random(7), []
    words = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    for i in range(60):
        passage, more = words(80), (0, 3, 5)[i % 3]
        for k, part in enumerate((passage[:40 + more], passage[40 - more:], passage, passage)):
            rows.append((4 * i + k, " ".join(words(30) + part + words(30))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {(r.doc_id, r.other_id): r.n_words for r in job.fuzzy_passages(docs).collect()}
    assert found == {(4 * i + 3, 4 * i + 2): 80 for i in range(60)}


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(70))
    docs = spark.createDataFrame([(None, text), (None, text), (1, None), (2, ""), (3, "a b"), (3, text[:90])],
                                 "doc_id long, text string")
    (row,) = job.fuzzy_passages(docs).collect()
    assert (row.start, row.end, row.n_words, row.agreement) == (0, len(text), 70, 1.0)
    assert job.fuzzy_passages(docs.limit(0)).count() == 0


def test_seeds_of_a_text_do_not_depend_on_its_neighbours():
    draw = random.Random(9)
    words = lambda n: [f"Wört{draw.randrange(10**6)}" for _ in range(n)]
    texts = [" ".join(words(n)) for n in (300, 0, 5, 6, 17, 45, 2)] + [" ".join(words(7) * 40), "", "— İ ΣΑΣ σας"] * 2
    hashes = job.Hashes()
    found, chars, first = hashes.of_texts(texts)
    keys, at = job.text_seeds(found, first, job.CLOSE)
    marks, ends = job.text_marks(found, first)
    for i, text in enumerate(texts):
        here = (at >= first[i]) & (at < first[i + 1])
        alone = job.seeds(text, hashes, job.CLOSE)
        assert [x.tolist() for x in alone[:3]] == [
            x.tolist() for x in (keys[here], at[here] - first[i], chars[at[here]])]
        assert alone[3] == marks[ends[i]:ends[i + 1]].tobytes()
        assert [m.start() for m in job.WORD.finditer(text)] == chars[first[i]:first[i + 1]].tolist()
    assert found[-1] == found[-2]


def test_a_run_keeps_little_more_than_the_texts_on_disk(spark, monkeypatch, tmp_path):
    draw, folders = random.Random(10), []
    texts = [" ".join(f"w{draw.randrange(10**5)}" for _ in range(500)) for _ in range(1000)]
    rows = [(i, text) for i, text in enumerate(texts + texts[:50])]

    def folder(_, name):
        folders.append(tmp_path / f"{name}-{len(folders)}")
        return str(folders[-1])

    monkeypatch.setattr(job, "scratch_path", folder)
    assert job.fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 50
    kept = sum(f.stat().st_size for path in folders for f in path.rglob("*.parquet"))
    assert folders and kept < sum(len(text) for _, text in rows)


def test_marks_of_both_texts_are_shuffled_once(spark):
    stored = spark.createDataFrame([(0, "a b"), (1, "a b")], "row_id long, text string")
    links = "links array<struct<word:int,other_word:int,char:int,other_char:int>>"
    chained = spark.createDataFrame([(1, 0, [(0, 0, 0, 0)])], f"row_id long, other_id long, {links}")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = job.without_short_lines(chained, stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("ReusedExchange") == 1
