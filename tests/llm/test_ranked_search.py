"""Ranked search against a plain search of every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import ranked_search
from marquee.llm.ranked_search import plan_items, search_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(SMALL))


def plain_search(docs, items):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = Counter(t for _, c in counted for t in c)
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(sum(c.values()) for _, c in counted)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, c in counted:
            m = 75 + (25 * sum(c.values()) * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * ((10**9 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item_id, k + 1, d, -s) for k, (s, d) in enumerate(sorted(found)[:20])]
    return sorted(out)


def test_equals_plain_search(spark, monkeypatch):
    # Few cells: documents are scored a handful at a time.
    monkeypatch.setattr(ranked_search, "CELLS", 2_000)
    rng = np.random.default_rng(5)
    words = ["the", "The", "of", "ñu", "Ñu", "x1", "a-b", "naïve", "日本", "end."] \
        + [f"w{i}" for i in range(40)]
    text = lambda n: " ".join(rng.choice(words, n))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(40)]  # more equal scores than are returned
    docs += [(300, None), (301, ""), (302, "... !"), (303, text(30_000)), (None, text(20))]
    items = [(i, text(12)) for i in range(15)] + [(20, None), (21, "?"), (22, "of of OF the"),
                                                  (23, "nowhere"), (24, docs[7][1])]
    got = search_items(
        spark.createDataFrame([(d, t, "x", 1) for d, t in docs],
                              "doc_id long, text string, item_id string, score int"),
        spark.createDataFrame([(t, i, 0) for i, t in items],
                              "text string, item_id long, doc_id int"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_search(docs, items)


def test_blocks_of_items_give_the_same(spark, monkeypatch):
    docs = [(i, f"common word{i % 5} word{i % 3}") for i in range(30)]
    items = [(i, f"common word{i} word{i + 1}") for i in range(6)]
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 8)
    got = search_items(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == plain_search(docs, items)


@pytest.mark.parametrize("docs,items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_empty_tables(spark, docs, items):
    got = search_items(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert got.collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from("abcdefgh"), max_size=12), min_size=1, max_size=12))
def test_every_item_is_the_sum_of_its_terms(items):
    plan = plan_items(list(range(len(items))), [" ".join(i).encode() for i in items])
    if plan is None:
        assert not any(items)
        return
    holds = [Counter([int(t)]) for t in plan.leaves]
    for level in plan.levels:
        holds += [holds[a] + holds[b] for a, b in level]
    ends = [*plan.starts[1:], len(plan.parts)]
    got = [sum((holds[p] for p in plan.parts[a:b]), Counter()) for a, b in zip(plan.starts, ends)]
    names = {}
    for item, bag in zip([i for i in items if i], got):
        assert sorted(Counter(item).values()) == sorted(bag.values())
        for term, times in bag.items():
            names.setdefault(term, set()).update(t for t in item if item.count(t) == times)
            names[term] &= {t for t in item if item.count(t) == times}
    assert all(names.values())


def test_items_with_common_words_share_sums():
    shared = "one two three four five six seven eight"
    plan = plan_items([1, 2, 3], [f"{shared} {own}".encode() for own in ("x", "y", "z")])
    assert plan.nodes - len(plan.leaves) == 7
    assert len(plan.parts) == 6
