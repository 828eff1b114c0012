import hashlib
import random
from collections import Counter

import numpy as np

from marquee.llm import exact_substrings as job


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if counts[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()),
                    hashlib.sha256(kept).hexdigest()))
    return out


def make_texts():
    draw = random.Random(2)
    new = lambda n: "".join(draw.choice("abcdeé ") for _ in range(n))
    shared, line = new(900), new(60)
    texts = [None, "", "x" * 399, "y" * 401, "z" * 1500, new(2000), line * 30, line * 9, shared,
             new(50) + shared[:500] + new(50), new(9) + shared[300:] + new(3), shared[100:450] + new(200),
             "a" * 700 + new(20) + "a" * 700, "y" * 400]
    base = new(3000)
    for _ in range(6):
        copy = list(base)
        for _ in range(3):
            copy[draw.randrange(len(copy))] = "#"
        texts.append("".join(copy))
    for _ in range(8):
        texts.append(new(draw.randrange(300)) + shared[200:640] + new(draw.randrange(300)))
    return texts + [base, base, texts[5][:380] + new(100)]


def test_removed_bytes_equal_those_of_all_strings(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, data string").repartition(4)
    want = dict(enumerate(brute_force(texts)))
    for most in (job.MOST, 2):
        out = job.repeated_substrings(docs, most=most).collect()
        assert {r.doc_id: tuple(r)[1:] for r in out} == want and len(out) == len(texts)


def test_no_rows_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "q" * 450), (None, "q" * 450), (1, None)],
                                 "doc_id int, text string")
    assert sorted(r.n_removed for r in job.repeated_substrings(docs).collect()) == [0, 450, 450]
    assert job.repeated_substrings(docs.limit(0)).count() == 0


def test_zero_bytes_are_not_the_end_of_a_text():
    draw = np.random.default_rng(3).integers(1, 9, job.BEFORE + job.AFTER).astype(np.uint8)
    contexts = np.asfortranarray([draw, draw, draw])
    # Of 400 bytes with a zero byte at one end, the first text has only 399.
    contexts[:, [9, 409]] = 0
    before, after = np.array([job.BEFORE - 10, job.BEFORE - 9, job.BEFORE - 9]), np.array([41, 41, 42])
    group = np.zeros(3, int)
    first, last = job.repeated_strings(contexts[:2], before[:2], after[:2], group[:2])
    assert last.tolist() == [-1, -1]
    first, last = job.repeated_strings(contexts, before, after, group)
    assert first.tolist() == [0, 9, 9] and last.tolist() == [-1, 9, 9]


def test_long_texts_have_the_same_anchors(monkeypatch):
    data = np.random.default_rng(0).integers(0, 4, 9000).astype(np.uint8)
    whole = job.anchors(data)
    monkeypatch.setattr(job, "STRETCH", 700)
    assert all((a == b).all() for a, b in zip(whole, job.anchors(data)))
    assert np.diff(whole[0]).max() <= 400 - 32 + 1


def test_texts_in_a_row_have_their_own_anchors(monkeypatch):
    draw = np.random.default_rng(1)
    texts = [draw.integers(0, 4, n).astype(np.uint8) for n in (0, 399, 400, 1500, 0, 401, 30, 5000, 400)]
    ends = np.cumsum([len(t) for t in texts])
    alone = [(p + end - len(t), h) for t, end in zip(texts, ends) for p, h in [job.anchors(t)]]
    for stretch in (700, job.STRETCH):
        monkeypatch.setattr(job, "STRETCH", stretch)
        together = job.anchors(np.concatenate(texts), ends)
        assert all((np.concatenate(a) == b).all() for a, b in zip(zip(*alone), together))
