import random
import re
from collections import Counter

from marquee.llm import decontamination


def contains(text, item):
    """Brute force: any window of the item's length that shares enough shingles."""
    text, item = ([w for w in re.findall(r"\w+", (t or "").lower())] for t in (text, item))
    grams = lambda t: Counter(tuple(t[i:i + 5]) for i in range(len(t) - 4))
    want = grams(item)
    return bool(want) and any(
        sum((own & want).values()) >= 0.8 * sum((own | want).values())
        for s in range(max(1, len(text) - len(item) + 1))
        for own in [grams(text[s:s + len(item)])])


def make_tables():
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(40_000)}" for _ in range(n)]
    items = [words(draw.randrange(14, 60)) for _ in range(30)]
    texts = []
    for item in items:
        for edit in ("none", "end", "middle", "half"):
            part = list(item)
            if edit == "end":
                part[-1:] = words(1)
            elif edit == "middle":
                part[len(part) // 2] = words(1)[0]
            elif edit == "half":
                part = part[len(part) // 2:]
            texts.append(words(draw.randrange(60)) + part + words(draw.randrange(60)))
        texts.append(words(200))
    texts += [items[0], items[0] + items[1], items[0][1:], items[2][:4]]
    return [" ".join(t) for t in texts], [" ".join(i).title() + "." for i in items]


def test_leaks_equal_those_of_all_windows(spark):
    texts, items = make_tables()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id int, text string, key string, windows int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    out = decontamination.contaminated_documents(docs, benchmark).collect()
    want = {(i, j) for i, t in enumerate(texts) for j, b in enumerate(items) if contains(t, b)}
    assert len(out) == len(want) and {(r.doc_id, r.item_id) for r in out} == want
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(range(len(texts))) - {i for i, _ in want}


def test_odd_rows(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(None, item), (1, None), (2, ""), (3, "x " + item), (3, "x " + item)],
                                 "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, item), (None, item), (2, None), (3, "a b")],
                                      "item_id int, text string")
    out = decontamination.contaminated_documents(docs, benchmark).collect()
    assert len(out) == 6 and {r.doc_id for r in out} == {None, 3}
    assert decontamination.contaminated_documents(docs.limit(0), benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 5
