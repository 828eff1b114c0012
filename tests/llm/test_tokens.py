import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from marquee.llm import bpe, token_counts

TEXTS = [
    None, "", " ", "  two  spaces ", "It's we'll they're '", "naïve café — 東京 ١٢٣", "ᲀx ₏y",
    "a<|endoftext|>b <|endoftext|", "x" * 5000, "=" * 3000 + "ab" * 900, "tab\t\n\n  end\n", "▁a ▁",
    "\x1c\x1d\x85 \xa0.", "🙂🙃" * 40,
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def spec(folder):
    return bpe.read_tokenizer(os.path.join(folder, bpe.TOKENIZER_FILE))


def test_encoding_equals_the_tokenizer_and_round_trips(spark, spec):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 2)],
                                 "doc_id long, text string, ids string")
    library = Tokenizer.from_str(spec)
    rows = bpe.encode_documents(docs, spec, keep_ids=True).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id % len(TEXTS)] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids), text[:40]
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_tables(spark, spec, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(docs, spec).count() == 0
    assert token_counts.count_tokens(docs, [("a", -1.0)]).count() == 0


def test_blocks_do_not_change_the_result(spec):
    machine, text = bpe.transducer(spec), "It's   a  test,\n\n we'll see 'r 're  x" * 9
    whole = b"".join(machine.encode(text))
    for block in (3, 7, 16, 50):
        assert b"".join(machine.encode(text, block)) == whole


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=12),
       st.text("abc", min_size=1, max_size=120))
def test_tokens_before_the_lookahead_are_stable(picks, text):
    tokens, merges = [b"a", b"b", b"c"], []
    for i, j in picks:
        a, b = tokens[i % len(tokens)], tokens[j % len(tokens)]
        if a + b not in tokens:
            tokens.append(a + b)
            merges.append((a, b))
    machine = bpe.Transducer.__new__(bpe.Transducer)
    ids = {t: i for i, t in enumerate(tokens)}
    machine.byte_ids = [ids.get(bytes([b]), 0) for b in range(256)]
    machine.rules = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
    machine.ranks = {(a, b): r for r, (a, b, _) in enumerate(machine.rules)}
    machine.tokens = {i: t for t, i in ids.items()}
    machine.longest = max(map(len, tokens))
    machine.lookahead = bpe.sufficient_lookahead(merges)
    data = text.encode()
    assert [t for run in machine.stream(data) for t in run] == machine._merge(data)


def test_counts_equal_the_unigram_tokenizer(spark, folder):
    vocabulary = token_counts.ranked_vocabulary(
        os.path.join(folder, token_counts.VOCABULARY_FILE))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    worst = min(s for _, s in vocabulary)
    assert worst <= 0  # the unknown piece then has no say in the library's lowest score
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    for row in token_counts.count_tokens(docs, vocabulary).collect():
        assert row.n_tokens == len(library.encode(TEXTS[row.doc_id] or "").ids), row


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text("ab▁", min_size=1, max_size=4), st.integers(-4, -1),
                       min_size=1, max_size=10), st.text("abc ", max_size=40))
def test_ties_go_as_in_the_unigram_tokenizer(pieces, text):
    vocabulary = [(p, float(s)) for p, s in pieces.items()]
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    assert token_counts.MarkedCounter(vocabulary).text(text) == len(library.encode(text).ids)
