"""Byte-level BPE as a streaming transducer.

A merge list has a *sufficient lookahead*: a number of bytes such that whatever follows them
cannot change a token that ends before them. It is computed once from the merge list, so that a
run of any length is encoded through a short window: tokens that end before the lookahead are
stable and leave the window, and encoding goes on at the end of the last one. Decoding is a state
machine too: token bytes go through an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marquee.llm._common import read_table, text_or_empty

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Texts are split into words in blocks of so many characters.
BLOCK_CHARS = 1 << 18
#: Encoded words kept by a worker; the store is emptied when it is full.
KEPT_WORDS = 400_000
#: Longer words are not kept.
KEPT_LENGTH = 64
#: The split pattern of byte-level BPE, and the characters from which on Unicode versions
#: disagree on what a letter is; texts with those are split by the tokenizer's own rules.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEWER = regex.compile("[^\x00-ԯ]")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others for U+0100 onwards."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token that can decide whether it stays as it is.

    Whether rule ``(a, b)`` applies after an ``a`` depends on the bytes of ``b`` and on whether
    an earlier rule takes the end of ``b`` (its last part, or that part's last part, before they
    are joined) together with what follows; that is again a rule with its own need.
    """
    taken: dict[bytes, int] = defaultdict(int)  # need of the rules so far that begin with a token
    inner: dict[bytes, int] = defaultdict(int)  # the same for the last parts of a token
    for a, b in merges:
        beyond = max(inner[b], taken[b])
        inner[a + b] = max(inner[a + b], beyond)
        taken[a] = max(taken[a], len(b) + beyond)
    return max([0, *taken.values(), *inner.values()])


class _Kept(dict):
    """Words to their encoded bytes; missing words are encoded when asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        out = self.encode(word)
        if len(word) <= KEPT_LENGTH:
            self[word] = out
        return out


class Transducer:
    """Encodes and decodes with the merge list of a byte-level BPE file (given as its text)."""

    def __init__(self, spec: str):
        conf = json.loads(spec)
        model = conf["model"]
        if conf.get("normalizer") or model["type"] != "BPE" or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE is supported")
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        vocab = model["vocab"]
        self.byte_ids = [0] * 256
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocab[char]
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.ranks = {}
        for rank, (a, b, _) in enumerate(self.rules):
            self.ranks.setdefault((a, b), rank)
        self.special = {t["content"]: t["id"] for t in conf.get("added_tokens") or ()}
        self.tokens = {i: as_bytes(t) for t, i in vocab.items() if t not in self.special}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.tokens.values()))
        self.lookahead = sufficient_lookahead([(as_bytes(a), as_bytes(b)) for a, b in pairs])
        self.by_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.own_split = Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str
        self.kept = _Kept(self._word)

    def _merge(self, data: bytes) -> list[int]:
        parts = [self.byte_ids[b] for b in data]
        none = len(self.rules)
        ranks = list(map(self.ranks.get, zip(parts, parts[1:]), repeat(none)))
        while ranks and (rank := min(ranks)) < none:
            i = ranks.index(rank)  # the first of the best pairs
            parts[i:i + 2] = [self.rules[rank][2]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.ranks.get((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = self.ranks.get((parts[i], parts[i + 1]), none)
        return parts

    def stream(self, data: bytes) -> Iterator[list[int]]:
        """Tokens of one word, in runs, through a window of a few lookaheads."""
        window = self.lookahead * 2 + self.longest
        start = 0
        while start + window < len(data):
            stable = []
            room = window - self.lookahead
            for token in self._merge(data[start:start + window]):
                room -= len(self.tokens[token])
                if room < 0:
                    break
                stable.append(token)
                start += len(self.tokens[token])
            yield stable
        yield self._merge(data[start:])

    def _word(self, word: str) -> bytes:
        data = word.encode()
        if len(data) <= self.lookahead:
            tokens = self._merge(data)
            return struct.pack(f"<{len(tokens)}I", *tokens)
        return b"".join(np.array(run, "<u4").tobytes() for run in self.stream(data))

    def _split(self, text: str) -> list[str]:
        if NEWER.search(text):
            return [text[a:b] for _, (a, b) in self.own_split(text)]
        return WORDS.findall(text)

    def encode(self, text: str, block: int = BLOCK_CHARS) -> Iterator[bytes]:
        """Ids as little-endian 32-bit integers, block by block.

        The last two words of a block may still grow, so the next block starts with them.
        """
        for part in self.by_special.split(text) if self.by_special else [text]:
            if part in self.special:
                yield np.array([self.special[part]], "<u4").tobytes()
                continue
            start, size = 0, block
            while start < len(part):
                words = self._split(part[start:start + size])
                if start + size < len(part):
                    if len(words) < 3:
                        size *= 2
                        continue
                    del words[-2:]
                yield b"".join(map(self.kept.__getitem__, words))
                start, size = start + sum(map(len, words)), block
                if len(self.kept) > KEPT_WORDS:
                    self.kept.clear()

    def decoder(self) -> Callable[[bytes, bool], str]:
        """A function from encoded blocks to text; its second argument marks the last block."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = self.tokens.__getitem__
        return lambda ids, last: state.decode(
            b"".join(map(tokens, np.frombuffer(ids, "<u4").tolist())), last)


@lru_cache(maxsize=2)
def transducer(spec: str) -> Transducer:
    return Transducer(spec)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again: doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian 32-bit integers), decoded_sha256 (of the decoded text in UTF-8), and with
    ``keep_ids`` the ids as ``array<int>``.

    ``tokenizer`` is the text of a byte-level BPE file. A NULL text has no tokens. One row per
    row of ``docs``, in no order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    fields = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
              ("decoded_sha256", pa.string())] + [("ids", pa.list_(pa.int32()))] * keep_ids

    def run(batches):
        machine = transducer(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids, decoded, count, all_ids = hashlib.sha256(), hashlib.sha256(), 0, []
                decode = machine.decoder()
                for block in machine.encode(text.as_py()):
                    ids.update(block)
                    decoded.update(decode(block, False).encode())
                    count += len(block) // 4
                    if keep_ids:
                        all_ids.append(block)
                decoded.update(decode(b"", True).encode())
                row = [count, ids.hexdigest(), decoded.hexdigest()]
                rows.append(row + [np.frombuffer(b"".join(all_ids), "<i4")] * keep_ids)
            columns = list(zip(*rows)) or [[]] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, (_, t) in zip(columns, fields))],
                names=["doc_id", *(n for n, _ in fields)])
        machine.kept.clear()  # the worker goes on to other jobs

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", text_or_empty()).mapInArrow(
        run, schema + ", ids array<int>" * keep_ids)


def encoded_documents(spark: SparkSession, tables_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the 50,000-word byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    spec = read_tokenizer(os.path.join(folder, TOKENIZER_FILE))
    return encode_documents(read_table(spark, tables_dir, "documents"), spec)
