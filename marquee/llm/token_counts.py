"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and dynamic programming carries
only the best score and its number of pieces from position to position, in a ring as long as the
longest piece. Ties go as in the usual unigram tokenizer: of equal scores the path whose last
piece is longest wins, and neighbouring unknown characters are one piece.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm._common import read_table, text_or_empty

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 500_000
KEPT_LENGTH = 64


class Counter(dict):
    """Number of pieces by word; counted when first asked for."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.ring = max(len(piece) for piece, _ in vocabulary) + 1
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        n = self.count(word)
        if len(word) <= KEPT_LENGTH:
            self[word] = n
        return n

    def count(self, word: str) -> int:
        """Pieces on the best path through ``word``."""
        size = min(self.ring, len(word) + 1)
        best, number, unknown = [0.0] * size, [0] * size, [False] * size
        done = 0  # positions up to here are final

        def close(end: int, found: list[tuple[int, float]]) -> None:
            top, pieces, is_unknown = None, 0, False
            for length, score in found:  # longest first
                start = (end - length) % size
                if top is None or best[start] + score > top:
                    top, pieces, is_unknown = best[start] + score, number[start] + 1, False
            if not found or found[-1][0] > 1:
                start = (end - 1) % size
                if top is None or best[start] + self.unknown > top:
                    top, is_unknown = best[start] + self.unknown, True
                    pieces = number[start] + (not unknown[start])
            here = end % size
            best[here], number[here], unknown[here] = top, pieces, is_unknown

        found: list[tuple[int, float]] = []
        for last, match in self.automaton.iter(word):
            while done < last:
                done += 1
                close(done, found)
                found = []
            found.append(match)
        while done < len(word):
            done += 1
            close(done, found)
            found = []
        return number[len(word) % size]

    def text(self, text: str) -> int:
        """Pieces of a text whose words each begin with the space mark."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0] and len(words) > 1:
            del words[0]  # the text brings its own first mark
        total = sum(map(self.__getitem__, words))
        if len(self) > KEPT_WORDS:
            self.clear()
        return total


class MarkedCounter(Counter):
    """Looks words up without their space mark, and counts them with it."""

    def count(self, word: str) -> int:
        return super().count(SPACE + word)


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece file with a log-probability each.

    A file of the unigram kind brings its own. One of the BPE kind has only an order, most
    frequent first; its pieces get the score of Zipf's law, ``-log(place)``.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                   or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    if any(s != int(s) for s in scores):
        return [(model.id_to_piece(i), s) for i, s in zip(ids, scores)]
    return [(model.id_to_piece(i), -math.log(place)) for place, i in enumerate(ids, 1)]


_counters: dict[int, MarkedCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: Sequence[tuple[str, float]]) -> DataFrame:
    """Number of unigram pieces of every whole text: doc_id, n_tokens, n_words.

    Words are split at spaces only. A NULL text has none of either. One row per row of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(vocabulary))

    def run(batches):
        key = hash(tuple(shared.value))
        if key not in _counters:
            _counters.clear()
            _counters[key] = MarkedCounter(shared.value)
        counter = _counters[key]
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([counter.text(t) for t in texts], pa.int64()),
                 pa.array([len(t.split()) for t in texts], pa.int64())],
                names=["doc_id", "n_tokens", "n_words"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty()).mapInArrow(
        run, f"doc_id {key}, n_tokens long, n_words long")


def document_token_counts(spark: SparkSession, tables_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Unigram token counts of every document, for budgets of a training mix."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = ranked_vocabulary(os.path.join(folder, VOCABULARY_FILE))
    return count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
