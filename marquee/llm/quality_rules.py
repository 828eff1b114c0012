"""Quality rules for documents: fixed limits, then an isolation forest over the rule statistics.

Each text is read once and reduced to a narrow row of counts. Two fixed limits reject texts that are
too short or repeat themselves. Of the rest, an isolation forest finds the anomalous ones: random
splits of the statistics isolate an unusual document after few steps, so a short mean path means an
anomaly. How short is too short is set where documents labelled good and bad part best, over all
labelled documents.

A NULL text counts as empty; an empty text has no words and fails the fixed limits. Repeated rows are
separate documents. Without labels of both kinds the forest rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm._common import checkpointed, pieces, read_table, text_or_empty
from marquee.llm.byte_words import byte_class, hashed_words, joined
from marquee.llm.shingles import mix, roll

#: Fixed limits: fewest words, and the largest share of words in repeated windows (percent).
MIN_WORDS = 10
MAX_REPEATED = 20
WINDOW_WORDS = 5

TREES = 100
TREE_ROWS = 256
#: The forest is grown from at most this many labelled documents, chosen by a hash of their id.
SAMPLE_ROWS = TREES * TREE_ROWS
SCORE_BINS = 1000
FEATURES = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
          "n_loud_marks"]
_SPACES = b" \t\n\v\f\r"
_IN_WORD = ~byte_class(_SPACES)
_CHARACTERS = {
    # Every byte that begins a character, outside white space.
    "word_chars": ~byte_class(_SPACES + bytes(range(0x80, 0xC0))),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_loud_marks": byte_class(b"!?"),
}


def _repeated_words(words: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Per text, its words in windows that the text holds twice or more."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 1:
        return np.zeros(texts, np.int64)
    inside = np.flatnonzero(owner[:n] == owner[WINDOW_WORDS - 1:])
    keys = roll(words, WINDOW_WORDS)[inside] ^ mix(owner[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(inside), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[inside[twice]] += 1
    edges[inside[twice] + WINDOW_WORDS] -= 1
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=texts)


def count_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The COUNTS of UTF-8 texts."""
    letters, starts = joined(texts)
    out = {}
    for name, members in _CHARACTERS.items():
        at = np.searchsorted(np.flatnonzero(members[letters]), starts)
        out[name] = np.diff(at)
    places, words = hashed_words(letters, _IN_WORD)
    owner = np.searchsorted(starts, places, side="right") - 1
    out["n_words"] = np.bincount(owner, minlength=len(texts))
    out["n_repeat_words"] = _repeated_words(words, owner, len(texts))
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    out["n_dup_lines"] = np.array([len(part) - len(set(part)) for part in lines], np.int64)
    return out


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in pieces(batch, "text"):
            part = batch.slice(rows.start, rows.stop - rows.start)
            counts = count_statistics(part.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id")] + [pa.array(counts[c], pa.int64()) for c in COUNTS],
                ["doc_id", *COUNTS])


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the COUNTS of each whole text, and ``base_failed`` by the fixed limits.

    Words are what stands between white space. ``word_chars`` are code points in words,
    ``n_repeat_words`` words in windows of WINDOW_WORDS that the text holds twice or more,
    ``n_dup_lines`` lines with a word that equal an earlier line.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join([f"doc_id {kind}"] + [f"{c} long" for c in COUNTS])
    counted = docs.select("doc_id", text_or_empty().alias("text")) \
        .mapInArrow(_count_batches, columns)
    failed = (F.col("n_words") < MIN_WORDS) \
        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _features() -> Column:
    """Symbols and loud marks per word, and capitals beyond one a word. As shares of the text they do
    not depend on its length, and ordinary texts of any language lie close together in them."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    shouted = F.greatest(F.col("n_capitals") - F.col("n_words"), F.lit(0))
    return F.array(F.col("n_symbols") / words, F.col("n_loud_marks") / words,
                   shouted / F.greatest(F.col("word_chars"), F.lit(1)))


def _mean_path(rows: int) -> float:
    """The mean number of random splits that isolate one of ``rows`` rows."""
    if rows <= 2:
        return float(rows == 2)
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


@dataclass
class IsolationForest:
    """Trees of random splits as arrays: the feature and value of each split, its children (a leaf is
    its own child), and the path length at which a row ends there."""

    feature: np.ndarray
    value: np.ndarray
    below: np.ndarray
    above: np.ndarray
    path: np.ndarray
    depth: int
    scale: float
    threshold: float = 1.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the more unusual the row."""
        total = np.zeros(len(rows))
        at = np.arange(len(rows))
        for tree in range(len(self.feature)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                low = rows[at, self.feature[tree, node]] < self.value[tree, node]
                node = np.where(low, self.below[tree, node], self.above[tree, node])
            total += self.path[tree, node]
        return 2.0 ** (-total / len(self.feature) / self.scale)


def grow_forest(rows: np.ndarray, seed: int = 11) -> IsolationForest:
    """TREES trees, each of at most TREE_ROWS of the rows, cut at random until every row stands alone
    or the depth of a balanced tree is reached."""
    rng = np.random.default_rng(seed)
    size = min(TREE_ROWS, len(rows))
    depth = max(1, int(np.ceil(np.log2(size))))
    shape = (TREES, 2 ** (depth + 1))
    feature, below, above = (np.zeros(shape, np.int64) for _ in range(3))
    value, path = np.zeros(shape), np.zeros(shape)
    for tree in range(TREES):
        below[tree] = above[tree] = np.arange(shape[1])
        todo, used = [(0, rows[rng.choice(len(rows), size, replace=False)], 0)], 1
        while todo:
            node, part, level = todo.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            varied = np.flatnonzero(low < high)
            if level == depth or not len(varied):
                path[tree, node] = level + _mean_path(len(part))
                continue
            pick = feature[tree, node] = rng.choice(varied)
            cut = value[tree, node] = rng.uniform(np.nextafter(low[pick], high[pick]), high[pick])
            below[tree, node], above[tree, node] = used, used + 1
            left = part[:, pick] < cut
            todo += [(used, part[left], level + 1), (used + 1, part[~left], level + 1)]
            used += 2
    return IsolationForest(feature, value, below, above, path, depth,
                           max(_mean_path(size), 1.0))


def _with_scores(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """The statistics and ``anomaly``, the forest's score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy(zero_copy_only=False) \
                .reshape(-1, FEATURES)
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(kept + [pa.array(forest.scores(rows))],
                                             [*names, "anomaly"])

    names = statistics.columns
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in statistics.schema)
    return statistics.withColumn("features", _features()) \
        .mapInArrow(score, f"{columns}, anomaly double")


def _best_threshold(bins: list[tuple[int, int, int]]) -> float:
    """The score from which on documents are rejected, where the shares of bad documents found and of
    good ones kept add up to most; ``bins`` holds (bin, good, bad) of all labelled documents."""
    good, bad = (np.zeros(SCORE_BINS + 1) for _ in range(2))
    for at, n_good, n_bad in bins:
        good[at], bad[at] = n_good, n_bad
    if not good.sum() or not bad.sum():
        return np.inf
    kept = (np.cumsum(good) - good) / good.sum()
    found = 1 - (np.cumsum(bad) - bad) / bad.sum()
    total = kept + found
    best = np.flatnonzero(total >= total.max() - 1e-12)
    return float(best[len(best) // 2] / SCORE_BINS)


def fit_forest(statistics: DataFrame, labels: DataFrame) -> IsolationForest | None:
    """The forest and its threshold from documents with a label ``quality`` (1 good, 0 bad) that pass
    the fixed limits; None without any."""
    marks = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    known = checkpointed(statistics.filter(~F.col("base_failed")).join(marks, "doc_id"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(SAMPLE_ROWS) \
        .select(_features().alias("features")).collect()
    if not sample:
        return None
    forest = grow_forest(np.array([row.features for row in sample]))
    bins = _with_scores(known, forest) \
        .groupBy(F.floor(F.col("anomaly") * SCORE_BINS).cast("int").alias("bin")) \
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    forest.threshold = _best_threshold([tuple(row) for row in bins.collect()])
    return forest


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, its COUNTS, ``base_failed``, ``anomaly`` and ``kept``."""
    statistics = checkpointed(rule_statistics(docs))
    forest = fit_forest(statistics, labels)
    if forest is None:
        scored = statistics.withColumn("anomaly", F.lit(None).cast("double"))
        usual = F.lit(True)
    else:
        scored = _with_scores(statistics, forest)
        usual = F.col("anomaly") < F.lit(forest.threshold)
    return scored.withColumn("kept", ~F.col("base_failed") & usual)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "anomaly")
