"""Toxicity classifier: a small convolutional network over hashed word embeddings.

A word's vector is the sum of the vectors of two hash buckets, one of the whole word and one of
its beginning, so that inflected forms share what they have in common. Filters of several widths
run over the words, each filter keeps its highest value in the text (max pooling), and a linear
layer scores those. The network is trained in numpy on a bounded sample of labelled rows; whole
texts are scored on the executors. The score depends on the text alone: the language whose
threshold applies is told from the text's own function words.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm._common import pieces, read_table, small_batches, text_or_empty

WORD = re.compile(r"\w+")
BUCKETS = 1 << 17
#: Words whose codes a worker keeps.
KEPT_WORDS = 100_000
PREFIX = 4
WIDTHS = (1, 2, 3)
#: Toxic and other rows that it takes to set a threshold.
ENOUGH = 20
#: Frequent function words, by which the language of a text is told.
FUNCTION_WORDS = {
    "en": "the and of to in is that for with are this it".split(),
    "de": "der die das und ist nicht ein zu den mit von für".split(),
    "fr": "le la les des et un une est que pour dans du".split(),
    "es": "el los las de y que en una por con del para".split(),
}
LANGUAGES = [*FUNCTION_WORDS, "other"]
_LANGUAGE_OF = {w: i for i, words in enumerate(FUNCTION_WORDS.values()) for w in words}


@dataclass(frozen=True)
class Fit:
    """Bounds and settings of training: at most ``documents`` labelled texts, ``epochs``
    passes in groups of ``batch`` but at least ``steps`` groups in all; one in ``calibration`` of
    them sets the thresholds. Of a group, ``part`` words are read at a time."""

    documents: int = 12_000
    dimension: int = 12
    filters: int = 8
    epochs: int = 5
    steps: int = 800
    batch: int = 48
    part: int = 200_000
    rate: float = 0.01
    calibration: int = 5
    seed: int = 7


class Codes(dict):
    """Words to one number each: both buckets and the language they speak for."""

    def __missing__(self, word: str) -> int:
        data = word.encode()
        whole = zlib.crc32(data) % BUCKETS
        start = zlib.crc32(b"^" + word[:PREFIX].encode()) % BUCKETS
        code = whole | start << 17 | (_LANGUAGE_OF.get(word, -1) + 1) << 34
        if len(word) <= 40:
            self[word] = code
        return code

    def text(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if len(self) > KEPT_WORDS:
            self.clear()
        return codes


def language(codes: np.ndarray) -> int:
    """Index in LANGUAGES of the language with most function words; 'other' if there are none."""
    counts = np.bincount(codes >> 34, minlength=len(LANGUAGES))[1:]
    return int(counts.argmax()) if counts.any() else len(LANGUAGES) - 1


def _lay_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts end to end with empty places between them, so that no filter sees two texts:
    both buckets of each place (BUCKETS: empty), first place and end of each text."""
    gap = max(WIDTHS) - 1
    sizes = np.array([max(1, len(t)) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + gap)])
    whole = np.full(starts[-1], BUCKETS)
    prefix = whole.copy()
    for text, start in zip(texts, starts):
        whole[start:start + len(text)] = text & (BUCKETS - 1)
        prefix[start:start + len(text)] = text >> 17 & (BUCKETS - 1)
    return whole, prefix, starts[:-1], starts[:-1] + sizes


@dataclass
class Network:
    """Embeddings (the last row is the empty place), filter weights as one slice of columns for
    each place of each width, output weights, and the thresholds by language."""

    embeddings: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    @classmethod
    def new(cls, fit: Fit) -> Network:
        draw = np.random.default_rng(fit.seed)
        embeddings = draw.normal(0, 0.02, (BUCKETS + 1, fit.dimension)).astype("f4")
        embeddings[-1] = 0
        size = len(WIDTHS) * fit.filters
        return cls(embeddings, draw.normal(0, 0.3, (fit.dimension, sum(WIDTHS) * fit.filters))
                   .astype("f4"), np.zeros(size, "f4"), draw.normal(0, 0.3, size).astype("f4"))

    def places(self, projected: np.ndarray) -> list[np.ndarray]:
        """Filter values at each place, by width."""
        n, out, column = self.output.size // len(WIDTHS), [], 0
        for width in WIDTHS:
            value = projected[:, column:column + n].copy()
            for k in range(1, width):
                value[:-k] += projected[k:, column + k * n:column + (k + 1) * n]
            column += width * n
            out.append(value)
        return out

    def strongest(self, whole: np.ndarray, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  part: int) -> tuple[np.ndarray, np.ndarray]:
        """Highest value of each filter in each text, and its place."""
        top = np.full((len(starts), self.output.size), -np.inf, "f4")
        best, column = np.zeros(top.shape, np.int64), np.arange(self.output.size)
        for low in range(0, len(whole), part):
            high = low + part
            read = slice(low, high + max(WIDTHS) - 1)
            vectors = self.embeddings[whole[read]] + self.embeddings[prefix[read]]
            values = np.concatenate(self.places(vectors @ self.filters), 1)
            for i in np.flatnonzero((starts < high) & (ends > low)):
                first = max(starts[i], low) - low
                at = values[first:min(ends[i], high) - low].argmax(0) + first
                better = values[at, column] > top[i]
                top[i, better] = values[at, column][better]
                best[i, better] = at[better] + low
        return top, best

    def logits(self, texts: list[np.ndarray], table: np.ndarray) -> np.ndarray:
        """``table``: the embeddings times the filters, computed once."""
        whole, prefix, starts, ends = _lay_out(texts)
        bounds = np.stack([starts, ends], 1).ravel()
        projected = table[whole] + table[prefix]
        pooled = np.concatenate([np.maximum.reduceat(v, bounds, axis=0)[::2]
                                 for v in self.places(projected)], 1)
        return np.maximum(pooled + self.bias, 0) @ self.output + self.offset

    def score(self, texts: list[np.ndarray], table: np.ndarray) -> np.ndarray:
        """0 to 1; the threshold of the text's language lies at 0.5."""
        shift = self.thresholds[[language(t) for t in texts]]
        return 1 / (1 + np.exp(-np.clip(self.logits(texts, table) - shift, -30, 30)))


class _Adam:
    def __init__(self, rate: float):
        self.rate, self.state, self.step = rate, {}, 0

    def __call__(self, name: str, value: np.ndarray, gradient: np.ndarray, rows=slice(None)):
        mean, square = self.state.setdefault(name, (np.zeros_like(value), np.zeros_like(value)))
        mean[rows] = 0.9 * mean[rows] + 0.1 * gradient
        square[rows] = 0.99 * square[rows] + 0.01 * gradient ** 2
        scale = np.sqrt(1 - 0.99 ** self.step) / (1 - 0.9 ** self.step)
        value[rows] -= self.rate * scale * mean[rows] / (np.sqrt(square[rows]) + 1e-6)


def train(texts: list[np.ndarray], labels: np.ndarray, fit: Fit = Fit()) -> Network:
    """Train on coded texts; with labels of one kind only, every score is on that side of 0.5."""
    net = Network.new(fit)
    if not len(labels) or labels.min() == labels.max():
        net.output[:] = 0
        net.offset = 5.0 if len(labels) and labels[0] else -5.0
        return net
    draw = np.random.default_rng(fit.seed)
    order = draw.permutation(len(texts))
    held, order = order[::fit.calibration], np.delete(order, np.s_[::fit.calibration])
    n, adam = fit.filters, _Adam(fit.rate)
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / (1 - labels.mean()))
    for _ in range(max(fit.epochs, fit.steps * fit.batch // len(order))):
        draw.shuffle(order)
        for first in range(0, len(order), fit.batch):
            rows = order[first:first + fit.batch]
            whole, prefix, starts, ends = _lay_out([texts[i] for i in rows])
            top, best = net.strongest(whole, prefix, starts, ends, fit.part)
            hidden = np.maximum(top + net.bias, 0)
            logit = np.clip(hidden @ net.output + net.offset, -30, 30)
            error = ((1 / (1 + np.exp(-logit)) - labels[rows]) * weight[rows] / len(rows))
            back = error[:, None] * net.output * (hidden > 0)
            adam.step += 1
            in_filters, in_vectors, column = np.zeros_like(net.filters), {}, 0
            for i, width in enumerate(WIDTHS):
                part, at = back[:, i * n:(i + 1) * n], best[:, i * n:(i + 1) * n]
                for k in range(width):
                    cols = slice(column + k * n, column + (k + 1) * n)
                    in_filters[:, cols] = np.einsum(
                        "df,dfe->ef", part, net.embeddings[whole[at + k]] + net.embeddings[prefix[at + k]])
                    in_vectors[i, k] = at + k, part[:, :, None] * net.filters[:, cols].T
                column += width * n
            at = np.concatenate([a.ravel() for a, _ in in_vectors.values()])
            gradient = np.concatenate([g.reshape(-1, fit.dimension)
                                       for _, g in in_vectors.values()])
            buckets, place = np.unique(np.concatenate([whole[at], prefix[at]]),
                                       return_inverse=True)
            summed = np.zeros((len(buckets), fit.dimension), "f4")
            np.add.at(summed, place, np.concatenate([gradient, gradient]))
            summed[buckets == BUCKETS] = 0
            adam("output", net.output, (error @ hidden).astype("f4"))
            adam("bias", net.bias, back.sum(0).astype("f4"))
            adam("filters", net.filters, in_filters)
            adam("embeddings", net.embeddings, summed, buckets)
            net.offset -= fit.rate * float(error.sum())
    table = net.embeddings @ net.filters
    logits = np.concatenate([net.logits([texts[i] for i in held[a:a + 8]], table)
                             for a in range(0, len(held), 8)])
    spoken = np.array([language(texts[i]) for i in held])
    shared = best_threshold(logits, labels[held], 0.0)
    for i in range(len(LANGUAGES)):
        own = spoken == i
        net.thresholds[i] = best_threshold(logits[own], labels[held][own], shared)
    return net


def best_threshold(logits: np.ndarray, labels: np.ndarray, otherwise: float) -> float:
    """The cut with the best F1; the middle of the widest gap among equals. ``otherwise`` with
    fewer than ENOUGH rows of either label, which tell too little."""
    if min(labels.sum(), (1 - labels).sum()) < ENOUGH:
        return otherwise
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    gaps = np.append(logits[order][:-1] - logits[order][1:], 0.0)
    near = np.flatnonzero((f1 >= f1.max() - 1e-9) & (gaps > 0))
    if not len(near):
        return otherwise
    cut = near[gaps[near].argmax()]
    return float(logits[order][cut] - gaps[cut] / 2)


def sample_labelled(docs: DataFrame, labels: DataFrame, fit: Fit) -> DataFrame:
    """Words as codes, and label, of at most ``fit.documents`` labelled documents outside the held-out
    fifth, picked by a hash of their id; of rows with one id the greatest text counts."""
    small_batches(docs.sparkSession)
    picked = (labels.filter(F.col("toxic").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit.documents))

    def run(batches):
        codes = Codes()
        for batch in batches:
            texts = [codes.text(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t.tobytes() for t in texts], pa.binary()), batch.column(1)],
                names=["codes", "label"])

    return (docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(picked), "doc_id").groupBy("doc_id", "label").agg(F.max("text").alias("text"))
            .select("text", "label").mapInArrow(run, "codes binary, label int"))


def coded_texts(sample: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Texts and labels of a sample, in an order that does not depend on how it was computed."""
    sample = sample.take(pa.compute.sort_indices(sample.column("codes")))
    texts = [np.frombuffer(t.as_buffer(), np.int64) for t in sample.column("codes")]  # without copies
    return texts, sample.column("label").to_numpy().astype(int)


def held_out() -> F.Column:
    """The fifth of the documents that training never sees, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_network(docs: DataFrame, labels: DataFrame, fit: Fit = Fit()) -> Network:
    """The network for these labels. One task trains it, so the driver holds the network alone and a
    lost executor only means that it is trained again."""
    sample = sample_labelled(docs, labels, fit)

    def run(batches):
        held = list(batches)
        if held:
            net = train(*coded_texts(pa.Table.from_batches(held)), fit)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(net)], pa.binary())], names=["network"])

    trained = sample.repartition(1).mapInArrow(run, "network binary").first()
    return pickle.loads(trained.network) if trained else train([], np.zeros(0, int), fit)


def _scorer(docs: DataFrame, net: Network):
    """A function from a batch of documents to the score of each."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def prepare():
        codes, table = Codes(), shared.value.embeddings @ shared.value.filters

        def score(batch: pa.RecordBatch, column: str) -> np.ndarray:
            out = [np.zeros(0)]
            for rows in pieces(batch, column, 1_000_000):
                texts = [codes.text(t.as_py() or "") for t in batch.column(column)[rows]]
                out.append(shared.value.score(texts, table))
            return np.concatenate(out)

        return score

    return prepare


def score_documents(docs: DataFrame, net: Network) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) for every document.

    A NULL or empty text is scored as a text without words.
    """
    prepare = _scorer(docs, net)

    def run(batches):
        score = prepare()
        for batch in batches:
            scores = score(batch, "text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores),
                 pa.array((scores >= 0.5).astype("i4"))],
                names=["doc_id", "held_out", "score", "predicted"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), text_or_empty().alias("text")) \
        .mapInArrow(run, f"doc_id {key}, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, net: Network) -> DataFrame:
    """The documents that score below 0.5, with all their columns. Only the texts pass through Python."""
    prepare = _scorer(docs, net)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_batch = prepare()
        for text in texts:
            yield pa.array(of_batch(pa.RecordBatch.from_arrays([text], ["text"]), "text"))

    return docs.filter(score(text_or_empty()) < 0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents and score all."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, fit_network(docs, read_table(spark, tables_dir, "labels")))
