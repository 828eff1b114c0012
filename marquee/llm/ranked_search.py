"""Ranked lexical search of many query items at once, sharing work among them.

Items have many words in common. Term sets that several items share are mined first and become
nodes of a graph: a node's score for a document is the sum of two others, down to single terms. Each
document's partial scores are then added up once for a node, and every item that needs it reads
the result. Sharing changes the order of whole-number additions only, so scores are exact.

Documents are read once and reduced to counts of the items' terms. Each task keeps its best
documents for each item, and only these are shuffled.

A NULL text has no terms. Documents or items without terms match nothing. Repeated rows are separate
documents, or separate items. Documents without an id count in the statistics but are not returned.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm._common import checkpointed, pieces, read_table, text_or_empty
from marquee.llm.byte_words import byte_class, hashed_words, joined

BEST = 20
#: Items are searched for in blocks of about this many terms; each block reads the documents anew.
BLOCK_TERMS = 100_000
#: A symbol is paired with so many others of its item when shared sets are mined.
NEIGHBOURS = 16
#: Scores held at once for all nodes and a few documents.
CELLS = 4_000_000

_TERM_BYTES = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text that each term of UTF-8 texts belongs to, and the term's hash. Terms are runs of
    ASCII letters (in any case), digits and all characters beyond ASCII."""
    letters, starts = joined(texts)
    places, terms = hashed_words(_LOWER[letters], _TERM_BYTES)
    return np.searchsorted(starts, places, side="right") - 1, terms


@dataclass
class SharedPlan:
    """How the items' scores are put together.

    ``terms`` are the sorted hashes of all terms. Node k below ``len(leaves)`` is the term
    ``leaves[k]``; the others are sums of two earlier nodes, in ``levels`` that can each be added up
    at once. Item i is the sum of the nodes ``parts[starts[i]:starts[i + 1]]``.
    """

    item_ids: np.ndarray
    terms: np.ndarray
    leaves: np.ndarray
    levels: list[np.ndarray]
    parts: np.ndarray
    starts: np.ndarray

    @property
    def nodes(self) -> int:
        return len(self.leaves) + sum(len(level) for level in self.levels)


def _shared_pairs(items: list[set[int]]) -> dict[tuple[int, int], list[int]]:
    """Pairs of symbols that occur together in two items or more, and these items."""
    holders = Counter(symbol for item in items for symbol in item)
    found = defaultdict(list)
    for number, item in enumerate(items):
        shared = sorted((s for s in item if holders[s] > 1), key=lambda s: (-holders[s], s))
        for at, one in enumerate(shared):
            for other in shared[at + 1:at + 1 + NEIGHBOURS]:
                found[one, other].append(number)
    return {pair: where for pair, where in found.items() if len(where) > 1}


def plan_items(item_ids: list[int], texts: list[bytes]) -> SharedPlan | None:
    """Mine the term sets that items share; None if no item has a term.

    In each round the pairs of symbols found in most items become new symbols, as long as two items
    or more can still use them, so that sets of growing size are shared.
    """
    owner, hashes = text_terms(texts)
    if not len(hashes):
        return None
    terms, term = np.unique(hashes, return_inverse=True)
    items: list[set[int]] = [set() for _ in texts]
    leaf_of: dict[tuple[int, int], int] = {}
    # A repeated term is a further leaf of the same term.
    copies: Counter = Counter()
    for item, t in zip(owner.tolist(), term.tolist()):
        copies[item, t] += 1
        items[item].add(leaf_of.setdefault((t, copies[item, t]), len(leaf_of)))
    leaves = np.array([t for t, _ in leaf_of])
    used, levels = len(leaves), []
    while pairs := _shared_pairs(items):
        level, done = [], [set() for _ in items]
        for (one, other), where in sorted(pairs.items(), key=lambda p: (-len(p[1]), p[0])):
            free = [i for i in where if one not in done[i] and other not in done[i]]
            if len(free) < 2:
                continue
            for i in free:
                done[i] |= {one, other}
                items[i] = (items[i] - {one, other}) | {used + len(level)}
                done[i].add(used + len(level))
            level.append((one, other))
        levels.append(np.array(level))
        used += len(level)
    with_terms = [i for i, item in enumerate(items) if item]
    parts = [sorted(items[i]) for i in with_terms]
    return SharedPlan(np.array([item_ids[i] for i in with_terms], np.int64), terms, leaves, levels,
                      np.array([p for part in parts for p in part]),
                      np.cumsum([0] + [len(part) for part in parts[:-1]]))


def _count_terms(terms: np.ndarray):
    """Per document: its number of terms, and those of the sorted ``terms`` it holds, with counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch, "text"):
                part = batch.slice(rows.start, rows.stop - rows.start)
                owner, hashes = text_terms(part.column("text").cast(pa.binary()).to_pylist())
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[at] == hashes
                held, times = np.unique(owner[known] * len(terms) + at[known], return_counts=True)
                ends = np.searchsorted(held, np.arange(part.num_rows + 1) * len(terms))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array(values, pa.int32()))
                         for values in (held % len(terms), times)]
                size = np.bincount(owner, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(size, pa.int64()), *lists],
                    ["doc_id", "size", "terms", "times"])
    return run


def _first_of_each(item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Which rows are among the BEST of their item: the highest scores, equal ones by document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    rank = np.arange(len(order)) - np.searchsorted(item, item)
    return order[rank < BEST]


def _best_documents(plan: SharedPlan, weights: np.ndarray, n_docs: int, n_terms: int):
    """The best documents of each item among those of a task."""
    step = max(1, CELLS // plan.nodes)

    def scores(size: np.ndarray, terms: pa.ListArray, times: pa.ListArray) -> np.ndarray:
        term = terms.flatten().to_numpy()
        count = times.flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(size)), np.diff(terms.offsets.to_numpy()))
        length = 75 + (25 * size * n_docs) // n_terms
        single = np.zeros((len(plan.terms), len(size)), np.int64)
        single[term, doc] = weights[term] * ((1_000_000_000 * count)
                                             // (1000 * count + 12 * length[doc]))
        sums = np.empty((plan.nodes, len(size)), np.int64)
        done = len(plan.leaves)
        sums[:done] = single[plan.leaves]
        for level in plan.levels:
            np.add(sums[level[:, 0]], sums[level[:, 1]], out=sums[done:done + len(level)])
            done += len(level)
        return np.add.reduceat(sums[plan.parts], plan.starts, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        least = np.ones(len(plan.item_ids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids, size = (part.column(c).to_numpy() for c in ("doc_id", "size"))
                found = scores(size, part.column("terms"), part.column("times"))
                item, doc = np.nonzero(found >= least[:, None])
                best = [np.concatenate(both) for both in
                        zip(best, (item, ids[doc], found[item, doc]))]
                first = _first_of_each(*best)
                best = [values[first] for values in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == BEST)
                # Rows stand by item, the last of a full item is its lowest.
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[0]), pa.array(plan.item_ids[best[0]]), pa.array(best[1]),
             pa.array(best[2])], ["item", "item_id", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, plan: SharedPlan) -> DataFrame:
    counted = checkpointed(docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
                           .mapInArrow(_count_terms(plan.terms), "doc_id long, size long, "
                                       "terms array<int>, times array<int>"))
    n_docs, n_terms = counted.agg(F.count_if(F.col("size") > 0),
                                  F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(plan.terms), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count() \
            .collect():
        holding[term] = held
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
                        for held in holding.tolist()], np.int64)
    found = counted.filter(F.col("doc_id").isNotNull() & (F.size("terms") > 0)) \
        .mapInArrow(_best_documents(plan, weights, n_docs, max(n_terms, 1)),
                    "item long, item_id long, doc_id long, score long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)) \
        .filter(F.col("rank") <= BEST).select("item_id", "rank", "doc_id", "score")


def _blocks(items: DataFrame) -> Iterator[SharedPlan]:
    """The items, planned in blocks of about BLOCK_TERMS terms."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), text_or_empty()) \
            .toLocalIterator():
        ids.append(item_id)
        texts.append(text.encode())
        size += len(text) // 4
        if size > BLOCK_TERMS:
            yield plan_items(ids, texts)
            ids, texts, size = [], [], 0
    yield plan_items(ids, texts)


def search_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The BEST documents of each item (``item_id``, ``text``): ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, equal scores by ascending ``doc_id``.

    A term weighs ``floor(1000 ln((2N+2) / (2df+1)))``; its repeats in a document count less and
    less, the sooner the shorter the document is against the mean.
    """
    found = [_search_block(docs, plan) for plan in _blocks(items.filter("item_id IS NOT NULL"))
             if plan]
    if not found:
        return docs.sparkSession.createDataFrame(
            [], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search_items(read_table(spark, tables_dir, "documents"),
                        read_table(spark, tables_dir, "benchmark"))
