"""Approximate nearest neighbours by an adaptive scan of dimensions within inverted lists.

Vectors of length one are dealt to lists around centres fitted on a bounded sample; a query looks
into the lists of its nearest centres. There all vectors are rotated at random, so that a block of
columns estimates the whole distance, and read block by block: a hypothesis test drops a candidate
as soon as its partial distance is too large for it to be among the nearest. What is left is
compared by the exact cosine of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm._common import checkpointed, read_table


#: Vectors of a list that a query is compared with before its limit is set anew.
AT_ONCE = 512


@dataclass(frozen=True)
class Search:
    """``sample`` vectors fit the centres, one list for each ``per_list`` vectors but at most
    ``lists``; a query looks into ``probed`` of them, and not less than ``share`` of all: where
    vectors are spread evenly in all directions, neighbours lie in many lists. A list is compared
    in blocks of ``block`` vectors and ``queries`` queries. ``columns`` are read at a time, and
    ``caution`` widens the test."""

    neighbours: int = 5
    sample: int = 20_000
    per_list: int = 250
    lists: int = 128
    probed: int = 24
    share: float = 0.67
    block: int = 2_048
    queries: int = 256
    columns: int = 16
    caution: float = 2.1
    seed: int = 11


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(id, vector) with vectors of doubles. Rows without id, and vectors that are NULL, zero, of
    an unusual length or hold NULL or a non-finite number take no part. Vectors whose squares a double
    cannot hold are scaled, which leaves their directions. Of rows with one id the least vector
    counts."""
    vector = F.col("embedding").cast("array<double>")
    good = vectors.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).filter(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    largest = F.array_max(F.transform("vector", F.abs))
    good = good.withColumn("largest", largest).select("id", F.when(
        F.col("largest").between(1e-140, 1e140), F.col("vector"))
        .otherwise(F.transform("vector", lambda x: x / F.col("largest"))).alias("vector"))
    usual = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.filter(F.size("vector") == (usual["size"] if usual else 0)) \
        .groupBy("id").agg(F.min("vector").alias("vector"))


def as_matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1))[:, None]


def fit_centres(x: np.ndarray, lists: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``lists`` groups of unit vectors (spherical k-means)."""
    draw = np.random.default_rng(seed)
    centres = x[draw.permutation(len(x))[:lists]]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        full = np.abs(sums).sum(1) > 1e-9
        centres = np.where(full[:, None], sums, centres)
        centres = unit(centres)
    return centres


def rotation(size: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def scan(x: np.ndarray, rows: np.ndarray, known: np.ndarray, q: np.ndarray, how: Search) -> np.ndarray:
    """Those ``rows`` of ``x`` that may be among the nearest of ``q`` (both rotated unit vectors).
    ``known`` holds the squared distances of the first AT_ONCE rows, which set the first limit."""
    size, limit, left = len(q), np.inf, []
    for start in range(0, len(rows), AT_ONCE):
        near, partial = rows[start:start + AT_ONCE], known
        if start:
            partial = np.zeros(len(near))
            for column in range(0, size, how.columns):
                end = min(column + how.columns, size)
                partial += ((x[near, column:end] - q[column:end]) ** 2).sum(1)
                slack = 1 + how.caution / np.sqrt(end) if end < size else 1
                kept = partial <= limit * end / size * slack ** 2 + 1e-9
                near, partial = near[kept], partial[kept]
        left.append((partial, near))
        seen = np.concatenate([part[0] for part in left])
        if len(seen) >= how.neighbours:
            limit = np.partition(seen, how.neighbours - 1)[how.neighbours - 1]
    distance, rows = map(np.concatenate, zip(*left))
    return rows[distance <= limit + 1e-9]


def nearest(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray,
            how: Search) -> list[tuple[int, int, float]]:
    """(query, neighbour, cosine) of the nearest in one block of a list."""
    turn, out = rotation(x.shape[1], how.seed), []
    turned, turned_queries = unit(x) @ turn, unit(q) @ turn
    # The first vectors are always read whole: one product gives their distances from all queries. One
    # more than AT_ONCE, as a query may be among them.
    first = 2 - 2 * (turned_queries @ turned[:AT_ONCE + 1].T)
    for one, vector, turned_query, known in zip(query_ids, q, turned_queries, first):
        others = np.flatnonzero(ids != one)
        rows = scan(turned, others, known[others[:AT_ONCE]], turned_query, how) if len(others) else others
        near = x[rows]
        norms = np.sqrt((near * near).sum(1)) * np.sqrt((vector * vector).sum())
        score = (near * vector).sum(1) / norms
        for i in np.lexsort((ids[rows], -score))[:how.neighbours]:
            out.append((int(one), int(ids[rows[i]]), float(score[i])))
    return out


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, how: Search = Search()) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine) of the nearest neighbours of the rows for
    which ``is_query`` (a condition on vec_id) holds, among all rows but the query's own. Of equal
    scores the smaller vec_id comes first."""
    spark = vectors.sparkSession
    usable = checkpointed(usable_vectors(vectors))
    schema = "query_id long, rank int, vec_id long, score double"
    total = usable.count()
    if not total:
        return spark.createDataFrame([], schema)
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(how.sample).select("vector").toArrow()
    lists = int(np.clip(total // how.per_list, 1, min(how.lists, len(sample))))
    centres = spark.sparkContext.broadcast(
        fit_centres(unit(as_matrix(sample.column(0))), lists, how.seed))
    probed = min(lists, max(how.probed, int(np.ceil(lists * how.share))))

    def dealt(rows: DataFrame, places: int) -> DataFrame:
        """``rows`` with the ``places`` nearest lists of each."""
        def run(batches):
            for batch in batches:
                near = unit(as_matrix(batch.column("vector"))) @ centres.value.T
                best = np.argpartition(-near, places - 1, 1)[:, :places]
                offsets = pa.array(np.arange(len(near) + 1) * places, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(best.ravel(), pa.int32()))],
                    names=["id", "vector", "lists"])

        return rows.mapInArrow(run, "id long, vector array<double>, lists array<int>") \
            .select("id", "vector", F.explode("lists").alias("list"))

    held = checkpointed(dealt(usable, 1))
    asked = checkpointed(dealt(usable.withColumnRenamed("id", "vec_id").filter(is_query)
                               .withColumnRenamed("vec_id", "id"), probed))
    # One row for each list, at most ``how.lists``: into how many blocks its sides are cut.
    cuts = held.groupBy("list").agg(F.ceil(F.count("*") / how.block).alias("held_cuts")) \
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / how.queries).alias("asked_cuts")), "list")
    cuts = F.broadcast(checkpointed(cuts))

    def blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(cuts, "list").select(
            "id", "vector", "list", F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = nearest(left.column("id").to_numpy(), as_matrix(left.column("vector")),
                       right.column("id").to_numpy(), as_matrix(right.column("vector")), how) \
            if len(left) and len(right) else []
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        columns = list(zip(*rows)) or [[]] * 3
        return pa.table({n: pa.array(c, t) for (n, t), c in zip(types.items(), columns)})

    key = ["list", "held_cuts", "asked_cuts"]
    found = blocks(held, "held_cuts", "asked_cuts").groupBy(*key).cogroup(
        blocks(asked, "asked_cuts", "held_cuts").groupBy(*key)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)) \
        .filter(F.col("rank") <= how.neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
