import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marquee.llm import nearest


def brute_force(ids, x, queries, k=5):
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    out = {}
    for i in queries:
        score = unit @ unit[i]
        order = [j for j in np.lexsort((ids, -np.round(score, 12))) if ids[j] != ids[i]][:k]
        out[int(ids[i])] = [(int(ids[j]), score[j]) for j in order]
    return out


def test_recall_on_stored_embeddings(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = nearest.read_table(spark, path, "embeddings").orderBy("vec_id").toArrow()
    ids = rows.column("vec_id").to_numpy()
    x = nearest.as_matrix(rows.column("embedding")).astype(float)
    want = brute_force(ids, x, np.flatnonzero(ids % 50 == 0))
    out = nearest.embedding_neighbours(spark, path).collect()
    assert len(out) == 5 * len(want)
    true = {(q, i): s for q, found in want.items() for i, s in found}
    hits = [r for r in out if (r.query_id, r.vec_id) in true]
    assert len(hits) >= 0.9 * len(out)
    assert all(abs(r.score - true[r.query_id, r.vec_id]) < 1e-12 for r in hits)


def test_recall_where_not_all_lists_are_probed(spark):
    x = np.random.default_rng(6).normal(size=(20_000, 64))
    ids = np.arange(len(x))
    table = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": list(x)}))
    out = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    want = brute_force(ids, x, ids[::50])
    true = {(q, i) for q, found in want.items() for i, _ in found}
    assert len(out) == len(true) == 2_000
    assert len(true & {(r.query_id, r.vec_id) for r in out}) >= 0.9 * len(true)


def test_ties_blocks_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 8)).round(1)
    x[100:200] = x[100]
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)]
    odd = [(None, x[0].tolist()), (900, None), (950, [0.0] * 8), (1000, [1.0, None] * 4),
           (1050, [float("nan")] * 8), (1100, [float("inf")] * 8), (1150, [1.0]), (0, x[0].tolist())]
    table = spark.createDataFrame(rows + [(*r, 1) for r in odd],
                                  "vec_id long, embedding array<double>, list int")
    how = nearest.Search(per_list=60, block=40, queries=2)
    out = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0, how).collect()
    want = brute_force(np.arange(300), x, range(0, 300, 50))
    for query, found in want.items():
        own = sorted((r.rank, r.vec_id) for r in out if r.query_id == query)
        assert own == [(k + 1, i) for k, (i, _) in enumerate(found)]
    assert len(out) == 30
    assert nearest.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
    few = nearest.nearest_neighbours(table.filter("vec_id in (0, 1, 2)"), F.col("vec_id") == 0)
    assert few.count() == 2


def test_vectors_of_extreme_length(spark):
    rows = [(0, [3e200, 4e200]), (1, [3e-200, 4e-200]), (2, [5e-324, 0.0]), (3, [1.0, 0.0]), (4, [-1e308, 1e308])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = nearest.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in out] == [1, 2, 3, 4]
    assert np.allclose([r.score for r in out], [1, 0.6, 0.6, 0.1 * 2 ** 0.5])


def test_first_vectors_are_compared_by_one_product():
    draw, how = np.random.default_rng(4), nearest.Search(caution=99)
    for size in (1, 2, nearest.AT_ONCE, nearest.AT_ONCE + 1, 3 * nearest.AT_ONCE):
        x, ids = draw.normal(size=(size, 16)), draw.permutation(size)
        own = [0, size // 2, size - 1]
        queries = np.concatenate([x[own], draw.normal(size=(2, 16))])
        query_ids = np.concatenate([ids[own], [size, size + 1]])
        found = nearest.nearest(ids, x, query_ids, queries, how)
        unit = nearest.unit(x)
        want = [(int(i), int(ids[j])) for i, q in zip(query_ids, nearest.unit(queries))
                for j in [j for j in np.argsort(-(unit @ q)) if ids[j] != i][:how.neighbours]]
        assert [f[:2] for f in found] == want
    known = np.array([0.5, 0.1, 0.4, 0.2, 0.3, 0.6])
    assert nearest.scan(None, np.arange(6), known, np.zeros(16), how).tolist() == [0, 1, 2, 3, 4]
