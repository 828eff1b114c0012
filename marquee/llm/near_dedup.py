"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A text is a distribution over its five-word shingles. Each shingle sends arrivals of a Poisson
process with its weight as rate to random places of a signature, and each place keeps the shingle
that arrives first; a shingle stops as soon as it comes later than everything kept. Two texts agree
in a place with their *probability Jaccard similarity*. Bands of places pick candidate pairs, whose
similarity is then computed exactly.

Large groups of copies cost no pairs of their own: texts with equal words are one node, a band's
texts are first compared with one of them, and only clusters of texts that are still in different
classes are compared throughout. That comparison runs inside the tasks, in blocks of bounded size, and
looks at short sketches of the signatures first, so that many texts around one common passage do not
become pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm._common import checkpointed, join_side, pieces, read_table, small_batches
from marquee.llm.shingles import Hashes, mix, shingles
from marquee.session import scratch_path

THRESHOLD = 0.8
#: 34 bands of 7 places: a pair at the threshold is missed with probability 0.0003.
BANDS, PLACES = 34, 7
#: Pairs whose sketches agree in less of the places are dropped unseen: for a pair at the threshold
#: that is seven standard deviations away.
SKETCH_AGREEMENT = 0.6
#: Clusters of more texts, or of more characters, are compared in blocks.
BLOCK, BLOCK_CHARS = 256, 8_000_000
#: Links of a graph that a task contracts at once.
LINKS = 500_000


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int,
               size: int) -> np.ndarray:
    """ProbMinHash signatures (texts x size) of the weighted elements of several texts."""
    first = np.full(texts * size, np.inf)
    kept = np.zeros(texts * size, np.uint64)
    time, step = np.zeros(len(element)), 0
    while len(element):
        # A few arrivals at once when few elements are left.
        more = int(np.clip(100_000 // len(element), 1, 64))
        draws = mix(element[:, None] + np.arange(step + 1, step + more + 1, dtype=np.uint64)
                    * np.uint64(0xD1B54A32D192ED03))
        step += more
        gaps = -np.log1p(-(draws >> np.uint64(11)).astype(float) * 2.0 ** -53)
        times = time[:, None] + np.cumsum(gaps, 1) / weight[:, None]
        place = owner[:, None] * size + (mix(draws) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place.ravel(), times.ravel())
        row, column = np.nonzero(times == first[place])
        kept[place[row, column]] = element[row]
        time = times[:, -1]
        alive = time < first.reshape(texts, size).max(1)[owner]
        owner, element, weight, time = owner[alive], element[alive], weight[alive], time[alive]
    return kept.reshape(texts, size)


def band_keys(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One key for each band of each text, given the texts' shingles with repeats, and the sketch:
    one byte of each place."""
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    element = np.concatenate([np.zeros(0, np.uint64), *texts])
    order = np.lexsort((element, owner))
    owner, element = owner[order], element[order]
    new = np.flatnonzero(np.diff(owner, prepend=-1).astype(bool)
                         | np.diff(element, prepend=np.uint64(0)).astype(bool))
    weight = np.diff(np.append(new, len(element))).astype(float)
    kept = signatures(owner[new], element[new], weight, len(texts), BANDS * PLACES)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), BANDS))
    for k in range(PLACES):
        keys = mix(keys * np.uint64(31) + kept.reshape(-1, BANDS, PLACES)[:, :, k])
    return keys.view(np.int64), (kept >> np.uint64(17)).astype(np.uint8)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact similarity of two multisets: the sum over common elements of
    ``1 / sum(max(a'/a, b'/b))`` over all elements."""
    elements, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    if not len(elements):
        return 0.0
    x = np.bincount(place[:len(a)], minlength=len(elements)).astype(float)
    y = np.bincount(place[len(a):], minlength=len(elements)).astype(float)
    ratio = np.divide(x, y, out=np.full(len(x), np.inf), where=y > 0)
    order = np.argsort(ratio)
    below_y = np.concatenate([[0.0], np.cumsum(y[order])])
    below_x = np.concatenate([[0.0], np.cumsum(x[order])])
    common = (x > 0) & (y > 0)
    cut = np.searchsorted(ratio[order], ratio[common])
    total = (below_x[-1] - below_x[cut]) / x[common] + below_y[cut] / y[common]
    return float((1 / total).sum())


def _text_keys(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = Hashes()
    for whole in texts:
        parts = []
        for rows in pieces(pa.RecordBatch.from_arrays([whole], ["text"]), "text", 1_000_000):
            text = whole[rows]
            words = [hashes.of(t.as_py() or "") for t in text]
            keys, sketches = band_keys([shingles(w) for w in words])
            worded = np.array([len(w) > 0 for w in words], bool)
            flat = pa.array(keys[worded].ravel(), pa.int64())
            offsets = pa.array(np.cumsum([0, *worded * BANDS]), pa.int32())
            parts.append(pa.StructArray.from_arrays(
                [pa.array([_digest(w, t.as_py()) for w, t in zip(words, text)], pa.binary()),
                 pa.ListArray.from_arrays(offsets, flat),
                 pa.array([k.tobytes() for k in sketches], pa.binary())],
                ["words", "bands", "sketch"]))
        yield pa.concat_arrays(parts)


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` once with a fixed ``row_id``, ``words`` (a digest of the words, or of the
    text itself if it has none; NULL for a NULL text), ``bands`` (none without words) and ``sketch``;
    the document itself is the struct ``row``. Only the texts pass through Python."""
    row = F.struct(*[F.col(c).cast("string").alias(c) if c == "text" else F.col(c)
                     for c in docs.columns])
    small_batches(docs.sparkSession)
    keys = F.arrow_udf(_text_keys, "words binary, bands array<long>, sketch binary")
    path = scratch_path(docs.sparkSession, "documents")
    docs.select(row.alias("row")).withColumn("keys", keys("row.text")) \
        .select("row", "keys.*", F.monotonically_increasing_id().alias("row_id")) \
        .write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _digest(words: np.ndarray, text: str | None) -> bytes | None:
    import xxhash

    if len(words):
        return xxhash.xxh3_128_digest(words.tobytes())
    return None if text is None else xxhash.xxh3_128_digest(text.encode(), seed=1)


def links_between(texts: list[np.ndarray], sketch: np.ndarray, label: np.ndarray,
                  block: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs that join all classes of these texts (given as shingles) which any similar
    pair joins. With texts of two blocks, only pairs across the blocks are looked at.

    Counts of common shingles bound the similarity from above for a text and all others at once;
    the exact one is computed where the bound reaches the threshold.
    """
    label, found = label.copy(), []
    sizes = [len(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), sizes)
    elements, element = np.unique(np.concatenate(texts), return_inverse=True)
    entries, weight = np.unique(owner * len(elements) + element, return_counts=True)
    owner, element = np.divmod(entries, len(elements))
    weight = weight / np.asarray(sizes, float)[owner]
    start = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = np.append(start, len(owner))
    across = block.min() != block.max()
    for i in range(len(texts)):
        open_ = (label != label[i]) & (np.arange(len(texts)) > i)
        if across:
            open_ &= block != block[i]
        near = np.flatnonzero(open_)
        agreement = (sketch[near] == sketch[i]).mean(1)
        enough = agreement >= SKETCH_AGREEMENT
        near, agreement = near[enough], agreement[enough]
        if not len(near):
            continue
        own = np.zeros(len(elements))
        own[element[ends[i]:ends[i + 1]]] = weight[ends[i]:ends[i + 1]]
        here = own[element]
        common = np.add.reduceat(np.where(here > 0, np.maximum(here, weight), 0), start)
        bound = common / (2 - np.add.reduceat(np.minimum(here, weight), start))
        for j in near[np.argsort(-agreement, kind="stable")]:
            if label[j] != label[i] and bound[j] >= THRESHOLD - 1e-9 \
                    and probability_jaccard(texts[i], texts[j]) >= THRESHOLD:
                found.append((i, int(j)))
                label[label == label[j]] = label[i]
    return found


def missing_links(members: DataFrame) -> DataFrame:
    """Similar pairs (a, b) that join different classes within a cluster. ``members``: cluster,
    node, label, sketch, text.

    A large cluster is cut into blocks, and each two blocks meet in a task of their own, so that
    neither pairs of texts become rows nor a cluster has to fit into one task.
    """
    cut = members.groupBy("cluster").agg(F.greatest(
        F.when(F.count("*") > BLOCK, F.ceil(F.sqrt(F.count("*")) / 3)).otherwise(F.lit(1)),
        F.ceil(F.sum(F.length("text")) / BLOCK_CHARS)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = members.join(cut, "cluster").withColumn("block", own).withColumn("other", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
        "block", "node", "label", "sketch", "text")

    def run(batches):
        hashes, held = Hashes(), None

        def links(group: pa.Table) -> pa.RecordBatch:
            node, label, block = (group.column(c).to_numpy() for c in ("node", "label", "block"))
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8)
            found = links_between([shingles(hashes.of(t.as_py())) for t in group.column("text")],
                                  sketch.reshape(len(node), -1), label, block)
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            cuts = np.flatnonzero(np.diff(held.column("group").to_numpy())) + 1
            for start, end in zip([0, *cuts], cuts):
                yield links(held.slice(start, end - start))
            held = held.slice(cuts[-1] if len(cuts) else 0)
        if held is not None and len(held):
            yield links(held)

    return met.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long")


def similar_pairs(pairs: DataFrame, keyed: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b: row ids) whose texts reach the threshold."""
    ids = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias("row_id")).distinct())
    texts = keyed.select("row_id", F.col("row.text").alias("text")).join(join_side(ids), "row_id")

    def run(batches):
        hashes = Hashes()
        parts = lru_cache(64)(lambda text: shingles(hashes.of(text)))
        for batch in batches:
            keep = [probability_jaccard(parts(x.as_py()), parts(y.as_py())) >= THRESHOLD
                    for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(texts.select(F.col("row_id").alias("a"), F.col("text").alias("x")), "a") \
        .join(texts.select(F.col("row_id").alias("b"), F.col("text").alias("y")), "b")
    return sides.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that these links tie to a lesser one, and the least node that each is tied to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends.reshape(2, -1)
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before, label = label, label.copy()
        np.minimum.at(label, before[x], before[y])
        np.minimum.at(label, before[y], before[x])
        while (label[label] != label).any():
            label = label[label]
    tied = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[tied], nodes[label[tied]]


def contracted(edges: DataFrame, links: int) -> DataFrame:
    """Edges that connect the same nodes: every ``links`` of a partition are replaced by stars."""
    def run(batches):
        def solve() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in stars(
                table.column("a").to_numpy(), table.column("b").to_numpy())], names=["a", "b"])

        held, size = [], 0
        for batch in batches:
            if held and size + batch.num_rows > links:
                yield solve()
                held, size = [], 0
            held.append(batch)
            size += batch.num_rows
        if held:
            yield solve()

    return edges.mapInArrow(run, "a long, b long")


def components(edges: DataFrame, links: int = LINKS) -> DataFrame:
    """Connected components of ``edges`` (a, b) as (node, label); the label is the least node.

    Tasks first contract ``links`` edges each. If there were more, two contractions alternate, each of
    which ties a node's neighbours to the least of them, until every component is a star.
    """
    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .filter("a != b").distinct())
    parts = max(1, -(-edges.count() // links))
    edges = contracted(edges.coalesce(parts), links)
    edges = checkpointed(edges.distinct() if parts > 1 else edges)
    before = None
    while parts > 1 and (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                              F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = checkpointed(tied.select("e.*").filter("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))


def classes(keyed: DataFrame) -> DataFrame:
    """(row_id, doc_id, label): rows of one class have the same label."""
    texts = checkpointed(keyed.filter("words is not null").groupBy("words")
                         .agg(F.min(F.struct("row_id", "bands")).alias("one"))
                         .select("words", F.col("one.row_id").alias("node"), "one.bands"))
    banded = texts.select("node", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")) \
        .filter("n > 1").drop("n")
    banded = checkpointed(banded.join(shared, "key").select("key", "node", "b"))
    first = checkpointed(banded.filter("node != b").select(F.col("node").alias("a"), "b").distinct())
    edges = checkpointed(similar_pairs(first, keyed))
    labels = components(edges)

    # Texts of one band that the comparison with its first text has left in different classes.
    now = banded.join(labels, "node", "left").select(
        "key", "node", "b", F.coalesce("label", "node").alias("label"))
    mixed = now.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")) \
        .filter("low != high").select("key")
    mixed = checkpointed(now.join(mixed, "key").select("node", "b", "label").distinct())
    clusters = components(mixed.select(F.col("node").alias("a"), "b")) \
        .withColumnRenamed("label", "cluster")
    members = checkpointed(mixed.select("node", "label").distinct().join(clusters, "node"))
    members = keyed.select(F.col("row_id").alias("node"), "sketch", F.col("row.text").alias("text")) \
        .join(join_side(members), "node")
    labels = components(edges.union(missing_links(members)))

    of_words = texts.join(labels, "node", "left").select(
        "words", F.coalesce("label", "node").alias("label"))
    return keyed.select("row_id", F.col("row.doc_id").alias("doc_id"), "words") \
        .join(of_words, "words", "left") \
        .select("row_id", "doc_id", F.coalesce("label", "row_id").alias("label"))


def _kept(labelled: DataFrame) -> DataFrame:
    """The document that stands for each class: that of the smallest doc_id."""
    return labelled.groupBy("label").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("kept"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and is_kept for every row of ``docs``.

    Documents are in one class if a chain of pairs with a similarity of 0.8 or more connects them;
    class_id is the smallest doc_id of the class and is_kept marks one row of it. Exact copies
    and repeated rows share a class. Of texts without words only exact copies do, and a NULL text is
    in a class of its own.
    """
    labelled = checkpointed(classes(keyed_documents(docs)))
    return labelled.join(_kept(labelled), "label").select(
        "doc_id", F.col("kept.doc_id").alias("class_id"),
        (F.col("row_id") == F.col("kept.row_id")).alias("is_kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, all columns as they were."""
    keyed = keyed_documents(docs)
    kept = checkpointed(_kept(classes(keyed)).select(F.col("kept.row_id").alias("row_id")))
    return keyed.join(kept, "row_id", "semi").select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns])


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
