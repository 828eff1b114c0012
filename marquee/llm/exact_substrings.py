"""Exact substring deduplication: removal of every 400-byte string that occurs more than once.

Strings are brought together by content. In each run of 400 bytes the 32-byte piece with the least
hash is an *anchor*, so that equal strings have equal anchors at the same distance. Around an
anchor lies the context that holds all 400-byte strings with it. The contexts of one anchor form a
small collection of documents, aligned at the anchor, whose suffixes are sorted column by column
from the right: each round inserts one byte of every context in front of its suffix, updates the
order of the suffixes, and with it the lengths of their common prefixes. A string that shares 400
bytes with a neighbour in that order is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm._common import checkpointed, join_side, pieces, read_table, text_or_empty
from marquee.llm.shingles import mix
from marquee.session import scratch_path

LENGTH = 400
PIECE = 32
#: Bytes of a context before its anchor, and from it on.
BEFORE, AFTER = LENGTH - PIECE, LENGTH
#: Contexts that one task sorts together, and the most of one anchor; an anchor with more is
#: resolved string by string instead.
TOGETHER, MOST = 20_000, 100_000
#: Bytes in which anchors are sought at a time: few enough that their hashes stay in a core's cache.
STRETCH = 1 << 15
#: Bytes of short texts that are searched together.
JOINED = 1 << 20


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least (np.minimum) or greatest (np.maximum) of every ``width`` neighbours, from those of
    1, 2, 4, ... neighbours."""
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:n], values[width - size:])


def anchors(data: np.ndarray, ends: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text of bytes; none if it is shorter than LENGTH.
    ``data`` may hold several texts in a row, which end at ``ends``."""
    width, found = LENGTH - PIECE + 1, []
    ends = np.array([len(data)]) if ends is None else ends
    # Stretches overlap by LENGTH - 1 bytes, so that each string lies whole in one of them.
    for start in range(0, max(len(data) - LENGTH + 1, 0), STRETCH):
        hashes = data[start:start + STRETCH + LENGTH - 1].astype(np.uint64) + np.uint64(1)
        size = 1
        while size < PIECE:
            hashes = hashes[:-size] * np.uint64(2 * size * 1_000_003 + 1) + hashes[size:]
            size *= 2
        hashes = mix(hashes)
        least = _sliding(hashes, width, np.minimum)
        for end in ends[(ends > start) & (ends < start + STRETCH + LENGTH)] - start:
            least[max(end - LENGTH + 1, 0):end] = 0  # no string reaches into the next text
        edge = np.zeros(width - 1, np.uint64)
        chosen = _sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes
        places = np.flatnonzero(chosen)
        found.append((places + start, hashes[places]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, first = np.unique(np.concatenate([p for p, _ in found]), return_index=True)
    return places, np.concatenate([h for _, h in found])[first]


def repeated_strings(contexts: np.ndarray, before: np.ndarray, after: np.ndarray,
                     group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last start of a string that occurs in two contexts of a group, for each
    context; the last is -1 if there is none. As all of them hold the anchor, they cover one run.

    ``contexts`` has one row of BEFORE + AFTER bytes for each, with the anchor at BEFORE, and is read
    by column; ``before`` and ``after`` tell how many of the bytes on each side belong to the text.
    """
    rows, width = contexts.shape
    order = np.argsort(group, kind="stable")
    common = np.zeros(rows + 1, np.int32)  # prefix shared with the suffix above; one more at the end
    first, last = np.zeros(rows, np.int32), np.full(rows, -1, np.int32)
    base, outside = group.astype(np.int32) * 512, np.int32(256)
    for column in range(width - 1, -1, -1):
        beyond = (column < BEFORE - before) | (column >= BEFORE + after)
        symbol = (np.where(beyond, outside, contexts[:, column]) + base)[order]
        moved = np.argsort(symbol, kind="stable")
        order, symbol = order[moved], symbol[moved]
        at = np.flatnonzero((symbol[1:] == symbol[:-1]) & ~beyond[order[1:]]) + 1
        fresh = np.zeros(rows + 1, np.int32)
        above, here = moved[at - 1] + 1, moved[at]
        fresh[at] = common[here] + 1
        apart = np.flatnonzero(above != here)
        if len(apart):
            spans = np.stack([above[apart], here[apart] + 1], 1).ravel()
            fresh[at[apart]] = np.minimum.reduceat(common, spans)[::2] + 1
        common = fresh
        if column <= BEFORE:
            found = order[np.maximum(common[:-1], common[1:]) >= LENGTH]
            first[found] = column
            last[found] = np.maximum(last[found], column)
    return first, last


def anchor_table(texts: DataFrame) -> DataFrame:
    """Every anchor of ``texts`` (text_key, data): text_key, at, anchor, context (a hash of what
    surrounds it), before and after (bytes there). Stored once, as several steps read it."""
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "data", JOINED):
                texts = batch.column("data")[part].to_pylist()
                whole, sizes = b"".join(texts), np.array([len(t) for t in texts])
                ends = sizes.cumsum()
                places, hashes = anchors(np.frombuffer(whole, np.uint8), ends)
                text = np.searchsorted(ends, places, side="right")
                at = places - (ends - sizes)[text]
                before = np.minimum(at, BEFORE)
                after = np.minimum(sizes[text] - at, AFTER)
                contexts = [xxhash.xxh3_64_intdigest(whole[p - b:p + a], seed=b) for p, b, a in
                            zip(places.tolist(), before.tolist(), after.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key")[part].take(pa.array(text)), pa.array(at, pa.int64()),
                     pa.array(hashes.view(np.int64)),
                     pa.array(np.array(contexts, np.uint64).view(np.int64)),
                     pa.array(before, pa.int32()), pa.array(after, pa.int32())],
                    names=["text_key", "at", "anchor", "context", "before", "after"])

    path = scratch_path(texts.sparkSession, "anchors")
    texts.mapInArrow(run, "text_key binary, at long, anchor long, context long, before int, after int") \
        .write.mode("overwrite").parquet(path)
    return texts.sparkSession.read.parquet(path)


def context_bytes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of one context of each kind: anchor, context, before, after, data."""
    # Lists of plain numbers take a third of the room of lists of structs.
    per_text = wanted.groupBy("text_key").agg(F.collect_list(
        F.struct(F.col("at").cast("int").alias("at"), "anchor", "context")).alias("p")) \
        .select("text_key", *[F.col("p").getField(c).alias(c) for c in ("at", "anchor", "context")])
    before = F.least(F.lit(BEFORE), F.col("p.at"))
    after = F.least(F.lit(AFTER), F.length("data") - F.col("p.at"))
    return texts.join(join_side(checkpointed(per_text), "at"), "text_key") \
        .select("data", F.explode(F.arrays_zip("at", "anchor", "context")).alias("p")) \
        .select("p.anchor", "p.context", before.alias("before"), after.alias("after"),
                F.substring(F.col("data"), F.col("p.at") - before + 1, before + after).alias("data"))


def _sorted_contexts(contexts: DataFrame) -> DataFrame:
    """The covered run (from, to) of each context that has one, relative to the anchor, from the column-wise sort of each anchor's contexts."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        n = len(rows)
        before, after = (rows.column(c).to_numpy().astype(np.int64) for c in ("before", "after"))
        matrix = np.zeros((n, BEFORE + AFTER), np.uint8, order="F")
        for i, data in enumerate(rows.column("data").to_pylist()):
            matrix[i, BEFORE - before[i]:BEFORE + after[i]] = np.frombuffer(data, np.uint8)
        group = np.unique(rows.column("anchor").to_numpy(), return_inverse=True)[1]
        first, last = repeated_strings(matrix, before, after, group)
        found = last >= 0
        return pa.RecordBatch.from_arrays(
            [*(pa.array(rows.column(c).to_numpy()[found]) for c in ("anchor", "context")),
             pa.array(first[found] - BEFORE), pa.array(last[found] - BEFORE + LENGTH)],
            names=["anchor", "context", "from", "to"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= TOGETHER:  # all but the last anchor are complete
                rows = pa.Table.from_batches(held)
                keys = rows.column("anchor").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield solve(rows.slice(0, cut))
                held, size = rows.slice(cut).to_batches(), len(rows) - cut
        if size:
            yield solve(pa.Table.from_batches(held))

    return contexts.repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(run, "anchor long, context long, from int, to int")


def _counted_strings(contexts: DataFrame) -> DataFrame:
    """The same for anchors with very many contexts: one row for each string, so that equal ones
    are counted before they are shuffled."""
    string = F.substring(F.col("data"), F.col("start") + 1, LENGTH).alias("string")
    strings = contexts.filter(F.length("data") >= LENGTH).select(
        "anchor", "context", "before", "data", F.explode(F.sequence(
            F.lit(0), F.least("before", F.length("data") - LENGTH))).alias("start")) \
        .select("anchor", "context", (F.col("start") - F.col("before")).alias("from"),
                F.md5(string).alias("string"))
    seen = strings.groupBy("anchor", "from", "string").agg(F.count("*").alias("n")).filter("n > 1")
    return strings.join(seen, ["anchor", "from", "string"]).groupBy("anchor", "context").agg(
        F.min("from").alias("from"), (F.max("from") + LENGTH).alias("to"))


def covered_places(texts: DataFrame, most: int = MOST) -> DataFrame:
    """(text_key, starts, ends): the runs of bytes that repeated strings cover in a text."""
    table = anchor_table(texts)
    keys = table.groupBy("anchor").agg(F.count("*").alias("n"), F.min("context").alias("low"),
                                       F.max("context").alias("high")).filter("n > 1")
    shared = checkpointed(table.join(keys.select("anchor", (F.col("low") != F.col("high"))
                                                 .alias("mixed")), "anchor"))
    kinds = shared.filter("mixed").groupBy("anchor", "context").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("text_key", "at", "before", "after")).alias("one"))
    kinds = checkpointed(kinds.select("anchor", "context", "copies", "one.*"))
    large = join_side(checkpointed(kinds.groupBy("anchor").count().filter(F.col("count") > most)
                                   .select("anchor")))
    contexts = lambda how: context_bytes(texts,
                                         kinds.join(large, "anchor", how))
    runs = _sorted_contexts(contexts("anti").dropDuplicates(["anchor", "context"]))
    if not large.isEmpty():
        runs = runs.union(_counted_strings(
            contexts("semi").dropDuplicates(["anchor", "context"])))
    partly = kinds.filter("copies = 1").select("anchor", "context").join(runs, ["anchor", "context"])
    # A context that occurs twice is repeated as a whole.
    run = lambda start, end: F.struct((F.col("at") + start).cast("int").alias("from"),
                                      (F.col("at") + end).cast("int").alias("to")).alias("run")
    alone = shared.filter("mixed").join(partly, ["anchor", "context"]) \
        .select("text_key", run(F.col("from"), F.col("to")))
    copied = kinds.filter("copies > 1").select("anchor", "context")
    twice = shared.filter("mixed").join(copied, ["anchor", "context"], "semi") \
        .unionByName(shared.filter("not mixed")).filter(F.col("before") + F.col("after") >= LENGTH)
    found = alone.union(twice.select("text_key", run(-F.col("before"), F.col("after"))))
    return found.groupBy("text_key").agg(F.collect_set("run").alias("runs")).select(
        "text_key", F.col("runs.from").alias("starts"), F.col("runs.to").alias("ends"))


def merge_runs(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def repeated_substrings(docs: DataFrame, keep_text: bool = False, most: int = MOST) -> DataFrame:
    """Remove every byte covered by a 400-byte string that occurs elsewhere in ``docs``, in the
    same or another text, also overlapping; strings are judged on the texts as they came.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 (of the remaining
    bytes) for every row, and with ``keep_text`` those bytes as ``kept``. NULL counts as empty;
    repeated rows are repeated text.
    """
    data = text_or_empty().cast("binary")
    texts = docs.select(F.unhex(F.md5(data)).alias("text_key"), data.alias("data"))
    found = join_side(checkpointed(covered_places(texts, most)), "starts")
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * keep_text

    def run(batches):
        for batch in batches:
            rows = []
            for data, starts, ends in zip(*map(batch.column, ("data", "starts", "ends"))):
                data, kept, end = data.as_py(), [], 0
                merged = merge_runs(zip(starts.as_py() or [], ends.as_py() or []))
                for a, b in merged:
                    kept.append(data[end:a])
                    end = b
                rest = b"".join([*kept, data[end:]])
                rows.append([len(data), len(data) - len(rest), len(merged),
                             hashlib.sha256(rest).hexdigest()] + [rest] * keep_text)
            types = [pa.int64()] * 3 + [pa.string()] + [pa.binary()] * keep_text
            columns = list(zip(*rows)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    schema = f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return docs.select("doc_id", F.unhex(F.md5(data)).alias("text_key"), data.alias("data")) \
        .join(found, "text_key", "left").select("doc_id", "data", "starts", "ends") \
        .mapInArrow(run, schema + ", kept binary" * keep_text)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings cover in every document."""
    return repeated_substrings(read_table(spark, tables_dir, "documents"))
