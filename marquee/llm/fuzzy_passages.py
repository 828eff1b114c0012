"""Fuzzy repeated passages by collinear chaining of shared word seeds.

Of every stretch of words the run of six with the least hash is a seed. Each seed is matched with
its first occurrence in the collection, so that a passage in a thousand documents gives a thousand
matches and not half a million. Longer runs are matched in the same way: where earlier texts hold
short parts of a passage, the seeds lead to those, and the longer runs to the first text that holds
more of it. The matches of two documents that keep their order are chained: a
Fenwick tree finds for each match the best chain before it in both texts, less a cost for the gap.
Chains are then aligned on the words themselves, which finds where the passage begins and ends and
how much of it agrees.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm._common import join_side, pieces, read_table, text_or_empty
from marquee.llm.byte_words import hashed_words
from marquee.llm.shingles import WORD, mix, roll
from marquee.session import scratch_path

SEED_WORDS = 6
#: One seed at least in so many successive runs of words.
SPACING = 20
MIN_WORDS = 50
MIN_AGREEMENT = 0.8
#: Further runs to choose from, as (words, spacing). Runs of six words are so close that copies of a
#: passage with every fifth word changed still share one; the longest fit into the shortest passage.
CLOSE = ((SEED_WORDS, 5), (14, 10), (39, 12))
#: What a word skipped in either text takes from a chain, and the longest gap within one.
GAP_COST, MAX_GAP = 0.05, 60
#: The setting that removes shuffled data once the statement that needed it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: A passage is followed beyond its seeds until disagreement outweighs by so much.
DROP = 12
#: Characters read around a chain's seeds.
MARGIN = 1_500
#: Words on each side of a short chain whose marks tell whether a passage can be long enough: those
#: that a passage needs besides a seed, and room for the disagreement that ends it.
AROUND = MIN_WORDS - SEED_WORDS + DROP


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Which code points belong to words, and a random number for each, whatever its case."""
    found = WORD.findall("\n".join(map(chr, range(sys.maxunicode + 1))))
    places = np.fromiter(map(ord, found), np.int64, len(found))
    inside = np.zeros(sys.maxunicode + 1, bool)
    inside[places] = True
    lower = np.arange(len(inside), dtype=np.uint64)
    lower[places] = [ord(small if len(small) == 1 else c)
                     for c, small in zip(found, "\n".join(found).lower().split("\n"))]
    lower[ord("ς")] = ord("σ")
    return inside, mix(lower + np.uint64(1))


class Hashes:
    """Words of many texts at once: where they start and 64-bit hashes, whatever their case."""

    def of_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each word, its first character in its text, and the first word of each text,
        with the end of the last."""
        letters = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, words = hashed_words(letters, *_letters())
        begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        first = np.searchsorted(starts, begins)
        return words, starts - np.repeat(begins[:-1], np.diff(first)), first


def _thinned(keys: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Without seeds that lie between two equal ones no further apart than ``width``: a word said a
    thousand times over would otherwise be a seed at each place."""
    kept = [0]
    for k in range(1, len(at)):
        last = kept[-1]
        if k + 1 == len(at) or not (keys[last] == keys[k] == keys[k + 1] and at[k + 1] - at[last] <= width):
            kept.append(k)
    return at[kept]


def _outside_loops(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which runs do not have an equal one less than a passage before and another one after them."""
    order = np.argsort(keys, kind="stable")
    near = (np.diff(at[order]) < MIN_WORDS) & (keys[order][1:] == keys[order][:-1])
    out = np.ones(len(at), bool)
    out[order[1:-1]] = ~(near[:-1] & near[1:])
    return out


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - width + size], values[width - size:]) if size < width else values


def _least(runs: np.ndarray, left: np.ndarray, first: np.ndarray, spacing: int) -> np.ndarray:
    """Whether a run is the least of ``spacing`` successive ones of its text, or of all if there are
    fewer. ``left`` tells how many runs its text has from each on, ``first`` where texts start."""
    edge = np.zeros(spacing - 1, np.uint64)
    least = _extreme(np.append(runs, edge), spacing, np.minimum)
    least[left < spacing] = 0
    few = first[(left[first] > 0) & (left[first] < spacing)]
    for start, n in zip(few.tolist(), left[few].tolist()):
        least[start] = runs[start:start + n].min()
    chosen = _extreme(np.concatenate([edge, least]), spacing, np.maximum) == runs
    return chosen & (left > 0)


def _spaced(runs: np.ndarray, left: np.ndarray, first: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Whether a run is a seed by SPACING, with few seeds in loops."""
    chosen = _least(runs, left, begins, SPACING)
    at = np.flatnonzero(chosen)
    text = np.searchsorted(first, at, "right") - 1
    for loop in np.unique(text[1:][(runs[at][1:] == runs[at][:-1]) & (text[1:] == text[:-1])]):
        here = at[slice(*np.searchsorted(text, [loop, loop + 1]))]
        chosen[here] = False
        chosen[_thinned(runs[here], here, min(SPACING, left[first[loop]]))] = True
    return chosen


def text_seeds(words: np.ndarray, first: np.ndarray, more: tuple[tuple[int, int], ...] = (),
               only: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of each seed of many texts, whose ``words`` follow each other; ``first`` holds
    the first word of each text and the end. ``more`` adds runs of other lengths and spacings, but
    not within loops. With ``only`` just the seeds of so many words are returned."""
    sizes = np.diff(first)
    begins = first[:-1][sizes > 0]
    after = np.repeat(first[1:], sizes) - np.arange(len(words))
    # Equal runs of different texts are no loop.
    apart = np.arange(len(words)) + np.repeat(np.arange(len(sizes)) * MIN_WORDS, sizes)

    def rolled(length: int) -> tuple[np.ndarray, np.ndarray]:
        runs = np.zeros(len(words), np.uint64)
        whole = roll(words, length)
        runs[:len(whole)] = whole
        return runs, np.maximum(after - (length - 1), 0)

    more = [x for x in more if only in (None, x[0])]
    keys, at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if only in (None, SEED_WORDS):
        runs, left = rolled(SEED_WORDS)
        chosen = _spaced(runs, left, first, begins)
        at = np.flatnonzero(chosen)
        keys = runs[at]
    for length, spacing in more:
        longer, room = (runs, left) if length == SEED_WORDS else rolled(length)
        places = np.flatnonzero(_least(longer, room, begins, spacing))
        places = places[_outside_loops(longer[places], apart[places])]
        if length == SEED_WORDS:
            places = places[~chosen[places]]
        keys, at = np.concatenate([keys, longer[places]]), np.concatenate([at, places])
    order = np.argsort(at, kind="stable")
    return keys[order], at[order]


def text_marks(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte (never zero) for each word, between AROUND zeros on both sides of each text, and
    where each text's bytes start, with the end."""
    shift = 2 * AROUND * np.arange(len(first))
    marks = np.zeros(first[-1] + shift[-1], np.uint8)
    marks[np.arange(len(words)) + np.repeat(shift[:-1] + AROUND, np.diff(first))] = \
        words % np.uint64(255) + np.uint64(1)
    return marks, first + shift


def seeds(text: str, hashes: Hashes, more: tuple[tuple[int, int], ...] = ()
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Hash, first word and first character of each seed of one text, and the text's marks."""
    words, chars, first = hashes.of_texts([text])
    keys, at = text_seeds(words, first, more)
    return keys, at, chars[at], text_marks(words, first)[0].tobytes()


def chains(matches: list[tuple[int, int]]) -> list[list[int]]:
    """Chains of collinear matches (word here, word there), each as indices in order.

    The cost of a gap is the same for a word in either text, so a chain's score can be compared at
    any later match by adding back its position, and the best earlier chain is a prefix maximum
    over the other text's positions, which a Fenwick tree keeps.
    """
    order = sorted(range(len(matches)), key=matches.__getitem__)
    places = {p: i for i, p in enumerate(sorted({m[1] for m in matches}), 1)}
    tree: list[tuple[float, int]] = [(-1.0, -1)] * (len(places) + 1)
    score, before, waiting = {}, {}, []
    for index in order:
        here, there = matches[index]
        while waiting and matches[waiting[0]][0] < here:  # only earlier words, not the same
            done = waiting.pop(0)
            entry = score[done] + GAP_COST * sum(matches[done]), done
            i = places[matches[done][1]]
            while i < len(tree):
                tree[i] = max(tree[i], entry)
                i += i & -i
        best, i = (-1.0, -1), places[there] - 1
        while i:
            best = max(best, tree[i])
            i -= i & -i
        gain = best[0] - GAP_COST * (here + there)
        near = best[1] >= 0 and max(here - matches[best[1]][0], there - matches[best[1]][1]) <= MAX_GAP
        score[index] = SEED_WORDS + (gain if near and gain > 0 else 0)
        before[index] = best[1] if near and gain > 0 else -1
        waiting.append(index)
    out, used = [], set()
    for index in sorted(order, key=lambda i: (-score[i], i)):
        chain = []
        while index >= 0 and index not in used:
            used.add(index)
            chain.append(index)
            index = before[index]
        if chain:
            out.append(chain[::-1])
    return out


def _beyond(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two texts go on alike, and how many words agree there: words against words, a
    disagreement costs two, and the best point before the score has dropped counts."""
    n = min(len(a), len(b))
    best = end = agree = 0
    # The score is best just before a disagreement, or where a text ends.
    for missed, at in enumerate([*np.flatnonzero(a[:n] != b[:n]).tolist(), n]):
        score = at - 3 * missed
        if score > best:
            best, end, agree = score, at, at - missed
        if best - score + 2 > DROP:
            break
    return end, agree


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Words in common and in order (longest common subsequence) of the texts between two seeds."""
    if len(a) == len(b) and np.array_equal(a, b):
        return len(a)
    places: dict[int, int] = {}
    for k, word in enumerate(b.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    # One bit for each word of b: zero where a row of the usual table goes up by one.
    row = every = (1 << len(b)) - 1
    for word in a.tolist():
        met = row & places.get(word, 0)
        row = (row + met | row - met) & every
    return len(b) - row.bit_count()


def align(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]]) -> tuple[int, int, int, int, float]:
    """Align along a chain: first word and end in ``a`` and in ``b``, and the agreeing share of the
    longer side."""
    (i, j), agree = chain[0], 0
    end, across = chain[-1][0] + SEED_WORDS, j - i
    if all(y - x == across for x, y in chain) and np.array_equal(a[i:end], b[j:end + across]):
        chain = [(end - SEED_WORDS, end - SEED_WORDS + across)]
    back, same = _beyond(a[:i][::-1], b[:j][::-1])
    first, agree = (i - back, j - back), same
    for x, y in chain:
        if x >= i and y >= j:  # seeds may overlap
            agree += _agreeing(a[i:x], b[j:y]) + SEED_WORDS
            i, j = x + SEED_WORDS, y + SEED_WORDS
        elif x - i == y - j:
            agree += x + SEED_WORDS - i
            i, j = x + SEED_WORDS, y + SEED_WORDS
    on, same = _beyond(a[i:], b[j:])
    i, j, agree = i + on, j + on, agree + same
    return first[0], i, first[1], j, agree / max(i - first[0], j - first[1])


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder. What was shuffled for it is not needed any more and
    is removed at once, so that the steps of a run do not add up on disk."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def _stored(docs: DataFrame) -> DataFrame:
    """Write the texts once, each with a fixed ``row_id``. Their seeds and marks take more room than
    time, so they are found anew where they are needed."""
    return _kept(docs.select("doc_id", text_or_empty().alias("text"))
                 .withColumn("row_id", F.monotonically_increasing_id()), "texts")


def marked(stored: DataFrame) -> DataFrame:
    """row_id and marks of every text."""
    def run(batches):
        hashes = Hashes()
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, _, first = hashes.of_texts(batch.column("text")[piece].to_pylist())
                marks, starts = text_marks(words, first)
                held = pa.Array.from_buffers(pa.binary(), len(first) - 1, [
                    None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(marks)])
                yield pa.RecordBatch.from_arrays([batch.column("row_id")[piece], held], names=["row_id", "marks"])

    return stored.select("row_id", "text").mapInArrow(run, "row_id long, marks binary")


def all_seeds(stored: DataFrame, length: int) -> DataFrame:
    """row_id, seed and place (word and character in one number, in this order) of all seeds of
    ``length`` words."""
    def run(batches):
        hashes = Hashes()
        for batch in batches:
            ids = batch.column("row_id").to_numpy()
            for piece in pieces(batch, "text"):
                words, chars, first = hashes.of_texts(batch.column("text")[piece].to_pylist())
                keys, at = text_seeds(words, first, CLOSE, length)
                row = np.repeat(np.arange(len(first) - 1), np.diff(np.searchsorted(at, first)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[piece][row]), pa.array(keys.view(np.int64)),
                     pa.array((at - first[row] << 32) + chars[at])], names=["row_id", "seed", "place"])

    return stored.select("row_id", "text").mapInArrow(run, "row_id long, seed long, place long")


def first_matches(stored: DataFrame, length: int) -> DataFrame:
    """Seeds of ``length`` words with their first occurrence, if that is in an earlier text: row_id,
    other_id, link (words and characters on both sides)."""
    def word(place: str) -> F.Column:
        return F.shiftright(place, 32).cast("int")

    def char(place: str) -> F.Column:
        return F.col(place).bitwiseAND(2 ** 32 - 1).cast("int")

    # Without an order within a seed Spark sorts by one number, which is much faster.
    first = F.min(F.struct("row_id", "place")).over(Window.partitionBy("seed"))
    return all_seeds(stored, length).withColumn("first", first).filter("row_id != first.row_id").select(
        "row_id", F.col("first.row_id").alias("other_id"),
        F.struct(word("place").alias("word"), word("first.place").alias("other_word"),
                 char("place").alias("char"), char("first.place").alias("other_char")).alias("link"))


def chained_matches(links: DataFrame) -> DataFrame:
    """Chains between a text and an earlier one: row_id, other_id, links (words and first
    characters on both sides, in order)."""
    pairs = links.groupBy("row_id", "other_id").agg(F.collect_set("link").alias("links"))

    def run(batches):
        for batch in batches:
            links = batch.column("links")
            flat, ends = links.flatten(), np.cumsum([0, *links.value_lengths().to_pylist()])
            here, there = (flat.field(k).to_numpy() for k in (0, 1))
            rows, places, sizes = [], [np.zeros(0, np.int64)], [0]
            for row, (start, end) in enumerate(zip(ends, ends[1:])):
                for chain in _chains_of(here[start:end], there[start:end]):
                    rows.append(row)
                    places.append(start + np.asarray(chain))
                    sizes.append(len(chain))
            chained = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                               flat.take(pa.array(np.concatenate(places))))
            ids = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id").take(ids), batch.column("other_id").take(ids), chained],
                names=["row_id", "other_id", "links"])

    return pairs.mapInArrow(run, pairs.schema)


def _chains_of(here: np.ndarray, there: np.ndarray) -> list:
    """``chains``; matches at one distance without long gaps are a single chain."""
    order = np.argsort(here, kind="stable")
    gaps = np.diff(here[order])
    if (here - there == here[0] - there[0]).all() and ((gaps > 0) & (gaps < MAX_GAP)).all():
        return [order]
    return chains(list(zip(here.tolist(), there.tolist())))


def _reach(same: np.ndarray) -> np.ndarray:
    """What ``_beyond`` finds at most in each row, or AROUND where the row ends too early to tell."""
    total = np.cumsum(np.where(same, 1, -2), axis=1)
    over = np.logical_or.accumulate(np.maximum.accumulate(np.maximum(total, 0), axis=1) - total > DROP, axis=1)
    total[over] = 0
    return np.where(over[:, -1], np.where(total.max(1) > 0, total.argmax(1) + 1, 0), AROUND)


def possible_passage(here: np.ndarray, there: np.ndarray, between: int | np.ndarray = SEED_WORDS
                     ) -> np.ndarray:
    """Whether a chain of ``between`` words can lie in a passage of MIN_WORDS, by the marks around
    it in both texts.

    Equal words have equal marks, so a passage is never longer than the marks say."""
    same = (here == there) & (here > 0)
    return _reach(same[:, :AROUND][:, ::-1]) + between + _reach(same[:, -AROUND:]) >= MIN_WORDS


def without_short_lines(found: DataFrame, stored: DataFrame) -> DataFrame:
    """Chains without those of shared lines that are too short to be passages.

    These are most chains of a collection with common lines. The marks take a sixth of the room of
    the texts, so the texts are joined only to what is left. Only chains without shifted words are
    looked at: there the passage goes on from the ends of the chain."""
    first, last = F.col("links")[0], F.element_at("links", -1)
    between = last["word"] - first["word"] + SEED_WORDS
    short = (between < MIN_WORDS) & F.forall(
        "links", lambda x: x["word"] - x["other_word"] == first["word"] - first["other_word"])

    def around(word: str) -> F.Column:
        return F.concat(F.substring("marks", first[word] + 1, AROUND),
                        F.substring("marks", last[word] + SEED_WORDS + AROUND + 1, AROUND))

    # Both joins read the marks under the same names, so that they are found and shuffled once.
    marks, names = marked(stored).withColumnRenamed("row_id", "marked_id"), found.columns
    here = found.filter(short).join(marks, F.col("row_id") == F.col("marked_id")) \
        .select(*names, around("word").alias("here"))
    both = here.join(marks, F.col("other_id") == F.col("marked_id")) \
        .select(*names, "here", around("other_word").alias("there"), between.alias("between"))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                here, there = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                               .reshape(batch.num_rows, -1) for c in ("here", "there"))
                possible = possible_passage(here, there, batch.column("between").to_numpy())
                yield batch.select(names).filter(pa.array(possible))

    return found.filter(~short).unionByName(both.mapInArrow(run, found.schema))


def fuzzy_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that a document shares, up to small changes, with an earlier
    one (earlier in the order of processing; copies of a passage share the first).

    One row for each passage: doc_id, start and end (characters), other_id, other_start, other_end,
    n_words and agreement (share of words that agree, 0.8 or more). NULL texts and texts of fewer
    words have no passages; repeated rows share their whole text.
    """
    stored = _stored(docs)
    # One length after the other: all seeds at once would take several times the room of the texts.
    links = [_kept(first_matches(stored, length), "matches") for length, _ in CLOSE]
    chained = _kept(chained_matches(reduce(DataFrame.unionByName, links)), "chains")
    found = _kept(without_short_lines(chained, stored), "passages")
    ids = _kept(found.select(F.explode(F.array("row_id", "other_id")).alias("row_id")).distinct(), "rows")
    # Both joins read the texts under the same names, so that they are shuffled once.
    texts = stored.select("row_id", "doc_id", "text").join(join_side(ids), "row_id") \
        .toDF("whole_id", "whole_doc", "whole")

    def excerpt(text: str, char: str) -> list[F.Column]:
        """The text around a chain, and where it begins."""
        begin = F.greatest(F.lit(0), F.col("links")[0][char] - MARGIN)
        end = F.element_at("links", -1)[char] + MARGIN
        return [F.substring(F.col("whole"), begin + 1, end - begin).alias(text), begin.alias(f"{text}_at")]

    here = found.join(texts, F.col("row_id") == F.col("whole_id")).select(
        F.col("whole_doc").alias("doc_id"), "other_id", "links", *excerpt("text", "char"))
    both = here.join(texts, F.col("other_id") == F.col("whole_id")).select(
        "doc_id", F.col("whole_doc").alias("other"), "links", "text", "text_at",
        *excerpt("other_text", "other_char"))
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "other_id", "start", "end", "other_start", "other_end", "n_words", "agreement"]

    def run(batches):
        hashes = Hashes()

        def span(text: str, first: int, last: int) -> tuple[int, int]:
            """Characters from the word that starts at ``first`` to the end of that at ``last``."""
            return first, WORD.match(text, last).end()

        def hashed(batch: pa.RecordBatch) -> dict[str, tuple[np.ndarray, np.ndarray]]:
            """Words and their characters of each different text: copies share theirs."""
            texts = list(dict.fromkeys(batch.column("text").to_pylist() + batch.column("other_text").to_pylist()))
            words, chars, first = hashes.of_texts(texts)
            return {text: (words[a:b], chars[a:b]) for text, a, b in zip(texts, first.tolist(), first[1:].tolist())}

        def side(batch: pa.RecordBatch, known: dict, text: str, char: str, word: str) -> Iterator[tuple]:
            """Each text with its words, their characters and the words of its chain."""
            links = batch.column("links")
            ends = np.cumsum([0, *links.value_lengths().to_pylist()])
            chain, at = (links.flatten().field(c).to_numpy() for c in (word, char))
            for i, (whole, begin) in enumerate(zip(*(batch.column(c).to_pylist() for c in (text, f"{text}_at")))):
                words, here = known[whole]
                # Seeds are known by their place in the whole texts.
                shift = np.searchsorted(here, at[ends[i]] - begin) - chain[ends[i]]
                yield whole, begin, words, here, (chain[ends[i]:ends[i + 1]] + shift).tolist()

        for whole in batches:
            for piece in pieces(whole, "text"):
                batch, kept, rows = whole.slice(piece.start, piece.stop - piece.start), [], []
                known = hashed(batch)
                for i, ((x, x_at, a, a_chars, here), (y, y_at, b, b_chars, there)) in enumerate(zip(
                        side(batch, known, "text", "char", "word"),
                        side(batch, known, "other_text", "other_char", "other_word"))):
                    i0, i1, j0, j1, agreement = align(a, b, list(zip(here, there)))
                    if i1 - i0 >= MIN_WORDS and agreement >= MIN_AGREEMENT:
                        kept.append(i)
                        here, there = span(x, a_chars[i0], a_chars[i1 - 1]), span(y, b_chars[j0], b_chars[j1 - 1])
                        rows.append((here[0] + x_at, here[1] + x_at, there[0] + y_at, there[1] + y_at,
                                     i1 - i0, agreement))
                columns = list(zip(*rows)) or [[]] * 6
                types = [pa.int64()] * 4 + [pa.int32(), pa.float64()]
                ids = pa.array(kept, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(ids), batch.column("other").take(ids),
                     *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    return both.mapInArrow(run, f"doc_id {key}, other_id {key}, start long, end long, "
                                "other_start long, other_end long, n_words int, agreement double") \
        .dropDuplicates(["doc_id", "other_id", "start", "end", "other_start"])


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy passages that documents share."""
    return fuzzy_passages(read_table(spark, tables_dir, "documents"))
